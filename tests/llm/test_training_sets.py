"""Hard negatives and quality rules against plain versions on small made-up tables with odd rows."""

from __future__ import annotations

import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carecost.llm import negatives, quality
from carecost.llm.batches import held_out
from carecost.llm.packing import word_encoder
from carecost.sources.tables import read_table

VECTORS = "vec_id long, embedding array<float>, label int, row string, codes int"


def made_up_vectors() -> list[tuple]:
    """Few distinct values, so that scores tie; one label has a third of the rows; odd rows."""
    rng = random.Random(3)
    rows = [(i, [rng.choice([-0.5, 0.25, 0.5, 0.75]) for _ in range(20)], 0 if i % 3 == 0 else rng.randrange(1, 5))
            for i in range(150)]
    rows += [(200, None, 1), (201, [0.5] * 20, None), (202, [None] + [0.5] * 19, 1), (203, [math.nan] * 20, 1),
             (204, [math.inf] * 20, 1), (None, [0.5] * 20, 1), (205, [0.5, 0.5], 1), (206, [], 2), rows[10], rows[10]]
    return [(*row, "x", 1) for row in rows]


def plain_negatives(rows: list[tuple], every: int) -> set[tuple]:
    usable = {}
    for i, vector, label, *_ in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = (label, [math.floor(256 * x) for x in vector])
    found = set()
    for anchor in (i for i in usable if i % every == 0):
        label, own = usable[anchor]
        near = sorted((-sum(a * b for a, b in zip(own, codes)), i, other) for i, (other, codes) in usable.items() if i != anchor)
        for score, positive, _ in [n for n in near if n[2] == label][:5]:
            hard = [n for n in near if n[2] != label and 50 * -score <= 100 * -n[0] <= 95 * -score][:3]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(hard, 1)}
    return found


@pytest.mark.parametrize("blocks", [{}, {"anchor_block": 7, "row_block": 31}])
def test_hard_negatives(spark, blocks):
    rows = made_up_vectors()
    found = negatives.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 5 == 0, **blocks).collect()
    want = plain_negatives(rows, 5)
    assert len(found) == len(want) > 100 and set(map(tuple, found)) == want
    assert negatives.hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 5 == 0).count() == 0


@pytest.mark.parametrize("shape", [(1, 1, 1), (17, 64, 33), (70, 35, 101), (64, 3, 64)])
def test_product_of_matrices(shape):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-2**28, 2**28, shape[:2]), rng.integers(-2**28, 2**28, shape[1:])
    assert (negatives.multiply(a, b) == a @ b).all()


TEXTS = [None, "", " \t\n", "one", "a b c a b c\n\nx", "a a a a", "x\ny\nx\n x\n \n \n", "né#*$%&|<> A,B 12 z y",
         "same words here " * 30, " ".join(map(str, range(200))), "word " * 40_000, " ".join(f"w{i % 70}" for i in range(120))]


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = {run: 0 for run in runs}
    for run in runs:
        times[run] += 1
    inside = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
    lines, seen, repeated = text.split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside), failed


def test_quality_counts_and_base_rules(spark):
    schema = "doc_id long, text string, n_words string, score string"
    rows = [(i, t, "x", "y") for i, t in enumerate(TEXTS)] + [(None, TEXTS[9], "x", "y")] * 2
    docs = spark.createDataFrame(rows, schema).repartition(3)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = quality.quality(docs, labels).collect()
    want = [(i, *plain_counts(t)) for i, t, *_ in rows]
    pick = lambda r: (r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
    assert sorted(map(pick, got), key=str) == sorted(want, key=str)
    assert all(r.kept != r.base_failed for r in got)  # without labels only the base rules count
    assert quality.quality(spark.createDataFrame([], schema), labels).count() == 0


def test_trees_follow_their_directions_and_flat_nodes():
    rng = np.random.default_rng(5)
    rows = rng.random((3000, 3))
    labels = ((rows[:, 0] + np.sin(9 * rows[:, 1]) + rng.normal(0, 0.5, 3000)) > 0.6).astype(int)
    forest = quality.Forest([1, 0, -1], trees=30).fit(rows, labels)

    def plain(row: np.ndarray) -> float:
        total = forest.start
        for node in forest.roots:
            while forest.child[node] != node:
                node = forest.child[node] + int(row[forest.feature[node]] > forest.threshold[node])
            total += forest.value[node]
        return 1 / (1 + math.exp(-total))

    scores = forest.score(rows)
    assert np.allclose(scores[:200], [plain(row) for row in rows[:200]])
    assert ((scores >= 0.5) == labels).mean() > 0.75
    for feature, sign in ((0, 1), (2, -1)):
        raised = rows.copy()
        raised[:, feature] += rng.random(3000)
        assert (sign * (forest.score(raised) - scores) >= -1e-12).all()


def test_quality_of_held_out_documents(spark, mid_dir):
    labels = read_table(spark, mid_dir, "labels")
    judged = quality.quality(read_table(spark, mid_dir, "documents"), labels.where(~held_out("doc_id")))
    known = judged.join(labels.where(held_out("doc_id")), "doc_id").collect()
    right = [(r.score >= 0.5) == bool(r.quality) for r in known]
    assert len(right) > 50 and sum(right) / len(right) > 0.9


def test_words_are_encoded_once_whatever_mark_follows():
    encoder = word_encoder(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    encoder.forget()
    texts = ["Harbour harbour, harbour. (harbour!) harbour's harbour?!", None, "", "don't<|endoftext|> é, 3.5\x1fx\n"]
    found = encoder.encode(pa.array(texts))
    assert [ids.tolist() for ids in found] == [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert [word for word in encoder.known if b"harbour" in word and word[:1].isalpha()] == [b"harbour"]

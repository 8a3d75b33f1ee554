"""Collocations against plain counting on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from carecost.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, a int"


def made_up_rows() -> list[tuple]:
    """Few words in skewed shares, fixed phrases, marks, odd characters, and odd rows."""
    rng = random.Random(11)
    words = ["a", "B", "über", "x\x00y", "d e", "f", "G", "h", "i", "\x1fj"]
    text = lambda n: "".join(rng.choices(words, range(10, 0, -1))[0] + rng.choice([" ", " ", " ", "\t ", ", ", "\n", ".", " \r"])
                             for _ in range(n))
    rows = [(i, text(rng.randint(0, 150)), rng.choice(["en", "en", "fr", None])) for i in range(90)]
    rows += [(100 + i, "New York City hall; new york city " + text(5), "en") for i in range(12)]
    rows += [(200, None, "en"), (201, "", None), (202, "... ,\n", "xx"), (203, "solo", "yy"), (204, text(20_000), "fr"), rows[0], rows[0]]
    return [(*row, "x", 1) for row in rows]


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def plain(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + n])) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    ranked = {}
    for (lang, words), a in found.items():
        longer = [b for (other, more), b in found.items() if other == lang and len(more) > len(words)
                  and words in (more[:2], more[1:])]
        if any(100 * b >= 50 * a for b in longer):
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, k = min((1_000_000 * a * a // (l * r), k) for k, (l, r) in enumerate(cuts))
        ranked.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return {(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score) for lang, own in ranked.items()
            for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:top], 1)}


def test_collocations(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert set(map(tuple, phrases.collocations(docs).collect())) == plain(rows, 10, 2000)
    monkeypatch.setattr(phrases, "PORTION_TEXT", 2000)
    monkeypatch.setattr(phrases, "PARTITION_TEXT", 9000)
    few = phrases.collocations(docs, least=4, top=7).collect()
    assert len(few) == len(set(few)) and set(map(tuple, few)) == plain(rows, 4, 7)
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_association_is_exact_beyond_64_bits(spark):
    rows = [(10**15 - 1, 10**15 + 7, 10**15 + 11), (2**40, 2**41 + 1, 2**43 - 1), (10, 10, 10)]
    got = spark.createDataFrame(rows, "a long, l long, r long").select(phrases.association(*map(F.col, "alr"))).collect()
    assert [r[0] for r in got] == [1_000_000 * a * a // (l * r) for a, l, r in rows]


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(2)
    keys = (rng.zipf(1.3, 60_000) % 40_000).astype(np.uint32)
    summary = phrases.Summary(len(keys) // 25)
    for part in np.array_split(keys, 30):
        summary.merge(*np.unique(part, return_counts=True))
    names, counts = np.unique(keys, return_counts=True)
    assert 0 < summary.lost <= 25 and len(summary.keys) <= summary.capacity
    assert set(names[counts >= 25]) <= set(summary.frequent(25))
    assert len(summary.frequent(25)) < len(names) / 4

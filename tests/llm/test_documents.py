"""Corpus operators against brute force on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from carecost.llm import edits, exact, language, packing, passages, simhash, subwords, toxicity

SCHEMA = "doc_id long, text string, fingerprint int, kept string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts() -> list[tuple]:
    """Random words, with exact and near copies, shared passages, nulls and very long texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéü", k=rng.randint(1, 8))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared, base = text(40), text(300)
    rows = [(i, text(rng.randint(1, 120))) for i in range(40)]
    rows += [(40 + i, f"{text(20)} {shared}\n {text(15)}") for i in range(6)]
    rows += [(50 + i, base if i % 2 else base.upper()) for i in range(6)]
    rows += [(60 + i, f"{base} x{i}") for i in range(50)]
    rows += [(120, None), (121, ""), (122, " \t\n"), (123, "one"), (124, "one two"), (125, text(30_000)), (126, "!?"), (127, "naïve 你好 😀")]
    return [(i, t, 1, "x") for i, t in rows]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def test_exact_groups(docs, rows, none):
    groups: dict[str, list[int]] = {}
    for i, text, *_ in rows:
        groups.setdefault(lower(text or ""), []).append(i)
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    assert set(map(tuple, exact.exact_groups(docs).collect())) == want
    assert exact.exact_groups(none).count() == 0


def test_chunks_follow_the_content():
    data = np.random.default_rng(3).integers(0, 256, 300_000, np.uint8).tobytes()
    one, moved = exact.chunks(data), exact.chunks(b"some words before" + data)
    assert b"".join(one) == data and max(map(len, one)) <= exact.LONGEST
    assert len(set(one) & set(moved)) > len(one) / 2


def test_packing(docs, rows, none):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    ids = {i: np.array([*model.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t, *_ in rows}
    sequences: dict[int, list] = {}
    seen = dict.fromkeys(ids, 0)
    for p in sorted(packing.pack(docs, tokenizer("word_bpe_49k.json"), length=256).collect(), key=lambda p: (p.doc_id, p.start)):
        piece = ids[p.doc_id][p.start:p.start + p.length]
        assert (p.start, p.ids_crc32, p.doc_tokens) == (seen[p.doc_id], zlib.crc32(piece.tobytes()), len(ids[p.doc_id]))
        seen[p.doc_id] += p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert seen == {i: len(own) for i, own in ids.items()}
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256
    # First fit never opens a sequence while a piece still fits in another.
    emptiest = sorted(sum(length for _, length in pieces) for pieces in sequences.values())[:2]
    assert sum(emptiest) > 256
    assert packing.pack(none, tokenizer("word_bpe_49k.json")).count() == 0


def test_near_duplicates(docs, rows, none):
    prints = {}
    for i, text, *_ in rows:
        words = lower(text or "").encode().split()
        parts = [b" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {i: i for i in prints}
    for _ in prints:
        new = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if new == component:
            break
        component = new
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], component[i]) for i in prints}
    assert simhash.near_duplicates(none).count() == 0


@pytest.mark.parametrize("crowd", [2, 1000])
def test_links_of_crowded_and_other_keys(spark, crowd):
    rng = random.Random(1)
    values = {rng.getrandbits(63) for _ in range(30)}
    values |= {v ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for v in list(values) for _ in range(4)}
    links = simhash.close_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), crowd=crowd)
    found: dict = {}
    for node, at in links.collect():
        found.setdefault(at, set()).add(node)
    got = {(a, b) for own in found.values() for a in own for b in own if a < b}
    assert got == {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2}


def without_repeated_passages(rows: list[tuple]) -> list[tuple]:
    """Brute force: each row's id, number of words, number of removed words and kept words."""
    order = lambda i: float("inf") if i is None else i
    split = [(i, (t or "").encode().split()) for i, t, *_ in rows]
    first: dict = {}
    for i, words in sorted(split, key=lambda row: order(row[0])):
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), order(i))
    want = []
    for i, words in split:
        gone = {k + d for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < order(i) for d in range(13)}
        want.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(want, key=str)


def test_repeated_passages(docs, rows, none):
    cut = passages.remove_repeated_passages(docs, keep=["kept"])
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in cut.collect()), key=str) == without_repeated_passages(rows)
    assert passages.remove_repeated_passages(none).count() == 0


def test_repeated_passages_over_many_small_partitions(spark, rows, monkeypatch):
    monkeypatch.setattr(passages, "SLICE_BITS", 14)
    monkeypatch.setattr(passages, "PORTION_TEXT", 20_000)
    monkeypatch.setattr(passages, "BLOCK_TEXT", 3_000)
    # Rows without an id, and rows that share one, also with equal texts.
    odd = rows + [(None, t, 1, "y") for _, t, *_ in rows[40:60]] + rows[45:70] + [(61, t, 1, "z") for _, t, *_ in rows[:9]]
    docs = spark.createDataFrame(odd, SCHEMA).repartition(3)
    cut = passages.remove_repeated_passages(docs, keep=["kept", "text"]).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in cut), key=str) == without_repeated_passages(odd)
    assert sorted((str(r.doc_id), r.text, r.kept.kept) for r in cut) == sorted((str(i), t or "", k) for i, t, _, k in odd)
    assert all((r.kept.text or "") == r.text for r in cut)


def test_language(spark, none):
    rng = random.Random(2)
    parts = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["kä", "lör", "mun", "st"]}  # two invented languages
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(60))
    labelled = spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate(["aa", "bb", None] * 20) if lang], "doc_id long, text string, lang string")
    new = spark.createDataFrame([(i, text(lang)) for i, lang in enumerate(["aa", "bb"] * 10)] + [(90, None), (91, "12 !"), (92, text("aa").upper() + " &&& " * 50)], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language.identify_language(new, labelled).collect()}
    assert got == {**{i: ("aa", "bb")[i % 2] for i in range(20)}, 90: "und", 91: "und", 92: "aa"}
    assert language.identify_language(none, labelled).count() == 0
    assert {r.lang_pred for r in language.identify_language(new, labelled.limit(0)).collect()} == {"und"}


def test_every_language_gets_a_sample(spark):
    # Invented languages: "l0" to "l9" have one very long text each, "many" has forty long ones.
    rows = [(i, "12 " * 200 + f"word{'abcdefghij'[i]} " * 8000, f"l{i}") for i in range(10)]
    rows += [(100 + i, "some long text " * 2000, "many") for i in range(40)] + [(200, "12 !", "none")]
    samples = language.labelled_samples(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 800)
    assert {lang for lang, text in samples.items() if text.startswith("word")} == {f"l{i}" for i in range(10)}
    assert len(samples["many"]) == 800 and "none" not in samples


@pytest.mark.parametrize("lang", [None, "und"])
def test_pipeline_keeps_texts_without_a_known_language(spark, lang):
    rows = [(i, f"some text {i}", lang) for i in range(20)] + [(90, None, lang), (91, "12 !", lang), (92, "", lang)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == set(range(20))


@pytest.mark.parametrize("letters", [20, 300, 2000])
def test_languages_in_rare_scripts_differ(letters):
    rng = random.Random(7)
    scripts = {"common": range(0x4E00, 0x4E00 + 70), "one": range(0xAC00, 0xAC00 + letters), "two": range(0xB800, 0xB800 + letters)}
    text = lambda name, n: "".join(chr(rng.choice(scripts[name])) for _ in range(n))
    model = language.LanguageModel.learn({"common": text("common", 20_000), "one": text("one", 3000), "two": text("two", 3000)})
    cost = model.phrases([text(name, 200) for name in model.languages]) * np.array(model.bits)
    assert cost.argmin(1).tolist() == [0, 1, 2]
    assert np.ptp(cost[1:, 1:], axis=1).min() > 100
    seen = [model.codes(chr(c)).tobytes() for c in scripts["common"]]
    assert len(set(seen)) == 70


def test_automaton_accepts_exactly_the_substrings():
    text = [1, 2, 1, 1, 2, 3, 2, 1]
    moves = language.suffix_automaton(text)

    def accepts(codes):
        state = 0
        for code in codes:
            if code not in moves[state]:
                return False
            state = moves[state][code]
        return True

    inside = {tuple(text[a:b]) for a in range(8) for b in range(a + 1, 9)}
    assert all(accepts(s) for s in inside)
    assert not any(accepts([a, b, c]) for a in range(4) for b in range(4) for c in range(4) if (a, b, c) not in inside)


def test_toxicity_gradients():
    network = toxicity.Network({"a": 1, "bc": 2}, inputs=3, hidden=2)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    windows, labels = [["a", "bc", "a"], ["bc"], ["new", "a"]], np.array([1.0, 0.0, 1.0])
    _, grads = network.gradients(windows, labels)
    for name, weight in network.weights.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), weight.shape)
        value, sides = weight[at], []
        for step in (1e-3, -1e-3):
            weight[at] = value + step
            sides.append(network.gradients(windows, labels)[0])
        weight[at] = value
        assert (sides[0] - sides[1]) / 2e-3 == pytest.approx(grads[name][at], rel=0.02, abs=1e-5), name


def test_toxicity_on_held_out_texts(spark, none):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    # "zzrude" and "qqmean" stand for insults in these made-up texts.
    text = lambda bad: " ".join(rng.choices(words, k=150) + rng.choices(["zzrude", "qqmean"], k=3 * bad) + rng.choices(words, k=rng.randint(1, 300)))
    rows = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, ""), (902, "?!")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:300]] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity(docs, labels).collect()}
    assert np.mean([got[i].predicted == y for i, _, y in rows[300:]]) > 0.95
    assert [got[i].score for i in (900, 901, 902)] == [0, 0, 0]
    assert toxicity.toxicity(none, labels).count() == 0


def test_edit_fingerprints(docs, rows, none):
    got = {r.doc_id: r for r in edits.edited_fingerprints(docs, bucket_chars=5000).collect()}
    texts = [t or "" for _, t, *_ in rows]
    for (i, *_), text, after in zip(rows, texts, texts[1:] + texts[:1]):
        cut = len(text) // 4
        assert (got[i].n_chars, got[i].edited_text) == (len(text), text[:len(text) - cut] + after[:cut])
    assert got[50].fingerprint == got[52].fingerprint and got[60].near_next > 0.9
    assert np.mean([got[i].near_edited > got[i].near_next for i in range(39)]) > 0.9
    prints = docs.select("doc_id").join(edits.edited_fingerprints(docs), "doc_id")
    near = {r.doc_id: r.near_id for r in edits.near_copies(prints).collect()}
    assert {near.get(i) for i in range(61, 110)} == {near.get(60, 60)} and not set(near) & set(range(40))
    assert edits.edited_fingerprints(none).count() == 0


def grouped(spark, prints):
    """The smallest id that links of near copies lead to, and the same by comparing all pairs."""
    label = np.arange(len(prints))
    near = np.array([edits.likeness(np.broadcast_to(row, prints.shape), prints) >= 0.8 for row in prints])
    while (new := np.where(near, label, len(prints)).min(1)).tolist() != label.tolist():
        label = new
    found = edits.near_copies(spark.createDataFrame(list(enumerate(edits.to_hex(prints))), "doc_id long, fingerprint string"))
    got = {r.doc_id: r.near_id for r in found.collect()}
    return [got.get(i, i) for i in range(len(prints))], label.tolist()


def test_near_copies_that_the_first_of_their_kind_is_unlike(spark):
    rng = random.Random(8)
    text = lambda n: "".join(rng.choices("abcdefghijklmno ", k=n))
    texts = []
    for _ in range(20):  # one older text shares only the first half with two near copies
        start, end = text(1000), text(1000)
        texts += [start + text(1000), start + end, start + end[:-40] + text(40)]
    got, want = grouped(spark, edits.embed(texts))
    assert got == want and len(set(want)) == 40


def test_like_fingerprints_share_a_key():
    # Made-up fingerprints of up to eight blocks, each with a copy that has changes everywhere.
    rng = np.random.default_rng(9)
    own = rng.integers(1, 16, (2000, 8 * edits.SAMPLES), np.uint8)
    steps = np.concatenate([edits.sampled_steps(block) for block in range(8)])
    ends = rng.integers(100, 4096, (2000, 1))
    copies = np.where(rng.random(own.shape) < 0.17, rng.integers(1, 16, own.shape, np.uint8), own)
    own, copies = own * (steps < ends), copies * (steps < ends * rng.uniform(0.9, 1.1, ends.shape))
    near = edits.likeness(own, copies) >= 0.8
    met = [bool(set(a) & set(b)) for a, b in zip(edits.bands(own, 0.8).tolist(), edits.bands(copies, 0.8).tolist())]
    assert near.sum() > 200 and np.mean(np.array(met)[near]) > 0.995


def test_unlike_fingerprints_with_a_common_key_are_not_compared():
    # Made-up fingerprints of uneven digits, so that many share keys by chance, and a like copy of each tenth.
    rng = np.random.default_rng(10)
    own = rng.choice(np.array([1, 2, 3, 4], np.uint8), (3000, 4 * edits.SAMPLES), p=[0.5, 0.3, 0.1, 0.1])
    copies = np.where(rng.random((300, own.shape[1])) < 0.1, np.uint8(9), own[::10])
    near = edits.likeness(own[::10], copies) >= 0.8
    keys, checks = edits.checked_bands(np.concatenate([own, copies]), 0.8)
    order = np.argsort(keys.ravel(), kind="stable")
    band, node = keys.ravel()[order], np.repeat(np.arange(len(keys)), keys.shape[1])[order]
    shared = np.isin(band, band[1:][band[1:] == band[:-1]])
    names, nodes = edits.candidates(band, checks.ravel()[order], node)
    buckets = [set(names[nodes == i].tolist()) for i in range(0, 3000, 10)], [set(names[nodes == i].tolist()) for i in range(3000, 3300)]
    assert near.sum() > 200 and np.mean([bool(a & b) for a, b in zip(*buckets)], where=near) > 0.98
    alone = lambda ids: np.sum((ids < 3000) & (ids % 10 > 0))
    assert alone(node[shared]) > 5 * alone(nodes) > 0


def test_subwords_equal_the_library(docs, rows, none):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    coded = subwords.decode(subwords.encode(docs, path), path)
    for r in coded.join(docs.select("doc_id", F.col("text").alias("own")), "doc_id").collect():
        assert r.ids == library.encode(r.own or "") and r.text == (r.own or "")
    assert subwords.encode(none, path).count() == 0

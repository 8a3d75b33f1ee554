"""Find collocations: phrases whose words stand together more often than by chance.

Most runs of words are rare, and counting all of them by their text would move far more than the
corpus. So hashes are counted first. Texts are written in portions, and each portion sends the
hashes of its distinct runs to partitions of the hash space. A partition merges them into a
Misra-Gries summary with more counters than its mass divided by the wanted count, so every run
that is frequent enough keeps a counter. Each portion gets back one bit per run. In a second pass
it counts only the marked runs, by their words, and Spark adds these counts up exactly.
"""

from __future__ import annotations

import sys
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecost.llm import batches as shared
from carecost.llm.batches import LOWER, portions, stored, text_bytes, use_small_batches

# Python workers may not have this package on their path, so functions are sent by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(shared)

# No UTF-8 text has this byte. Between words it says that no phrase goes on here.
BREAK = b"\xff"
BREAKS = bytes.maketrans(b".,;:!?\n\v\f\r", BREAK * 10)
PORTION_TEXT, PARTITION_TEXT = 16 << 20, 16 << 20


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Portions of the texts of a task, one for each language, as compressed blocks."""
    press = zstandard.ZstdCompressor(level=3)
    held: dict[str, list[bytes]] = defaultdict(list)
    size = 0

    def portion() -> pa.RecordBatch:
        names = [uuid.uuid4().hex for _ in held]
        sizes = pa.array([size] + [0] * (len(held) - 1), pa.int64())
        texts = pa.array([list(map(press.compress, blocks)) for blocks in held.values()], pa.list_(pa.binary()))
        return pa.RecordBatch.from_arrays([pa.array(names), pa.array(list(held)), sizes, texts],
                                          ["portion", "lang", "bytes", "texts"])

    for batch in portions(batches):
        own = defaultdict(list)
        for lang, text in zip(batch.column("lang").to_pylist(), text_bytes(batch)):
            own[lang].append(text.translate(LOWER).translate(BREAKS))
            size += len(text)
        for lang, texts in own.items():
            held[lang].append(BREAK.join(texts))
        if size >= PORTION_TEXT:
            yield portion()
            held.clear()
            size = 0
    if held:
        yield portion()


class Runs:
    """The distinct runs of one to ``longest`` words in a portion, and how often each occurs.

    ``sizes`` has one (``words``, ``counts``) per length: a row of word numbers for each run.
    """

    def __init__(self, texts: list[bytes], longest: int):
        numbers = {BREAK: 0}
        parts = []
        for text in map(zstandard.ZstdDecompressor().decompress, texts):
            words = (text.replace(BREAK, b" \xff ") + b" \xff").split()
            numbers.update(zip(set(words).difference(numbers), range(len(numbers), len(numbers) + len(words))))
            parts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        self.words = list(numbers)
        at = np.concatenate(parts)
        self.total = int((at != 0).sum())
        self.sizes = []
        runs, codes, whole = np.arange(len(numbers))[:, None], at, at != 0
        for size in range(1, longest + 1):
            if size > 1:
                # A run of one more word: the number of the shorter run, then that of the word.
                whole = whole[:-1] & (at[size - 1:] != 0)
                joint = codes[:-1] * len(numbers) + at[size - 1:]
                codes = np.zeros(len(joint), np.int64)
                codes[whole], distinct = pd.factorize(joint[whole])
                runs = np.column_stack([runs[distinct // len(numbers)], distinct % len(numbers)])
            counts = np.bincount(codes[whole], minlength=len(runs))
            self.sizes.append((runs[counts > 0], counts[counts > 0]))

    def keyed(self, lang: str, partitions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The hash key of each run with its partition in the upper half, their order, and counts."""
        own = np.fromiter(map(xxhash.xxh64_intdigest, self.words), np.uint64, len(self.words))
        keys = []
        for runs, _ in self.sizes:
            mixed = np.full(len(runs), xxhash.xxh64_intdigest(lang), np.uint64)
            for column in runs.T:
                mixed = (mixed ^ own[column]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(32)
            keys.append(((mixed >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32) << np.uint64(32))
                        | (mixed & np.uint64(0xFFFFFFFF)))
        found = np.concatenate(keys)
        order = np.argsort(found, kind="stable")
        return found[order], order, np.concatenate([counts for _, counts in self.sizes])[order]


def _parts_of(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The partitions in sorted ``keys``, each with its place there."""
    own = (keys >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.diff(own, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(own)]):
        yield int(own[start]), slice(start, end)


def _send(longest: int, least: int, partitions: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send the keys of each portion's runs, as steps from one to the next, to their partitions.

    Counts above ``least`` are sent as ``least``, which is enough to know a frequent run.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for row in batch.to_pylist():
                keys, _, counts = Runs(row["texts"], longest).keyed(row["lang"], partitions)
                counts = np.minimum(counts, least).astype(np.uint32)
                out = [(part, row["portion"], int(counts[own].sum()),
                        press.compress(np.diff(keys[own].astype(np.uint32), prepend=np.uint32(0)).tobytes()),
                        press.compress(counts[own].tobytes())) for part, own in _parts_of(keys)]
                if out:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out))),
                                                     ["part", "portion", "mass", "keys", "counts"])

    return send


class Summary:
    """A Misra-Gries summary: at most ``capacity`` keys with a count each.

    A key's true count is at most ``lost`` above the one held here (0 if it is not held), and
    ``lost`` is at most the sum of all merged counts divided by ``capacity`` + 1.
    """

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, at = np.unique(np.concatenate([self.keys, keys]), return_inverse=True)
        self.counts = np.bincount(at, np.concatenate([self.counts, counts]), len(self.keys)).astype(np.int64)
        if len(self.keys) > self.capacity:
            over = len(self.keys) - self.capacity - 1
            cut = int(np.partition(self.counts, over)[over])
            self.lost += cut
            held = self.counts > cut
            self.keys, self.counts = self.keys[held], self.counts[held] - cut

    def frequent(self, least: int) -> np.ndarray:
        """The keys that may have a count of ``least`` or more, in order."""
        return self.keys[self.counts + self.lost >= least]


def _answer(least: int) -> Callable[[pa.Table], pa.Table]:
    """Merge what a partition was sent, and tell each portion which of its runs may be frequent."""

    def answer(sent: pa.Table) -> pa.Table:
        reader = zstandard.ZstdDecompressor()

        def keys_of(row: int) -> np.ndarray:
            return np.cumsum(np.frombuffer(reader.decompress(sent["keys"][row].as_py()), np.uint32), dtype=np.uint32)

        summary = Summary(sum(sent["mass"].to_pylist()) // least)
        held, size = [], 0
        for row in range(len(sent)):
            held.append((keys_of(row), np.frombuffer(reader.decompress(sent["counts"][row].as_py()), np.uint32)))
            size += len(held[-1][0])
            if size > summary.capacity or row == len(sent) - 1:
                summary.merge(*map(np.concatenate, zip(*held)))
                held, size = [], 0
        frequent = summary.frequent(least)
        marks = [np.packbits(np.isin(keys_of(row), frequent)).tobytes() for row in range(len(sent))]
        return pa.table({"part": sent["part"], "portion": sent["portion"], "marks": marks})

    return answer


def _count_marked(longest: int, partitions: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the marked runs of each portion by their words; the run of no words counts all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                runs = Runs(row["texts"], longest)
                keys, order, _ = runs.keyed(row["lang"], partitions)
                marks = {m["part"]: np.frombuffer(m["marks"], np.uint8) for m in row["answers"] or []}
                marked = np.zeros(len(keys), bool)
                for part, own in _parts_of(keys):
                    marked[order[own]] = np.unpackbits(marks[part], count=own.stop - own.start)
                words = pa.array(runs.words, pa.binary())
                yield _counted(row["lang"], 0, pa.array([""]), np.array([runs.total]))
                start = 0
                for size, (numbers, counts) in enumerate(runs.sizes, 1):
                    own = np.flatnonzero(marked[start:start + len(counts)])
                    start += len(counts)
                    for at in range(0, len(own), 1 << 18):
                        rows = own[at:at + (1 << 18)]
                        texts = pa.compute.binary_join_element_wise(*[words.take(pa.array(c)) for c in numbers[rows].T], b" ")
                        yield _counted(row["lang"], size, texts.cast(pa.string()), counts[rows])

    return count


def _counted(lang: str, size: int, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    n = len(phrases)
    return pa.RecordBatch.from_arrays([pa.array([lang] * n), pa.array(np.full(n, size, np.int32)), phrases, pa.array(counts)],
                                      ["lang", "size", "phrase", "a"])


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10, text_col: str = "text",
                     lang_col: str = "lang") -> DataFrame:
    """All phrases of one to ``longest`` words that occur ``least`` times or more in a language.

    Returns ``lang``, ``size`` (in words), ``phrase`` and its count ``a``. The row of size 0 has
    the number of all words of the language. A-Z count as lower case; a phrase never crosses a
    mark of ``.,;:!?`` or the end of a line or text.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).cast("string").alias("text"))
    kept = stored(texts.mapInArrow(_gather, "portion string, lang string, bytes long, texts array<binary>"), "phrase-texts")
    partitions = max(1, (kept.agg(F.sum("bytes")).first()[0] or 0) // PARTITION_TEXT)
    sent = kept.mapInArrow(_send(longest, least, partitions),
                           "part long, portion string, mass long, keys binary, counts binary")
    answers = sent.groupBy("part").applyInArrow(_answer(least), "part long, portion string, marks binary")
    marks = stored(answers, "phrase-marks").groupBy("portion").agg(F.collect_list(F.struct("part", "marks")).alias("answers"))
    counted = kept.join(marks, "portion", "left").select("lang", "texts", "answers").mapInArrow(
        _count_marked(longest, partitions), "lang string, size int, phrase string, a long")
    return counted.groupBy("lang", "size", "phrase").agg(F.sum("a").alias("a")).where((F.col("size") == 0) | (F.col("a") >= least))


def association(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * a * a / (left * right)), exact for counts up to 10**16."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", wide(a) * wide(a) * F.lit(1_000_000).cast("decimal(7,0)"), wide(left) * wide(right))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, contained: int = 50, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language, by association.

    A phrase with ``least`` occurrences or more is cut in two where its parts are associated the
    least; that cut gives its score, its parts' counts ``l`` and ``r``, and of equal cuts the
    first counts. A phrase is left out if a longer one that contains it occurs at least
    ``contained`` percent as often. Returns ``lang``, ``rank`` (from 1), ``phrase``, its count
    ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``; ties in the score go to
    the more frequent phrase, then to the first in byte order.

    Null texts are empty, a null language is ``und``, and repeated rows count each time. A
    language without such phrases, like an empty table, gives no rows.
    """
    counts = stored(frequent_phrases(docs, longest, least, text_col, lang_col), "phrases")
    words = F.split("phrase", " ")
    found = counts.where("size > 1")

    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    cuts = found.select("lang", "phrase", "a", "size", cut).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("rest"))
    firsts = counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")).where("first != ''")
    rests = firsts.withColumnsRenamed({"first": "rest", "l": "r"})
    scored = cuts.join(firsts, ["lang", "first"]).join(rests, ["lang", "rest"]).withColumn(
        "score", association(F.col("a"), F.col("l"), F.col("r")))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inside = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))))
    longer = found.where("size > 2").select("lang", "a", F.explode(inside).alias("phrase")).groupBy("lang", "phrase").agg(
        F.max("a").alias("most"))
    own = weakest.join(longer, ["lang", "phrase"], "left").where(
        F.col("most").isNull() | (100 * F.col("most") < contained * F.col("a")))

    best = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", F.col("a").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l",
                                              "cut.r", "n", "cut.score")

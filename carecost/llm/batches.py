"""Shared pieces: bounded portions of Arrow batches, and tables written between steps."""

from __future__ import annotations

import ctypes
from array import array
from collections.abc import Hashable, Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecost.session import stored

PORTION_BYTES = 4 << 20
ARROW_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
LETTERS = 64 << 20
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def give_back() -> None:
    """Return free memory to the system: Python workers live long and share a machine."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only the GNU library has it
        trim(0)


def portions(batches: Iterable[pa.RecordBatch], column: str = "text",
             limit: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``limit`` bytes at most in each part.

    A single longer value makes a part of its own. Empty batches are left out. Memory that is
    free after a batch goes back to the system.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        part = np.cumsum(sizes) // limit
        starts = np.flatnonzero(np.diff(part, prepend=part[0] - 1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
        give_back()


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of a batch as UTF-8; null is empty."""
    return [value or b"" for value in batch.column(column).cast(pa.binary()).to_pylist()]


class WordIds:
    """Remembers the ids of words, one after another in one array.

    Subclasses say in ``learn`` what the ids of new words are. About ``capacity`` words, or
    ``LETTERS`` bytes of them, are remembered before all are forgotten.
    """

    def __init__(self, capacity: int = 700_000):
        self.capacity = capacity
        self.forget()

    def forget(self, keep: int = 0) -> None:
        """Forget all words but the first ``keep``; common words are among the first."""
        self.known: dict[Hashable, int] = dict(islice(self.known.items(), keep)) if keep else {}
        self.letters = sum(map(len, self.known))
        self.ends = self.ends[:len(self.known) + 1].copy() if keep else np.zeros(1, np.int64)
        self.ids = self.ids[:self.ends[-1]].copy() if keep else np.zeros(1 << 16, np.uint32)

    def learn(self, words: list) -> tuple[array, list[int]]:
        """The ids of all ``words`` in a row, and how many each word has."""
        raise NotImplementedError

    def find(self, words: list) -> np.ndarray:
        """The place of each word among the known ones; new words are learned first."""
        if len(self.known) > self.capacity or self.letters > LETTERS:
            self.forget()
        if new := list(set(words).difference(self.known)):
            flat, sizes = self.learn(new)
            used = self.ends[-1]
            self.letters += sum(map(len, new))
            if used + len(flat) > len(self.ids):
                self.ids = np.concatenate([self.ids[:used], np.zeros(used + len(flat), np.uint32)])
            self.ids[used:used + len(flat)] = flat
            self.known.update(zip(new, range(len(self.ends) - 1, len(self.ends) - 1 + len(new))))
            self.ends = np.concatenate([self.ends, used + np.cumsum(sizes)])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def gather(self, at: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        """One array of ids for each text: the first has the first ``counts[0]`` places of ``at``, and so on."""
        starts = self.ends[at]
        sizes = self.ends[at + 1] - starts
        ends = np.cumsum(sizes)
        flat = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        return [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:])]

    def look_up(self, split: list[list]) -> list[np.ndarray]:
        """One array of ids for each list of words."""
        at = self.find(list(chain.from_iterable(split)))
        return self.gather(at, np.fromiter(map(len, split), np.int64, len(split)))


def use_small_batches(spark: SparkSession) -> None:
    """Give a session that has Spark's default of 64 MB in an Arrow batch 4 MB instead.

    Texts are long, and a task holds several batches at a time, in the JVM and in Python.
    """
    if spark.conf.get(ARROW_BATCH) == "67108864b":
        spark.conf.set(ARROW_BATCH, str(PORTION_BYTES))


def identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text, as ``doc_id`` and ``text``; no other column can interfere.

    The session gets small Arrow batches, see ``use_small_batches``.
    """
    use_small_batches(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def held_out(id_col: str) -> Column:
    """Whether a row belongs to the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def pressed(df: DataFrame) -> DataFrame:
    """``df`` with its ``text`` column as compressed UTF-8, to move long texts at half the size.

    ``unpressed`` gives the texts back inside a task. A null text becomes an empty one.
    """

    def press(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3, write_content_size=True)
        for batch in portions(batches):
            small = pa.array([compressor.compress(text) for text in text_bytes(batch)], pa.binary())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", small)

    fields = [f"`{f.name}` {'binary' if f.name == 'text' else f.dataType.simpleString()}" for f in df.schema]
    return df.mapInArrow(press, ", ".join(fields))


def unpressed(batch: pa.RecordBatch) -> list[bytes]:
    """The texts of a batch whose ``text`` was compressed by ``pressed``."""
    reader = zstandard.ZstdDecompressor()
    return [reader.decompress(text) for text in batch.column("text").to_pylist()]

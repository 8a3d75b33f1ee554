"""Find documents with equal texts by comparing recipes of content-defined chunks.

A rolling hash cuts each text where its content says so, so equal passages give equal chunks
wherever they stand. Each distinct chunk is moved once, to verify that its identifier (the
SHA-256 of its bytes) stands for one content only. Documents are then compared by their ordered
lists of identifiers; their texts don't move again, however many copies there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.llm.batches import LOWER, identified, portions, stored, text_bytes

# One scattered 32-bit value for each byte.
SCATTER = (((np.arange(256, dtype=np.uint64) + 1) * 0x9E3779B97F4A7C15) >> np.uint64(29)).astype(np.uint32)
SHORTEST, LONGEST, MASK_BITS = 2048, 65536, 12


def chunks(data: bytes) -> list[bytes]:
    """Cut ``data`` at bytes where a hash of the 32 bytes up to there has its top bits zero.

    Chunks have ``SHORTEST`` to ``LONGEST`` bytes, but for the last. No data has no chunk.
    """
    if len(data) <= SHORTEST:
        return [data] if data else []
    rolled = SCATTER[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8, 16):
        rolled[width:] += rolled[:-width] << np.uint32(width)
    marks = np.flatnonzero(rolled < np.uint32(1 << (32 - MASK_BITS))) + 1
    found, start = [], 0
    while start < len(data):
        at = np.searchsorted(marks, start + SHORTEST)
        end = min(len(data), start + LONGEST, int(marks[at]) if at < len(marks) else len(data))
        found.append(data[start:end])
        start = end
    return found


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        texts = [text.translate(LOWER) for text in text_bytes(batch)]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"),
            pa.array([[hashlib.sha256(c).digest() for c in chunks(t)] for t in texts], pa.list_(pa.binary())),
            pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
        ], ["doc_id", "recipe", "text_sha256"])


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        found = list({c for text in text_bytes(batch) for c in chunks(text.translate(LOWER))})
        yield pa.RecordBatch.from_arrays(
            [pa.array([hashlib.sha256(c).digest() for c in found], pa.binary()), pa.array(found, pa.binary())],
            ["identifier", "content"])


def verify_identifiers(texts: DataFrame) -> None:
    """Raise an error if two different chunks share an identifier."""
    contents = texts.mapInArrow(_contents, "identifier binary, content binary").distinct()
    clash = contents.groupBy("identifier").count().where("count > 1")
    if not clash.isEmpty():
        raise ValueError("two different chunks have the same SHA-256")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the group of texts equal to its own, but for the case of A-Z.

    Returns ``doc_id``, ``keep_id`` (the largest id of the group), ``group_size``, ``kept`` and
    ``text_sha256`` (of the text in lower case). A null text counts as empty. Rows that repeat
    an id count one by one in ``group_size`` and are kept or dropped together. A null id is
    kept only in a group that has no other.
    """
    texts = identified(docs, id_col, text_col)
    verify_identifiers(texts)
    recipes = stored(texts.mapInArrow(_recipes, "doc_id long, recipe array<binary>, text_sha256 string"), "recipes")
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")

"""Near-duplicate documents by SimHash, with candidates pruned by pigeonring filtering.

A fingerprint's 64 bits form a ring of segments. If two fingerprints differ in at most ``d``
bits, then some segment starts a chain in which the first 1, 2, 3, ... segments together differ
in no more than their share of ``d``. The first segments of such a chain have a share below
one, so they are equal: they are the join key. The longer chains are checked on the joined
pairs before the full distance is.

Only distinct fingerprints are compared. A key that many of them share (a text copied with
small changes) is not expanded into pairs. Its fingerprints are grouped under every value
within half the distance instead: two of them meet there exactly if they are close enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.llm.batches import LOWER, identified, portions, stored, text_bytes
from carecost.operators.sites import connected_components

BITS = 64


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def simhash(words: list[bytes], shingle: int, seed: int = 42, block: int = 100_000) -> int:
    """The fingerprint of a word sequence: a bit is 1 if set in over half the shingle hashes."""
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.append(np.flatnonzero(np.frombuffer(text, np.uint8) == 32), len(text)).tolist()
    starts = [0, *[end + 1 for end in ends[:-1]]]
    spans = list(zip(starts, ends[shingle - 1:])) or [(0, len(text))]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(spans), block):
        hashes = np.array([xxhash.xxh64_intdigest(text[a:b], seed) for a, b in spans[at:at + block]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` (as a signed long) of every document.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text
    with fewer words than a shingle is one shingle; a text without words has fingerprint 0.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            values = [_signed(simhash(t.translate(LOWER).split(), shingle)) for t in text_bytes(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.int64())],
                                             ["doc_id", "fingerprint"])

    return identified(docs, id_col, text_col).mapInArrow(compute, "doc_id long, fingerprint long")


def _chain_masks(segments: int, length: int) -> list[int]:
    """For each starting segment, the bits of ``length`` consecutive segments of the ring."""
    cuts = [BITS * i // segments for i in range(segments + 1)]
    one = [(1 << cuts[i + 1]) - (1 << cuts[i]) for i in range(segments)]
    return [_signed(sum(one[(i + k) % segments] for k in range(length))) for i in range(segments)]


def close_links(values: DataFrame, distance: int = 2, segments: int = 7, crowd: int = 32) -> DataFrame:
    """Links between distinct ``fingerprint`` values that differ in at most ``distance`` bits.

    Returns (``node``, ``loc``) rows: nodes with the same ``loc`` are pairwise within the
    distance, and every two nodes within it share a ``loc``. ``distance`` is even and smaller
    than ``segments``. Keys with more than ``crowd`` fingerprints take the way without pairs.
    """
    if distance % 2 or not 0 < distance < segments:
        raise ValueError("distance must be even, positive and smaller than the number of segments")
    # Chains whose share is the same number of bits are all implied by the longest of them.
    budgets = {length * distance // segments: length for length in range(1, segments + 1)}
    keys = F.array(*[F.struct(F.lit(i).alias("start"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
                     for i, mask in enumerate(_chain_masks(segments, budgets[0]))])
    keyed = values.select("fingerprint", F.explode(keys).alias("k")).select("k.start", "k.bits", "fingerprint")
    shared = stored(keyed.groupBy("start", "bits").count().where("count > 1"), "simhash-keys")
    few = keyed.join(shared.where(F.col("count") <= crowd), ["start", "bits"]).drop("count")

    differing = F.col("fingerprint").bitwiseXOR(F.col("other"))
    within = [F.bit_count(differing.bitwiseAND(F.element_at(
        F.array(*[F.lit(m) for m in _chain_masks(segments, length)]), F.col("start") + 1))) <= budget
        for budget, length in sorted(budgets.items()) if budget]
    pairs = few.join(few.withColumnRenamed("fingerprint", "other"), ["start", "bits"]).where(
        F.col("fingerprint") < F.col("other"))
    for condition in within:
        pairs = pairs.where(condition)
    pairs = pairs.select("fingerprint", "other").distinct()
    pair_links = pairs.select(F.explode(F.array("fingerprint", "other")).alias("node"),
                              F.struct(F.col("fingerprint").alias("a"), F.col("other").alias("b")).alias("loc"))

    crowded = keyed.join(shared.where(F.col("count") > crowd), ["start", "bits"], "left_semi")
    flips = [_signed(sum(1 << b for b in bits)) for n in range(distance // 2 + 1) for bits in combinations(range(BITS), n)]
    near = crowded.select("fingerprint").distinct().select(
        F.col("fingerprint").alias("node"), F.explode(F.array(*[F.lit(f) for f in flips])).alias("flip"))
    middle = F.col("node").bitwiseXOR(F.col("flip"))
    return pair_links.unionByName(near.select("node", F.struct(middle.alias("a"), middle.alias("b")).alias("loc")))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: its ``fingerprint`` and the ``component_id`` it belongs to.

    Documents are linked if their fingerprints differ in at most ``distance`` bits; the
    component of a document is the smallest id that links lead to. Null and empty texts have
    fingerprint 0 and are linked like any other. Rows without an id belong to the component of
    their fingerprint, which has a null id only if none of its rows has one.
    """
    own = stored(fingerprints(docs, shingle, id_col, text_col), "simhash")
    values = stored(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-values")
    links = close_links(values.select("fingerprint"), distance)
    shared = links.groupBy("loc").count().where("count > 1").select("loc")
    labels = connected_components(links.join(shared, "loc", "left_semi"))
    labelled = values.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "label", F.coalesce("label", "fingerprint"))
    firsts = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return own.join(labelled.join(firsts, "label").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")

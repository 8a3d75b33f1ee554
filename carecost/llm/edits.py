"""Document fingerprints that stay alike when a text is edited.

A random walk reads a text: at each step it writes the character it stands on, and a coin that
depends only on the step and the character says whether it moves on. All texts share the coins.
After an insertion or deletion two walks soon fall into step again, so a small edit distance
becomes a small Hamming distance between what the walks write. A fingerprint samples that
output at shared steps, as many in each doubling of the length, so texts of any length fit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.llm.batches import identified, portions, pressed, stored, unpressed
from carecost.operators.sites import connected_components

# Sampled steps in each doubling of the walk; each gives half a byte of the fingerprint.
SAMPLES = 32
# How often two unrelated texts agree at a sampled step.
CHANCE = 0.1
COINS = 4096
# Digits that two fingerprints must share to be compared, at least.
BAND = 8
# Further digits that go with each key, and how many of them two fingerprints must share as well.
CHECK, ENOUGH = 15, 10


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def sampled_steps(block: int) -> np.ndarray:
    """All of the first steps (block 0), then as many from each doubling; the same for every text."""
    if not block:
        return np.arange(SAMPLES)
    first = SAMPLES << (block - 1)
    return first + (_mixed(np.arange(SAMPLES, dtype=np.uint64) + np.uint64(block << 16)) % np.uint64(first)).astype(np.int64)


def embed(texts: list[str]) -> np.ndarray:
    """What each text's walk writes at the sampled steps: values 1 to 15, and 0 after its end.

    The rows have as many blocks of samples as the longest walk needs, one at least.
    """
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    codes = [np.frombuffer(texts[i].encode("utf-32-le", "replace"), np.uint32) for i in order]
    # Characters become 1 to 255; the 0 behind each text holds its walk.
    flat = np.concatenate([part for own in codes for part in ((own % 255 + 1).astype(np.uint8), np.zeros(1, np.uint8))])
    sizes = np.fromiter(map(len, codes), np.int64, len(codes)) + 1
    at = np.cumsum(sizes) - sizes
    symbol = (_mixed(np.arange(256, dtype=np.uint64)) % np.uint64(15)).astype(np.uint8) + np.uint8(1)
    symbol[0] = 0
    blocks, live, step = [], len(codes), 0
    while live or not blocks:
        wanted, place = np.unique(sampled_steps(len(blocks)), return_inverse=True)
        column = dict(zip(wanted.tolist(), range(len(wanted))))
        written = np.zeros((len(wanted), len(codes)), np.uint8)
        end = SAMPLES << len(blocks)
        while step < end:
            steps = np.arange(step, min(end, step + COINS), dtype=np.uint64)
            coins = (_mixed(steps[:, None] * np.uint64(256) + np.arange(256, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
            coins[:, 0] = 0
            for coin in coins:
                read = flat[at[:live]]
                if step in column:
                    written[column[step], :live] = symbol[read]
                at[:live] += coin[read]
                step += 1
                if not step % 32:  # the longest texts come first, so walks end from the back
                    going = np.flatnonzero(flat[at[:live]])
                    live = int(going[-1]) + 1 if len(going) else 0
                    if not live:
                        break
            if not live:
                break
        blocks.append(written[place])
    out = np.zeros((len(texts), SAMPLES * len(blocks)), np.uint8)
    out[order] = np.concatenate(blocks).T
    return out


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How much of their walks two fingerprints share, from 0 to 1, row by row.

    Each block counts by the steps it stands for; agreement expected by chance counts as none.
    """
    blocks = one.shape[1] // SAMPLES
    steps = np.array([SAMPLES << max(0, block - 1) for block in range(blocks)], float)
    shape = (len(one), blocks, SAMPLES)
    either = ((one > 0) | (other > 0)).reshape(shape).sum(2) @ steps
    agree = ((one == other) & (one > 0)).reshape(shape).sum(2) @ steps
    share = np.where(either > 0, agree / np.maximum(either, 1), 1.0)
    return np.clip((share - CHANCE) / (1 - CHANCE), 0, 1)


def to_hex(rows: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal digits, without the blocks after a walk's end."""
    digits = np.frombuffer(b"0123456789abcdef", np.uint8)[rows]
    used = np.maximum(1, (rows.reshape(len(rows), -1, SAMPLES).any(2) * np.arange(1, rows.shape[1] // SAMPLES + 1)).max(1))
    return [row[:SAMPLES * n].tobytes().decode() for row, n in zip(digits, used.tolist())]


def from_hex(texts: list[str]) -> np.ndarray:
    """The rows of ``to_hex``, filled up to the longest."""
    width = max(map(len, texts))
    codes = np.frombuffer("".join(text.ljust(width, "0") for text in texts).encode(), np.uint8).reshape(-1, width)
    return np.where(codes > 57, codes - 87, codes - 48).astype(np.uint8)


def with_next(docs: DataFrame, id_col: str, text_col: str, bucket_chars: int) -> DataFrame:
    """Documents in buckets of consecutive ids, each followed by the first one of the next bucket.

    Returns ``bucket``, ``guest`` (true for that extra row), ``doc_id`` and ``text`` (compressed),
    sorted in each partition. The last bucket is followed by the very first document. A null id comes
    first; rows with equal ids are in the order of a hash of their texts.
    """
    texts = identified(docs, id_col, text_col).withColumn("text", F.coalesce("text", F.lit("")))
    texts = texts.withColumn("key", F.coalesce("doc_id", F.lit(-(1 << 63))))
    buckets = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // bucket_chars
    bounds = sorted({int(b) for b in texts.approxQuantile("key", [i / buckets for i in range(1, buckets)], 0.1 / buckets)}) if buckets > 1 else []
    bucket = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("key"))) if bounds else F.lit(0)
    placed = texts.withColumn("bucket", bucket)
    firsts = sorted(tuple(row) for row in placed.groupBy("bucket").agg(F.min("key")).collect())
    own = placed.withColumn("guest", F.lit(False))
    if firsts:
        before = {key: firsts[i - 1][0] for i, (_, key) in enumerate(firsts)}
        hosts = F.create_map(*[F.lit(x) for item in before.items() for x in item])
        guests = texts.where(F.col("key").isin(list(before))).withColumn("bucket", hosts[F.col("key")])
        own = own.unionByName(guests.withColumn("guest", F.lit(True)))
    own = pressed(own.withColumn("tie", F.xxhash64("text")))
    return (own.repartition(len(firsts) or 1, "bucket").sortWithinPartitions("bucket", "guest", "key", "tie")
               .select("bucket", "guest", "doc_id", "text"))


def edited_fingerprints(docs: DataFrame, share: int = 4, id_col: str = "doc_id", text_col: str = "text",
                        bucket_chars: int = 16_000_000) -> DataFrame:
    """Fingerprint each document and a copy whose end is replaced by the next document's start.

    The last ``1/share`` of the characters is replaced by as many of the next document, or by
    all it has. Returns ``doc_id``, ``n_chars``, ``edited_text``, ``fingerprint``,
    ``edited_fingerprint``, and the likeness of the first fingerprint to the second
    (``near_edited``) and to the next document's (``near_next``). A null text is empty; two
    empty texts are alike. A table with one row has that row as its own next.
    """

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        """``rows``: bucket, guest, doc_id and text; each but the last is returned if its own."""
        own = [i for i in range(len(rows) - 1) if not rows[i][1]]
        texts = [row[3] for row in rows]
        edited = []
        for i in own:
            cut = len(texts[i]) // share
            edited.append(texts[i][:len(texts[i]) - cut] + texts[i + 1][:cut])
        all_rows = embed(texts + edited)
        plain, changed = all_rows[:len(texts)], all_rows[len(texts):]
        at = np.array(own, np.int64)
        return pa.RecordBatch.from_arrays([
            pa.array([rows[i][2] for i in own], pa.int64()), pa.array([len(texts[i]) for i in own], pa.int64()),
            pa.array(edited, pa.string()), pa.array(to_hex(plain[at]), pa.string()), pa.array(to_hex(changed), pa.string()),
            pa.array(likeness(plain[at], changed)), pa.array(likeness(plain[at], plain[at + 1])),
        ], ["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        for batch in portions(batches, limit=6 << 20):
            waiting += zip(*[batch.column(c).to_pylist() for c in ("bucket", "guest", "doc_id")],
                           [text.decode() for text in unpressed(batch)])
            if any(not row[1] for row in waiting[:-1]):
                yield compare(waiting)
            waiting = waiting[-1:]

    return with_next(docs, id_col, text_col, bucket_chars).mapInArrow(
        compute, "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def whole_groups(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Tables of the same rows, which are sorted by ``column``, with equal values in one table."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column).to_numpy()
        last = int(np.searchsorted(values, values[-1]))
        if waiting and (last or waiting[-1].column(column)[0].as_py() != values[0]) or last:
            yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)


def bands(rows: np.ndarray, least: float, width: int = BAND) -> np.ndarray:
    """The keys of ``checked_bands``."""
    return checked_bands(rows, least, width)[0]


def checked_bands(rows: np.ndarray, least: float, width: int = BAND) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint (rows); two that are alike by ``least`` or more share one.

    A key is ``width`` digits, drawn from all blocks by the steps they stand for. The draws depend
    on the length up to which both walks must go, so a text has keys for its own level of length
    and for the next lower one. Each key comes with ``CHECK`` more digits, drawn in the same way.
    Like fingerprints share most of them, those that have the key in common by chance do not (see
    ``agree``). There are so many keys that one such pair in 100 is missed at most, also if all
    differences lie in the shorter part and the likeness is just ``least``. ``least`` has to be over 0.6.
    """
    share = CHANCE + (1 - CHANCE) * least
    same = 2 - 1 / share
    passed = sum(comb(CHECK, n) * same ** n * (1 - same) ** (CHECK - n) for n in range(ENOUGH, CHECK + 1))
    count = int(np.ceil(np.log(0.01) / np.log(1 - same ** width * passed)))
    blocks = rows.shape[1] // SAMPLES
    weight = np.repeat([1 << max(0, block - 1) for block in range(blocks)], SAMPLES)
    order = np.argsort(np.concatenate([sampled_steps(block) for block in range(blocks)]), kind="stable")
    reach = np.cumsum(weight[order])
    level = np.floor(np.log(np.maximum(1, (rows > 0) @ weight)) / -np.log(share)).astype(np.int64)
    keys, checks = np.zeros((len(rows), 2, count), np.int64), np.zeros((len(rows), 2, count), np.int64)
    for at in np.unique([level, level - 1]).tolist():
        end = max(1, int(np.searchsorted(reach, share ** -at, "right")))
        chance = _mixed(np.arange(count * (width + CHECK), dtype=np.uint64) + np.uint64((at + 2) << 16)) / 2.0 ** 64
        drawn = order[np.minimum(end - 1, np.searchsorted(reach, chance * reach[end - 1], "right"))]
        for lower in (0, 1):
            own = np.flatnonzero(level - lower == at)
            for out, places, size in ((keys, drawn[:count * width], width), (checks, drawn[count * width:], CHECK)):
                out[own, lower] = rows[own][:, places].reshape(-1, count, size).astype(np.int64) @ (1 << 4 * np.arange(size))
            keys[own, lower] += ((at + 2) * count + np.arange(count)) << 4 * width
    return keys.reshape(len(rows), 2 * count), checks.reshape(len(rows), 2 * count)


def agree(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether the digits that go with a shared key (rows) let two fingerprints be alike."""
    return (one == other).sum(1) >= ENOUGH


def links(bucket: np.ndarray, rows: np.ndarray, like: Callable[[np.ndarray, np.ndarray], np.ndarray],
          most: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of like ``rows`` that connect all that any such pairs in their bucket connect.

    ``like`` says row by row which of two arrays are alike. ``bucket`` is sorted. No row comes first in
    two pairs. In each bucket one row after another is compared with those that no
    link has reached yet; rows that were reached come first. So a bucket of copies costs one
    comparison for each, and only rows that are unlike are compared with each other.
    """
    fresh, reached = np.ones(len(rows), bool), np.zeros(len(rows), bool)
    at, found = np.arange(len(rows)), [np.zeros((2, 0), np.int64)]
    while len(at):
        starts = np.flatnonzero(np.append(True, bucket[at[1:]] != bucket[at[:-1]]))
        sizes = np.diff(np.append(starts, len(at)))
        turn = np.minimum.reduceat(np.where(reached[at], at, at + len(rows)), starts) % len(rows)
        fresh[turn] = reached[turn] = False
        heads, rest = np.repeat(turn, sizes), fresh[at]
        one, other = at[rest], heads[rest]
        near = [like(rows[one[i:i + most]], rows[other[i:i + most]]) for i in range(0, len(one), most)]
        if near:
            pairs = np.stack([one, other])[:, np.concatenate(near)]
            fresh[pairs[0]], reached[pairs[0]] = False, True
            found.append(pairs)
        going = np.repeat(np.logical_or.reduceat(fresh[at], starts), sizes)
        at = at[going & (fresh[at] | reached[at])]
    return tuple(np.concatenate(found, 1))


def candidates(band: np.ndarray, check: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of nodes to compare: those that share a key and that chains of agreeing digits connect.

    ``band`` is sorted. Returns a bucket's name, which is a hash of its nodes, and the node.
    """
    starts = np.flatnonzero(np.append(True, band[1:] != band[:-1]))
    sizes = np.diff(np.append(starts, len(band)))
    several = np.repeat(sizes > 1, sizes)
    band, check, node = band[several], check[several], node[several]
    one, other = links(band, (check[:, None] >> 4 * np.arange(CHECK) & 15).astype(np.uint8), agree)
    first = np.arange(len(band))
    first[one] = other
    while (further := first[first]).tolist() != first.tolist():
        first = further
    sizes = np.bincount(first, minlength=len(band))
    names = np.zeros(len(band), np.uint64)
    np.add.at(names, first, _mixed(node.astype(np.uint64) + np.uint64(1)))
    met = sizes[first] > 1
    return names[first][met].view(np.int64), node[met]


def near_copies(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """Group documents whose fingerprints are alike: ``doc_id`` and ``near_id``, for those with
    a smaller id in their group.

    ``prints`` has ``doc_id`` and ``fingerprint``. Fingerprints that share a key, and not just by
    chance (see ``checked_bands``), are compared by their likeness over the whole length until all like ones among them are
    linked. Keys shared by the same fingerprints count once. ``near_id`` is the smallest id reached.
    The more fingerprints there are, the longer the keys, so that few share one by chance.
    """
    values = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "edit-values")
    width = max(BAND, len(str(values.count())) + 2)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "fingerprint", limit=1 << 20):
            keys, checks = checked_bands(from_hex(batch.column("fingerprint").to_pylist()), least, width)
            nodes = np.repeat(batch.column("node").to_numpy(), keys.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(checks.ravel()), pa.array(nodes)], ["band", "check", "node"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "band"):
            names, nodes = candidates(*[table[column].to_numpy() for column in ("band", "check", "node")])
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(nodes)], ["bucket", "node"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            node = table["node"].to_numpy()
            rows = from_hex([digits.hex() for digits in table["digits"].to_pylist()])
            one, other = links(table["bucket"].to_numpy(), rows, lambda a, b: likeness(a, b) >= least)
            yield pa.RecordBatch.from_arrays([pa.array(node[one]), pa.array(node[other])], ["node", "loc"])

    banded = values.where("node IS NOT NULL").mapInArrow(keyed, "band long, check long, node long")
    buckets = banded.repartition("band").sortWithinPartitions("band").mapInArrow(shared, "bucket long, node long").distinct()
    members = stored(buckets, "edit-buckets").join(values.select("node", F.unhex("fingerprint").alias("digits")), "node").repartition("bucket").sortWithinPartitions("bucket", "node")
    alike = stored(members.select("bucket", "node", "digits").mapInArrow(verify, "node long, loc long").distinct(), "edit-links")
    # All that a node is linked to hangs together, so one link from each to the smallest of them is enough.
    least_of = alike.groupBy("node").agg(F.min("loc").alias("loc"), F.collect_set("loc").alias("linked"))
    labels = connected_components(least_of.select(F.explode(F.array_append("linked", F.col("node"))).alias("node"), "loc").distinct())
    groups = values.join(labels, "node", "left").select("fingerprint", F.coalesce("label", "node").alias("near_id"))
    return prints.select("doc_id", "fingerprint").join(groups, "fingerprint").where("doc_id > near_id").select(
        "doc_id", "near_id").distinct()

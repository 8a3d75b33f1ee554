"""Remove passages that an earlier document already has.

Texts are written in portions, each in the order of its ids. A portion knows the first place of
every run of ``window`` words in its own texts; what remains is to ask which of them other
portions have, too.

A count-min sketch answers for most. Its counters are dealt over partitions, and each portion
sends the counters that it touches. A partition merges these partial sketches and tells each
portion which of its counters were touched by others. The sketch may overestimate how often a
window occurs but never underestimates it, so a window that was counted once cannot be repeated.
Only the others are grouped, exactly, by two hashes with 95 bits together. Each portion learns which
of them start in a document with a smaller id elsewhere.

The number of partitions grows with the texts. So neither a sketch, nor a table of windows, nor a
list of one document's windows is ever in one place as a whole.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carecost.llm import batches as shared
from carecost.llm.batches import give_back, portions, stored, text_bytes, use_small_batches

# Python workers may not have this package on their path, so functions are sent by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(shared)

# An odd multiplier gives powers that can be undone modulo 2**64.
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
SPREAD = 0xD6E8FEB86659FD93
# Multipliers that spread a window's hash over the counters, one for each row of the sketch.
ROWS = (1, 0xA0761D6478BD642F)
SLICE_BITS = 25  # log2 of the counters that a partition has of one row
PORTION_TEXT = 4 << 20
BLOCK_TEXT = 800_000  # bytes of text hashed at a time
BREAK = b"\xff"  # no UTF-8 text has this byte
NO_ID = (1 << 63) - 1
POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the base and of its inverse."""
    if size not in POWERS:
        both = []
        for base in (BASE, UNBASE):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            both.append(np.cumprod(factors, dtype=np.uint64))
        POWERS.clear()
        POWERS[size] = both[0], both[1]
    return POWERS[size]


class Windows:
    """The word windows of some texts, hashed all at once from sums over their bytes.

    The words of all texts lie in one row, joined by one space. ``first`` has the place of each
    text's first word, and ``at`` the places where a window starts and ends in the same text.
    """

    def __init__(self, texts: list[bytes], window: int):
        split = [text.split() for text in texts]
        self.first = np.cumsum([0, *map(len, split)])
        self.text = b" ".join(chain.from_iterable(split))
        codes = np.frombuffer(self.text, np.uint8)
        self.ends = np.append(np.flatnonzero(codes == 32), len(codes)) if len(codes) else np.zeros(0, np.int64)
        self.starts = np.append(0, self.ends[:-1] + 1)[:len(self.ends)]
        self.window = window
        inside = np.ones(len(self.ends), bool)
        for back in range(1, window):
            inside[np.maximum(self.first[:-1], self.first[1:] - back)[np.diff(self.first) > 0]] = False
        self.at = np.flatnonzero(inside)
        if not len(self.at):
            self.hashes = np.zeros(0, np.uint64)
            return
        powers, inverse = _powers(1 << max(20, len(codes).bit_length()))
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + np.uint64(1)) * powers[:len(codes)], out=sums[1:])
        begins = self.starts[self.at]
        raw = (sums[self.ends[self.at + window - 1]] - sums[begins]) * inverse[begins]
        self.hashes = (raw ^ (raw >> np.uint64(32))) * np.uint64(SPREAD)

    def digests(self, which: np.ndarray) -> np.ndarray:
        """A second hash, 31 bits and of another kind, of some of the windows."""
        at = self.at[which]
        spans = zip(self.starts[at].tolist(), self.ends[at + self.window - 1].tolist())
        return np.fromiter((xxhash.xxh3_64_intdigest(self.text[a:b]) & 0x7FFFFFFF for a, b in spans), np.int32, len(at))

    def without(self, gone: np.ndarray) -> tuple[np.ndarray, list[str]]:
        """How many words each text loses if the windows ``gone`` go, and the text of its others."""
        edges = np.zeros(len(self.ends) + 1, np.int64)
        edges[self.at[gone]] += 1
        edges[self.at[gone] + self.window] -= 1
        covered = np.cumsum(edges[:-1]) > 0
        removed = np.diff(np.append(0, np.cumsum(covered))[self.first])
        kept = []
        for a, b, n in zip(self.first[:-1].tolist(), self.first[1:].tolist(), removed.tolist()):
            words = self.text[self.starts[a]:self.ends[b - 1]] if a < b else b""
            if n:
                split = words.split(b" ")
                words = b" ".join([split[w] for w in np.flatnonzero(~covered[a:b]).tolist()])
            kept.append(words.decode())
        return removed, kept


class Portion:
    """All windows of a portion. ``keys`` has the distinct hashes in order.

    ``first`` is where each of them occurs first, and ``which`` has the number in ``keys`` of
    every window. ``owners`` is the id of the document that a window is in.
    """

    def __init__(self, texts: list[list[bytes]], ids: np.ndarray, window: int):
        self.blocks = [Windows(block, window) for block in texts]
        self.edges = np.cumsum([0, *(len(block.at) for block in self.blocks)])
        self.keys, self.first, self.which = np.unique(
            np.concatenate([block.hashes for block in self.blocks]), return_index=True, return_inverse=True)
        owners, start = [], 0
        for block in self.blocks:
            owners.append(ids[start + np.searchsorted(block.first, block.at, "right") - 1])
            start += len(block.first) - 1
        self.owners = np.concatenate(owners)

    def digests(self, keys: np.ndarray) -> np.ndarray:
        """The second hash of some of the keys."""
        places = self.first[keys]
        out = np.zeros(len(places), np.int32)
        for block, start, end in zip(self.blocks, self.edges[:-1], self.edges[1:]):
            here = np.flatnonzero((places >= start) & (places < end))
            out[here] = block.digests(places[here] - start)
        return out


def _press(values: np.ndarray) -> bytes:
    """Numbers, compressed with their first bytes together, then their second bytes, and so on."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def _unpress(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order, by sorting: ``np.unique`` hashes them, which is slow for millions."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _steps(values: np.ndarray) -> np.ndarray:
    """From each of the ordered ``values`` to the next; their running sum gives them back."""
    return np.diff(values, prepend=values.dtype.type(0))


def _parts_of(counters: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The partitions of ordered counters, each with its place there."""
    own = (counters >> np.uint64(SLICE_BITS)).astype(np.int64)
    starts = np.flatnonzero(np.diff(own, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(own)]):
        yield int(own[start]), slice(start, end)


def _counters(keys: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The counter of each key in a row of 2**bits. In the first row they are in the keys' order."""
    return (keys * np.uint64(ROWS[row])) >> np.uint64(64 - bits)


def _batch(columns: dict[str, list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns.values())), list(columns))


def _marks(answers: list[dict] | None) -> dict[int, np.ndarray]:
    return {answer["part"]: np.unpackbits(np.frombuffer(answer["marks"], np.uint8)) for answer in answers or []}


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Portions of the documents of a task, in the order of their ids, with compressed texts."""
    press = zstandard.ZstdCompressor(level=3)

    def portion(held: list[pa.RecordBatch], size: int) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        rows = rows.take(pc.sort_indices(rows["doc_id"])).combine_chunks()
        texts = list(chain.from_iterable(map(text_bytes, rows.to_batches())))
        block = np.cumsum(list(map(len, texts))) // BLOCK_TEXT
        starts = np.flatnonzero(np.diff(block, prepend=-1)).tolist()
        blocks = [press.compress(BREAK.join(texts[a:b])) for a, b in zip(starts, [*starts[1:], len(texts)])]
        whole = lambda name: pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()),
                                                      pa.concat_arrays(rows[name].chunks))
        return pa.RecordBatch.from_arrays(
            [pa.array([uuid.uuid4().hex]), pa.array([size], pa.int64()), whole("doc_id"), whole("kept"),
             pa.array([blocks], pa.list_(pa.binary()))], ["portion", "bytes", "ids", "kept", "texts"])

    held, size = [], 0
    for batch in portions(batches, limit=PORTION_TEXT // 4):
        held.append(batch)
        size += pc.sum(pc.binary_length(batch.column("text"))).as_py() or 0
        if size >= PORTION_TEXT:
            yield portion(held, size)
            held, size = [], 0
    if held:
        yield portion(held, size)


def _texts(row: dict) -> list[list[bytes]]:
    reader = zstandard.ZstdDecompressor()
    return [reader.decompress(block).split(BREAK) for block in row["texts"]]


def _ids(row: dict) -> np.ndarray:
    return np.array([NO_ID if i is None else i for i in row["ids"]], np.int64)


def _one_by_one(work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]
                ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``work`` to each portion; its memory is free again before the next one is read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(batch.num_rows):
                yield from work(batch.slice(number, 1))
                give_back()

    return run


def _sketch(window: int, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send the counters that each portion touches to their partitions."""

    def send(portion: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        row = portion.to_pylist()[0]
        keys = _distinct(np.concatenate([Windows(texts, window).hashes for texts in _texts(row)]))
        for number in range(len(ROWS)):
            counters = _distinct(_counters(keys, number, bits))
            sent = [(part, _press(_steps(counters[own].astype(np.uint32) & np.uint32((1 << SLICE_BITS) - 1))))
                    for part, own in _parts_of(counters)]
            if sent:
                parts, seen = zip(*sent)
                yield _batch({"row": [number] * len(sent), "part": parts, "portion": [row["portion"]] * len(sent),
                              "seen": seen})

    return _one_by_one(send)


def _merge(sent: pa.Table) -> pa.Table:
    """Merge the partial sketches of one partition; mark the counters that several portions touch."""
    own = [np.cumsum(_unpress(seen.as_py(), np.uint32), dtype=np.uint32) for seen in sent["seen"]]
    _, which, touched = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
    several = np.split(touched[which] > 1, np.cumsum(list(map(len, own)))[:-1])
    marks = [np.packbits(here).tobytes() for here in several]
    return pa.table({"portion": sent["portion"], "row": sent["row"], "part": sent["part"], "marks": marks})


def _candidates(window: int, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send the windows that other portions may have, with the smallest id here, to be grouped."""

    def send(portion: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        row = portion.select(["portion", "ids", "texts", "answers"]).to_pylist()[0]
        own = Portion(_texts(row), _ids(row), window)
        found = np.ones(len(own.keys), bool)
        for number in range(len(ROWS)):
            marks = _marks([answer for answer in row["answers"] or [] if answer["row"] == number])
            counters, which = np.unique(_counters(own.keys, number, bits), return_inverse=True)
            for part, here in _parts_of(counters):
                marks[part] = marks[part][:here.stop - here.start]
            if len(counters):
                found &= np.concatenate([marks[part] for part in sorted(marks)])[which] == 1
        for part, here in _parts_of(_counters(own.keys, 0, bits)):
            sent = here.start + np.flatnonzero(found[here])
            if len(sent):
                yield _batch({"part": [part], "portion": [row["portion"]], "sent": [np.packbits(found[here]).tobytes()],
                              "keys": [_press(_steps(own.keys[sent]))], "checks": [_press(own.digests(sent))],
                              "ids": [_press(own.owners[own.first[sent]])]})

    return _one_by_one(send)


def _settle(sent: pa.Table) -> pa.Table:
    """Group equal windows, and mark those that start in a document with a smaller id elsewhere."""
    columns = [[_unpress(value.as_py(), kind) for value in sent[name]]
               for name, kind in (("keys", np.uint64), ("checks", np.int32), ("ids", np.int64))]
    keys = np.concatenate([np.cumsum(steps, dtype=np.uint64) for steps in columns[0]])
    checks, ids = map(np.concatenate, columns[1:])
    order = np.lexsort((ids, checks, keys))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(keys[order]) != 0) | (np.diff(checks[order]) != 0)
    smallest = ids[order][new][np.cumsum(new) - 1]
    later = np.zeros(len(order), bool)
    later[order] = ids[order] > smallest
    marks, start = [], 0
    for among, steps in zip(sent["sent"], columns[0]):
        all_here = np.unpackbits(np.frombuffer(among.as_py(), np.uint8))
        all_here[all_here == 1] = later[start:start + len(steps)]
        start += len(steps)
        marks.append(np.packbits(all_here).tobytes())
    return pa.table({"portion": sent["portion"], "part": sent["part"], "marks": marks})


def _remove(window: int, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Remove the windows that an earlier document has, in this portion or elsewhere."""

    def remove(portion: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        row, carried = portion.select(["texts", "ids", "answers"]).to_pylist()[0], portion.column("kept").flatten()
        texts = _texts(row)
        own = Portion(texts, _ids(row), window)
        elsewhere, marks = np.zeros(len(own.keys), bool), _marks(row["answers"])
        for part, here in _parts_of(_counters(own.keys, 0, bits)):
            if part in marks:
                elsewhere[here] = marks[part][:here.stop - here.start]
        gone = elsewhere[own.which] | (own.owners > own.owners[own.first][own.which])
        start = 0
        for block, words, a, b in zip(texts, own.blocks, own.edges[:-1], own.edges[1:]):
            removed, kept = words.without(gone[a:b])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"][start:start + len(block)], pa.int64()),
                 pa.array([text.decode() for text in block], pa.string()), pa.array(np.diff(words.first)),
                 pa.array(removed), pa.array(kept, pa.string()), carried.slice(start, len(block))],
                ["doc_id", "text", "n_words", "n_removed", "kept_text", "kept"])
            start += len(block)

    return _one_by_one(remove)


def sketch_bits(text_size: int) -> int:
    """log2 of the counters in a row of the sketch: twelve or more for every word of six bytes."""
    return max(SLICE_BITS, int(text_size * 2).bit_length())


def remove_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text",
                             keep: list[str | Column] | None = None) -> DataFrame:
    """Remove each word covered by a window that also starts in a document with a smaller id.

    Returns ``doc_id``, the whole ``text``, ``n_words``, ``n_removed``, ``kept_text`` and the
    struct ``kept``, which carries the columns in ``keep`` (by default the id). ``kept_text`` has
    the kept words joined by one space. A null text counts as empty. A null id counts as larger
    than any other; rows with the same id, or without one, remove nothing from each other. An
    empty table gives no rows.
    """
    use_small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       F.struct(*(keep or [id_col])).alias("kept"))
    kept_type = rows.schema["kept"].dataType
    portion_type = T.StructType([
        T.StructField("portion", T.StringType()), T.StructField("bytes", T.LongType()),
        T.StructField("ids", T.ArrayType(T.LongType())), T.StructField("kept", T.ArrayType(kept_type)),
        T.StructField("texts", T.ArrayType(T.BinaryType()))])
    kept = stored(rows.mapInArrow(_gather, portion_type), "passage-texts")
    bits = sketch_bits(kept.agg(F.sum("bytes")).first()[0] or 0)

    def answered(answers: DataFrame, fields: list[str]) -> DataFrame:
        """The portions with what partitions answered them; only the short answers are held in memory.

        Every use takes the same columns of the portions, so that Spark moves the texts only once.
        """
        own = answers.groupBy("portion").agg(F.collect_list(F.struct(*fields)).alias("answers"))
        return kept.drop("bytes").join(own.hint("shuffle_hash"), "portion", "left")

    touched = kept.select("portion", "texts").mapInArrow(
        _sketch(window, bits), "row long, part long, portion string, seen binary")
    counted = touched.groupBy("row", "part").applyInArrow(_merge, "portion string, row long, part long, marks binary")
    sent = answered(counted, ["row", "part", "marks"]).mapInArrow(
        _candidates(window, bits), "part long, portion string, sent binary, keys binary, checks binary, ids binary")
    settled = sent.groupBy("part").applyInArrow(_settle, "portion string, part long, marks binary")
    result = T.StructType([
        T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
        T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
        T.StructField("kept_text", T.StringType()), T.StructField("kept", kept_type)])
    return answered(settled, ["part", "marks"]).mapInArrow(_remove(window, bits), result)

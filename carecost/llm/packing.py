"""Pack documents into training sequences of a fixed length.

Each document is tokenised, closed with an end mark and cut into pieces no longer than a
sequence. Pieces are dealt at random into groups of a bounded total size, and each group is
packed by itself with first-fit decreasing: longest piece first, into the first sequence that
still has room. A tournament tree over the free room of the sequences finds that sequence in
logarithmic time. Only the spans of the pieces are shuffled, never texts or tokens.
"""

from __future__ import annotations

import functools
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.llm.batches import WordIds, identified, portions

SPANS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PLACED = f"{SPANS}, sequence_id long, offset long"


class WordEncoder(WordIds):
    """Token ids of whole texts, encoding each distinct word once.

    For tokenizers whose pre-tokenizer never joins characters across white space and drops it,
    a text's ids are those of its words in order. Words are cut at ASCII white space only, so
    any rarer space stays inside its word and is left to the tokenizer. The tokenizer ignores
    case and cuts between a letter or digit and a mark behind it. So A-Z are made small first and
    words are cut there too, which leaves far fewer distinct ones, but for texts that may hold a
    special token.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        super().__init__()

    def learn(self, words: list[bytes]) -> tuple[array, list[int]]:
        flat, sizes = array("I"), []
        for encoded in self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False):
            flat.fromlist(ids := encoded.ids)
            sizes.append(len(ids))
        return flat, sizes

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """One array of ids for each text; null is empty.

        Arrow splits the texts and numbers their distinct words, so Python looks up each of those once.
        """
        texts = pc.fill_null(texts, "")
        parted = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z0-9])([!-/:-@\[-`{-~])", r"\1 \2")
        split = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, parted))
        words = split.flatten().dictionary_encode()
        at = self.find(words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist())
        return self.gather(at[words.indices.to_numpy()], split.value_lengths().to_numpy())


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker. Common words stay known from task to task."""
    return WordEncoder(path)


def token_spans(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2,
                id_col: str = "doc_id", text_col: str = "text", remembered: int = 600_000) -> DataFrame:
    """The pieces of every document: where each starts, its length and a checksum of its ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in portions(batches, limit=2 << 20):
            rows: list[tuple] = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4", copy=False)
                rows += [(doc_id, at, len(piece), zlib.crc32(piece.tobytes()), len(ids))
                         for at in range(0, len(ids), length) for piece in [ids[at:at + length]]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
        encoder.forget(keep=remembered)

    return identified(docs, id_col, text_col).mapInArrow(cut, SPANS)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset there.

    ``room`` is a tournament tree: leaf ``width + b`` has the free room of bin ``b``, and every
    inner node the larger of its two children.
    """
    width = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [capacity] * (2 * width)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        size, node = int(lengths[item]), 1
        while node < width:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - width, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2, group_chars: int = 32_000_000,
         id_col: str = "doc_id", text_col: str = "text", remembered: int = 600_000) -> DataFrame:
    """Place every piece of every document: ``sequence_id`` and ``offset`` next to its span.

    Offsets in a sequence have no gaps. A null or empty text is the end mark alone. Rows that
    repeat an id, or have none, are packed like any other. An empty table gives no rows.
    ``group_chars`` bounds the text whose spans are packed together; a document counts as 100
    characters besides its own, so that very short ones don't fill a group with spans. Workers
    keep the ids of about ``remembered`` words from task to task, at some 150 bytes each.
    """
    chars = docs.agg(F.sum(F.coalesce(F.length(F.col(text_col).cast("string")), F.lit(0)) + 100)).first()[0] or 0
    groups = 1 + chars // group_chars

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        bins, offsets = first_fit_decreasing(table.column("length").to_numpy(), length)
        first = table.column("deal")[0].as_py() << 32
        placed = table.drop_columns(["deal"])
        return placed.append_column("sequence_id", pa.array(first + bins)).append_column("offset", pa.array(offsets))

    spans = token_spans(docs, tokenizer_path, length, end_id, id_col, text_col, remembered)
    dealt = spans.withColumn("deal", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    return dealt.groupBy("deal").applyInArrow(fill, PLACED)

"""Encode texts as ids of a published SentencePiece model, and decode them.

The distinct words of a batch, each with its mark for the space before it, are sorted, which
lines them up as a depth-first walk of their trie. The Viterbi pass keeps its forward scores on
the current path, so words with a common start share the work for it.

A unigram model takes the path with the highest sum of scores. A byte-pair model has merges
instead: a piece may follow another only if merging would leave the two as they are, and then
exactly one path leads to each place.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.llm.batches import WordIds, identified, portions

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class Place(dict):
    """The longest start of a piece that a text ends with; leads to the next place by character.

    ``pieces`` has the length and id of each piece that the text ends with, the longest first.
    """

    def __init__(self, text: str, model: Subwords):
        super().__init__()
        self.text, self.model, ids = text, model, model.piece_ids
        self.pieces = [(len(text) - at, ids[text[at:]]) for at in range(len(text)) if text[at:] in ids]

    def __missing__(self, char: str) -> Place:
        text = self.text + char
        while text not in self.model.begins:
            text = text[1:]
        self[char] = place = self.model.place(text)
        return place


class Subwords(WordIds):
    """The pieces of a model file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.names = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.piece_ids = {self.names[i]: i for i in plain}
        self.lengths = list(map(len, self.names))
        self.scores = [model.get_score(i) for i in range(size)]
        self.bytes = {int(self.names[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.unknown = model.unk_id()
        self.content = [b"" if model.is_control(i) else self.names[i].replace(SPACE, " ").encode() for i in range(size)]
        for value, i in self.bytes.items():
            self.content[i] = bytes([value])
        # Merges are ranked, so a byte-pair model's scores are whole numbers.
        self.merges = all(self.scores[i] == int(self.scores[i]) for i in plain)
        self.begins = {name[:end] for name in self.piece_ids for end in range(len(name) + 1)} | {""}
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.forget_pairs()
        super().__init__()

    def forget_pairs(self) -> None:
        self.places: dict[str, Place] = {}
        self.pairs: dict[int, bool] = {}

    def place(self, text: str) -> Place:
        if text not in self.places:
            self.places[text] = Place(text, self)
        return self.places[text]

    def _halves(self, piece: int) -> tuple[int, int] | None:
        """The two pieces that the last merge of ``piece`` joins; None if merging never makes it.

        Merging joins the neighbours with the highest score, the leftmost of equals. A single
        character has no halves: (-1, -1).
        """
        if piece not in self.halves:
            parts, last = list(self.names[piece]), (-1, -1)
            while ranked := [(-self.scores[self.piece_ids[a + b]], i)
                             for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.piece_ids]:
                at = min(ranked)[1]
                last = tuple(self.piece_ids.get(part, -1) for part in parts[at:at + 2])
                parts[at:at + 2] = ["".join(parts[at:at + 2])]
            self.halves[piece] = last if len(parts) == 1 else None
        return self.halves[piece]

    def _stays(self, before: int, piece: int) -> bool:
        """Whether merging leaves ``piece`` as it is after ``before`` (-1: after no piece).

        Merges are undone from the last to the first. Whatever meets at the border must not have
        a merge that comes before the one just undone.
        """
        if self._halves(piece) is None:
            return False
        left, right, undone = before, piece, -np.inf
        while left >= 0 and right >= 0:
            joined = self.piece_ids.get(self.names[left] + self.names[right])
            if joined is not None and self.scores[joined] > undone:
                return False
            inner, outer = self._halves(left)[1], self._halves(right)[0]
            if inner >= 0 and (outer < 0 or self.scores[left] < self.scores[right]):
                left, undone = inner, self.scores[left]
            else:
                # Of equal merges the left one comes first, so here an equal one counts too.
                right, undone = outer, self.scores[right] - 0.5
        return True

    def _unseen(self, char: str) -> list[int]:
        return [self.bytes[b] for b in char.encode("utf-8", "replace")] if self.bytes else [self.unknown]

    def learn(self, words: list[str]) -> tuple[array, list[int]]:
        if len(self.pairs) > self.capacity:
            self.forget_pairs()
        words.sort()
        flat, sizes = array("I"), []
        # For each end on the current path: the place there, the last piece (-1: a character
        # without one), and the score up to there, which merges don't need.
        places, last, totals = [self.place("")], [-1], [0.0]
        previous, pairs, count, lengths = "", self.pairs, len(self.names), self.lengths
        for word in words:
            end = 0
            for old, new in zip(previous, word):
                if old != new:
                    break
                end += 1
            del places[end + 1:], last[end + 1:], totals[end + 1:]
            place = places[end]
            for char in word[end:]:
                end += 1
                place = place[char]
                best = -1
                if self.merges:
                    for size, piece in place.pieces:
                        pair = last[end - size] * count + piece
                        if pair not in pairs:
                            pairs[pair] = self._stays(last[end - size], piece)
                        if pairs[pair]:
                            best = piece
                            break
                else:
                    total = totals[end - 1] - 100.0
                    if place.pieces:
                        total, _, best = max((totals[end - size] + self.scores[piece], size, piece)
                                             for size, piece in place.pieces)
                    totals.append(total)
                places.append(place)
                last.append(best)
            ids = []
            while end:
                piece = last[end]
                if piece >= 0:
                    ids.append(piece)
                    end -= lengths[piece]
                else:
                    ids += reversed(self._unseen(word[end - 1]))
                    end -= 1
            ids.reverse()
            flat.fromlist(ids)
            sizes.append(len(ids))
            previous = word
        return flat, sizes

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return self.look_up([WORD.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts])

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.content[i] for i in ids]).decode("utf-8", "replace").removeprefix(" ")


@functools.cache
def subwords(path: str) -> Subwords:
    """One model for each Python worker, so that its words serve all of the worker's tasks."""
    return Subwords(path)


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the ``ids`` of every document, as the model's own library gives them.

    Null and empty texts have no ids. Characters without a piece become the ids of their bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            ids = subwords(model_path).encode([text or "" for text in batch.column("text").to_pylist()])
            ends = np.cumsum([0, *map(len, ids)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).view(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    return identified(docs, id_col, text_col).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add the ``text`` of each row of ``encoded`` (``doc_id``, ``ids``); null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column("ids")), 0).to_numpy(zero_copy_only=False)
            ids, ends = batch.column("ids").flatten().to_numpy(zero_copy_only=False), np.cumsum(sizes)
            texts = [subwords(model_path).decode(ids[start:end].tolist()) for start, end in zip(ends - sizes, ends)]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")).mapInArrow(
        run, "doc_id long, ids array<int>, text string")

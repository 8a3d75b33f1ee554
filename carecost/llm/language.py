"""Identify the language of a text by cross-parsing it against labelled text of each language.

A text is cut into the longest phrases that occur somewhere in a language's sample. The better
the language fits, the longer the phrases and the fewer of them. A suffix automaton of the
sample follows such a phrase one character at a time, whatever the sample's length; its
transitions are held in one table, so that numpy parses many pieces of text side by side.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.llm.batches import identified, portions

UNKNOWN = "und"
PIECE = 512
SKIP = 255


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that accepts every substring of ``codes``."""
    moves: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for code in codes:
        new = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in moves[at]:
            moves[at][code] = new
            at = link[at]
        if at >= 0:
            target = moves[at][code]
            if longest[at] + 1 == longest[target]:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                longest.append(longest[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(code) == target:
                    moves[at][code] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return moves


@dataclass
class LanguageModel:
    """For each language a transition table over a small set of codes.

    Code 0 is a letter that no sample has, and 1 any run of characters that aren't letters. The
    most frequent letters have a code each. If there are more letters than codes, the others are
    spelled with two codes or more, so that tables stay small for any script. ``alphabet`` has a
    row for each character: its codes, filled up with ``SKIP``.

    An entry is twice the row offset of the next state, plus one if the character did not
    continue the phrase and starts the next one.
    """

    languages: list[str]
    alphabet: np.ndarray
    tables: list[np.ndarray]
    bits: list[float]
    width: int

    @staticmethod
    def learn(samples: dict[str, str], width: int = 64) -> LanguageModel:
        """``samples``: text of each language; ``width``: the number of codes."""
        letters = [ord(c) for c, _ in Counter(filter(str.isalpha, "".join(samples.values()).lower())).most_common()]
        size, length, leads = width - 2, 1, 0  # the last ``leads`` codes begin a spelling of ``length`` codes
        while len(letters) > size - leads + leads * size ** (length - 1):
            length, leads = (length, leads + 1) if 0 < leads < size // 4 else (length + 1, 1)
        alphabet = np.full((0x110000, length), SKIP, np.uint8)
        alphabet[:, 0] = np.fromiter((not chr(c).isalpha() for c in range(0x110000)), np.uint8, 0x110000)
        single = size - leads
        alphabet[letters[:single], 0] = np.arange(2, 2 + len(letters[:single]))
        for rank, char in enumerate(letters[single:]):
            digits = [rank // size ** at % size for at in reversed(range(length))]
            alphabet[char] = [2 + single + digits[0], *[2 + digit for digit in digits[1:]]]
        model = LanguageModel(sorted(samples), alphabet, [], [], width)
        for language in model.languages:
            codes = model.codes(samples[language])
            moves = suffix_automaton(codes.tolist())
            first = np.ones(width, np.int32)  # an unseen character is a phrase of its own
            for code, target in moves[0].items():
                first[code] = 2 * width * target + 1
            table = np.tile(first, (len(moves), 1))
            for state, own in enumerate(moves[1:], 1):
                for code, target in own.items():
                    table[state, code] = 2 * width * target
            model.tables.append(table.ravel())
            model.bits.append(float(np.log2(len(codes) + 2)))
        return model

    def codes(self, text: str) -> np.ndarray:
        codes = self.alphabet[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
        first = codes[:, 0]
        codes = codes[(first != 1) | (np.append(0, first[:-1]) != 1)].ravel()
        return codes[codes != SKIP] if self.alphabet.shape[1] > 1 else codes

    def phrases(self, texts: list[str]) -> np.ndarray:
        """The number of phrases of each text (rows) in each language (columns).

        Long texts are parsed in pieces, which all languages cut alike.
        """
        codes = [self.codes(text) for text in texts]
        owner = np.repeat(np.arange(len(codes)), [-(-len(c) // PIECE) for c in codes])
        pieces = [c[at:at + PIECE] for c in codes for at in range(0, len(c), PIECE)]
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(-sizes, kind="stable")
        grid = np.zeros((PIECE, len(pieces)), np.uint8)
        for column, piece in enumerate(order.tolist()):
            grid[:sizes[piece], column] = pieces[piece]
        alive = np.searchsorted(-sizes[order], -np.arange(PIECE), "left")
        out = np.zeros((len(texts), len(self.tables)))
        for language, table in enumerate(self.tables):
            state, found = np.zeros(len(pieces), np.int32), np.zeros(len(pieces), np.int32)
            for step in range(PIECE):
                n = alive[step]
                if not n:
                    break
                moved = table[state[:n] + grid[step, :n]]
                found[:n] += moved & 1
                state[:n] = moved >> 1
            np.add.at(out[:, language], owner[order], found)
        return out


def labelled_samples(labelled: DataFrame, sample_chars: int) -> dict[str, str]:
    """About ``sample_chars`` characters of text for each value of ``lang`` that has letters.

    A document gives an eighth of that at most, from its first letter on. Documents are drawn by
    a hash of their id and text. How many are needed follows from what each could give, so the
    driver gets a bounded amount of text from tables of any size. The first in the order of the
    hash is always drawn: no language goes without a sample.
    """
    piece = F.substring(F.regexp_replace("text", r"^\P{L}+", ""), 1, sample_chars // 8)
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / (1 << 20)
    usable = labelled.where("lang IS NOT NULL").select("lang", piece.alias("text"), draw.alias("draw")).where("length(text) > 0")
    sizes = usable.groupBy("lang").agg(F.sum(F.length("text")).alias("chars"), F.min("draw").alias("first")).collect()
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], max(r["first"], min(1.0, 3 * sample_chars / r["chars"])))])
    drawn = usable.where(F.col("draw") <= share[F.col("lang")]).distinct()
    samples: dict[str, str] = {r["lang"]: "" for r in sizes}
    for row in sorted(drawn.collect(), key=lambda r: (r["lang"], r["draw"], r["text"])):
        if len(samples[row["lang"]]) < sample_chars:
            samples[row["lang"]] += row["text"] + "\n"
    return {lang: text[:sample_chars] for lang, text in samples.items()}


def identify_language(docs: DataFrame, labelled: DataFrame, sample_chars: int = 20_000, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; at most ``sample_chars`` characters of
    each language are learned from, an eighth of that from one document. The language with the fewest phrases wins, each phrase
    weighted by the bits that name a place in the sample. ``score`` is its probability if the
    bits are taken as code lengths. A text that is null or has no letter is ``und`` with score
    0. If nothing is labelled, all others are ``und`` too, with a null score. Ties go to the
    first language in order.
    """
    samples = labelled_samples(labelled, sample_chars)
    model = docs.sparkSession.sparkContext.broadcast(LanguageModel.learn(samples) if samples else None)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            known = [i for i, text in enumerate(texts) if any(map(str.isalpha, text))]
            languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            if not model.value:
                for i in known:
                    scores[i] = None
            elif known:
                cost = model.value.phrases([texts[i] for i in known]) * np.array(model.value.bits)
                best = cost.argmin(1)
                sure = 1 / np.exp2(np.minimum(0, cost.min(1, keepdims=True) - cost)).sum(1)
                for i, language, score in zip(known, best.tolist(), sure.tolist()):
                    languages[i], scores[i] = model.value.languages[language], score
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return identified(docs, id_col, text_col).mapInArrow(predict, "doc_id long, lang_pred string, score double")

"""Keep documents of good quality: base rules, then boosted trees over counts of each text.

The counts of all texts are written once. A few thousand labelled rows of them teach the trees,
which are small enough to be sent to every task; scoring never reads a text again.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.llm import batches as shared
from carecost.llm.batches import identified, portions, stored, text_bytes

# Python workers may not have this package on their path, so functions are sent by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(shared)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_lines",
          "n_capitals", "n_marks", "n_digits"]
SYMBOLS, CAPITALS, MARKS, DIGITS = b"#*$%&|<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,;:!?", b"0123456789"
# White space, and the bytes that continue a character in UTF-8: without them one byte per letter is left.
UNCOUNTED = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

# What the trees see, and in which direction the score may go as it rises (0: any).
FEATURES = {"words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeats": -1, "distinct": 0,
            "line_words": 0, "capitals": -1, "marks": 0, "digits": 0}


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a run of ``width`` words found twice or more in ``words``."""
    runs = list(zip(*[words[i:] for i in range(width)]))
    if len(set(runs)) == len(runs):
        return 0
    times = Counter(runs)
    starts = np.fromiter((times[run] > 1 for run in runs), bool, len(runs))
    covered = np.zeros(len(words), bool)
    for i in range(width):
        covered[i:i + len(runs)] |= starts
    return int(covered.sum())


def count_text(text: bytes) -> tuple[int, ...]:
    """The ``COUNTS`` of one UTF-8 text. Words are what ASCII white space separates."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    among = [len(text) - len(text.translate(None, some)) for some in (SYMBOLS, CAPITALS, MARKS, DIGITS)]
    return (len(words), len(text.translate(None, UNCOUNTED)), among[0], len(lines) - len(set(lines)),
            repeated_words(words), len(set(words)), len(lines), *among[1:])


def features(counts: np.ndarray) -> np.ndarray:
    """The ``FEATURES`` of texts from their ``COUNTS`` (one row per text)."""
    words, chars, symbols, dup_lines, repeats, distinct, lines, capitals, marks, digits = counts.T.astype(float)
    n, letters = np.maximum(words, 1), np.maximum(chars, 1)
    return np.column_stack([np.log1p(words), chars / n, symbols / letters, dup_lines / np.maximum(lines, 1), repeats / n,
                            distinct / n, words / np.maximum(lines, 1), capitals / letters, marks / n, digits / letters])


class Forest:
    """Gradient-boosted regression trees for a 0 or 1 label, as flat arrays of nodes.

    The children of a node lie side by side at ``child``. A leaf is its own child and no value
    passes its threshold, so all rows walk ``depth`` steps through all trees together.
    ``directions`` has 1 (or -1) for a feature whose rise may never lower (raise) the score.
    """

    def __init__(self, directions: Sequence[int], depth: int = 4, trees: int = 80, rate: float = 0.2,
                 bins: int = 64, least: float = 2.0):
        self.directions, self.depth, self.trees, self.rate = directions, depth, trees, rate
        self.bins, self.least = bins, least
        self.feature, self.threshold, self.child, self.value, self.roots = [], [], [], [], []
        self.start = 0.0

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> Forest:
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins + 1)[1:-1])) for column in rows.T]
        binned = np.column_stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)])
        mean = np.clip(labels.mean(), 0.001, 0.999)
        self.start = float(np.log(mean / (1 - mean)))
        total = np.full(len(rows), self.start)
        for _ in range(self.trees):
            likely = 1 / (1 + np.exp(-total))
            self.roots.append(self._node())
            self._grow(self.roots[-1], np.arange(len(rows)), binned, cuts, labels - likely, likely * (1 - likely),
                       self.depth, (-np.inf, np.inf), total)
        for name in ("feature", "threshold", "child", "value", "roots"):
            setattr(self, name, np.array(getattr(self, name)))
        return self

    def _node(self) -> int:
        self.feature.append(0)
        self.threshold.append(np.inf)
        self.child.append(len(self.child))
        self.value.append(0.0)
        return len(self.child) - 1

    def _grow(self, node: int, own: np.ndarray, binned: np.ndarray, cuts: list[np.ndarray], slope: np.ndarray,
              curve: np.ndarray, depth: int, bounds: tuple[float, float], total: np.ndarray) -> None:
        """Split ``node`` where it helps the most and no direction is broken, else make it a leaf."""
        pull, weight = slope[own].sum(), curve[own].sum()
        best = (1e-6, None)
        for f, direction in enumerate(self.directions if depth else []):
            size = len(cuts[f]) + 1
            pulls = np.cumsum(np.bincount(binned[own, f], slope[own], size))[:-1]
            weights = np.cumsum(np.bincount(binned[own, f], curve[own], size))[:-1]
            low, high = (np.clip(p / (w + 1), *bounds) for p, w in ((pulls, weights), (pull - pulls, weight - weights)))
            here = np.clip(pull / (weight + 1), *bounds)
            gain = (_worth(pulls, weights, low) + _worth(pull - pulls, weight - weights, high) - _worth(pull, weight, here))
            allowed = (weights >= self.least) & (weight - weights >= self.least) & (direction * (high - low) >= 0)
            gain = np.where(allowed, gain, 0)
            if len(gain) and gain.max() > best[0]:
                at = int(gain.argmax())
                best = (gain[at], (f, at, (low[at] + high[at]) / 2))
        if best[1] is None:
            self.value[node] = self.rate * float(np.clip(pull / (weight + 1), *bounds))
            total[own] += self.value[node]
            return
        f, at, middle = best[1]
        left, right = self._node(), self._node()
        self.feature[node], self.threshold[node], self.child[node] = f, float(cuts[f][at]), left
        limits = {0: (bounds, bounds), 1: ((bounds[0], middle), (middle, bounds[1])),
                  -1: ((middle, bounds[1]), (bounds[0], middle))}[self.directions[f]]
        passes = binned[own, f] > at
        for part, side, limit in ((left, ~passes, limits[0]), (right, passes, limits[1])):
            self._grow(part, own[side], binned, cuts, slope, curve, depth - 1, limit, total)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """How likely label 1 is for each row, from 0 to 1."""
        at = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        own = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            at = self.child[at] + (rows[own, self.feature[at]] > self.threshold[at])
        return 1 / (1 + np.exp(-self.start - self.value[at].sum(axis=1)))


def _worth(pull: np.ndarray, weight: np.ndarray, value: np.ndarray) -> np.ndarray:
    """How much a leaf with this value lowers the loss."""
    return 2 * pull * value - (weight + 1) * value * value


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        counts = np.array([count_text(text) for text in text_bytes(batch)], np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, counts.T)], ["doc_id", *COUNTS])


def quality(docs: DataFrame, labelled: DataFrame, shortest: int = 50, most_repeated: int = 50,
            most_labelled: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, its ``COUNTS``, ``base_failed``, ``score`` and ``kept``.

    The base rules reject texts of fewer than ``shortest`` words, and those with more than
    ``most_repeated`` percent of their words in repeated runs of three. Others are kept from a
    score of one half. ``labelled`` has ``doc_id`` and ``quality`` (1: good, 0: bad); the trees
    learn from about ``most_labelled`` of its rows at most. An id labelled both ways counts as
    bad, a null label or id not at all. If nothing is labelled, every score is 1.

    A null or empty text has no words and fails. Repeated rows and rows without an id get a
    row each; an empty table gives none.
    """
    counts = stored(identified(docs, id_col, text_col).mapInArrow(
        _count, "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS)), "text-counts")
    usable = labelled.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = most_labelled / max(1, usable.count())
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    known = np.array(counts.join(drawn, "doc_id").select(*COUNTS, "quality").collect(), np.int64)
    known = known[np.lexsort(known.T)] if len(known) else known  # the same trees in whatever order rows arrive
    forest = Forest(list(FEATURES.values())).fit(features(known[:, :-1]), known[:, -1]) if len(known) else None
    model = docs.sparkSession.sparkContext.broadcast(forest)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([batch.column(name).to_numpy() for name in COUNTS])
            scores = model.value.score(features(rows)) if model.value else np.ones(len(rows))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    scored = counts.mapInArrow(judge, ", ".join(f"{f.name} long" for f in counts.schema) + ", score double")
    failed = (F.col("n_words") < shortest) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= 0.5))

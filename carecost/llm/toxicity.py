"""Score texts for toxicity with a small recurrent network, trained and run in numpy.

Every word enters as the sum of its own vector and the mean vector of its character trigrams,
so unseen spellings still say something. A gated recurrent network reads windows of words in
both directions, attention pools what it noted at each word, and a logistic unit scores the
window. A document scores as high as the highest of its overlapping windows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.llm.batches import identified, portions

WORD = re.compile(r"\w+")
WINDOW, STRIDE = 64, 32
TRIGRAMS = 4096


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def window_starts(count: int) -> range:
    """Starts of the windows that cover ``count`` words, each overlapping the next by half."""
    return range(0, max(1, count - WINDOW + STRIDE), STRIDE) if count else range(0)


def trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character trigrams of all words (with a mark at both ends) and where each word's start."""
    codes = np.frombuffer("".join([f"\x02{w}\x03" for w in words]).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 2)
    inside = np.arange(sizes.sum()) + np.repeat(2 * np.arange(len(words)), sizes)
    key = (codes[inside] * np.uint64(0x9E3779B1) + codes[inside + 1] * np.uint64(0x85EBCA77) + codes[inside + 2] * np.uint64(0xC2B2AE3D))
    return ((key ^ (key >> np.uint64(15))) % np.uint64(TRIGRAMS)).astype(np.int64), ends - sizes - 2 - 2 * np.arange(len(words))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """The network's weights. ``vocabulary`` gives known words their vectors; others share vector 0."""

    def __init__(self, vocabulary: dict[str, int], inputs: int = 8, hidden: int = 8, seed: int = 1):
        rng = np.random.default_rng(seed)
        scaled = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.vocabulary, self.hidden = vocabulary, hidden
        self.weights = {
            "word": 0.1 * rng.standard_normal((len(vocabulary) + 1, inputs)).astype(np.float32),
            "char": 0.1 * rng.standard_normal((TRIGRAMS, inputs)).astype(np.float32),
            "attend": scaled(2 * hidden, hidden), "focus": scaled(hidden), "out": scaled(2 * hidden),
            "bias": np.zeros(1, np.float32),
        }
        for way in ("ahead", "back"):
            self.weights |= {f"{way}_in": scaled(inputs, 3 * hidden), f"{way}_own": scaled(hidden, 3 * hidden),
                             f"{way}_bias": np.zeros(3 * hidden, np.float32)}

    def vectors(self, words: list[str]) -> tuple[np.ndarray, tuple]:
        """The input vector of each word, and what their gradient needs."""
        known = np.fromiter((self.vocabulary.get(w, 0) for w in words), np.int64, len(words))
        grams, starts = trigrams(words)
        sizes = np.diff(np.append(starts, len(grams)))
        means = np.add.reduceat(self.weights["char"][grams], starts) / sizes[:, None].astype(np.float32)
        return self.weights["word"][known] + means, (known, grams, sizes)

    def read(self, way: str, inputs: np.ndarray, grid: np.ndarray, mask: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each word; ``grid`` (step, window) points at rows of ``inputs``."""
        h, own = self.hidden, self.weights[f"{way}_own"]
        driven = inputs @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"]
        state = np.zeros((grid.shape[1], h), np.float32)
        states = np.zeros((*grid.shape, h), np.float32)
        for step in range(len(grid)) if way == "ahead" else range(len(grid) - 1, -1, -1):
            drive, pull = driven[grid[step]], state @ own
            gates = _sigmoid(drive[:, :2 * h] + pull[:, :2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(drive[:, 2 * h:] + reset * pull[:, 2 * h:])
            if keep is not None:
                keep.append((step, state, update, reset, new, pull[:, 2 * h:]))
            state = state + mask[step, :, None] * (1 - update) * (new - state)
            states[step] = state
        return states

    def logits(self, inputs: np.ndarray, grid: np.ndarray, mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
        w = self.weights
        notes = {way: [] if keep is not None else None for way in ("ahead", "back")}
        states = np.concatenate([self.read(way, inputs, grid, mask, notes[way]) for way in notes], 2)
        seen = np.tanh(states @ w["attend"])
        focus = np.where(mask > 0, seen @ w["focus"], -np.inf)
        focus = np.exp(focus - focus.max(0))
        focus /= focus.sum(0)
        pooled = np.einsum("tb,tbh->bh", focus, states)
        if keep is not None:
            keep.update(notes=notes, states=states, seen=seen, focus=focus, pooled=pooled)
        return pooled @ w["out"] + w["bias"][0]

    def gradients(self, windows: list[list[str]], labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean logistic loss of labelled windows and its gradient for every weight."""
        words, grid, mask = lay_out(windows)
        inputs, (known, grams, sizes) = self.vectors(words)
        keep: dict = {}
        logits, w, h = self.logits(inputs, grid, mask, keep), self.weights, self.hidden
        loss = float(np.mean(np.logaddexp(0, logits) - labels * logits))
        d_logit = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        states, focus, seen = keep["states"], keep["focus"], keep["seen"]
        grads = {"out": keep["pooled"].T @ d_logit, "bias": d_logit.sum(keepdims=True)}
        d_pooled = d_logit[:, None] * w["out"]
        d_focus = np.einsum("bh,tbh->tb", d_pooled, states)
        d_score = focus * (d_focus - (focus * d_focus).sum(0))
        grads["focus"] = np.einsum("tb,tbh->h", d_score, seen)
        d_seen = d_score[:, :, None] * w["focus"] * (1 - seen**2)
        grads["attend"] = np.einsum("tbi,tbj->ij", states, d_seen)
        d_states = focus[:, :, None] * d_pooled + d_seen @ w["attend"].T
        d_inputs = np.zeros_like(inputs)
        for way, part in (("ahead", slice(0, h)), ("back", slice(h, 2 * h))):
            own, d_driven = w[f"{way}_own"], np.zeros((len(inputs), 3 * h), np.float32)
            d_own, carried = np.zeros_like(own), np.zeros((grid.shape[1], h), np.float32)
            for step, state, update, reset, new, pull in reversed(keep["notes"][way]):
                d_state = carried + d_states[step, :, part]
                d_next = d_state * mask[step, :, None]
                d_new = d_next * (1 - update) * (1 - new**2)
                d_update = d_next * (state - new) * update * (1 - update)
                d_reset = d_new * pull * reset * (1 - reset)
                d_pull = np.concatenate([d_update, d_reset, d_new * reset], 1)
                np.add.at(d_driven, grid[step], np.concatenate([d_update, d_reset, d_new], 1))
                d_own += state.T @ d_pull
                carried = d_state - d_next * (1 - update) + d_pull @ own.T
            grads |= {f"{way}_own": d_own, f"{way}_in": inputs.T @ d_driven, f"{way}_bias": d_driven.sum(0)}
            d_inputs += d_driven @ w[f"{way}_in"].T
        grads["word"], grads["char"] = np.zeros_like(w["word"]), np.zeros_like(w["char"])
        np.add.at(grads["word"], known, d_inputs)
        np.add.at(grads["char"], grams, np.repeat(d_inputs / sizes[:, None], sizes, axis=0))
        return loss, grads

    def fit(self, windows: list[list[str]], labels: np.ndarray, epochs: int = 8, size: int = 128, rate: float = 0.01) -> None:
        """Train with Adam; toxic and clean windows weigh as they come."""
        rng, steps = np.random.default_rng(2), 0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), size):
                batch = order[at:at + size]
                _, grads = self.gradients([windows[i] for i in batch], labels[batch])
                steps += 1
                for k, g in grads.items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    self.weights[k] -= (rate * (first[k] / (1 - 0.9**steps))
                                        / (np.sqrt(second[k] / (1 - 0.999**steps)) + 1e-6)).astype(np.float32)

    def score(self, texts: list[str]) -> np.ndarray:
        """The highest window score of each text; 0 for a text without words."""
        split = [words_of(text) for text in texts]
        owner = np.repeat(np.arange(len(texts)), [len(window_starts(len(own))) for own in split])
        out = np.zeros(len(texts))
        if len(owner):
            words, grid, mask = lay_out([own[at:at + WINDOW] for own in split for at in window_starts(len(own))])
            inputs = self.vectors(words)[0]
            for at in range(0, len(owner), 4096):
                part = slice(at, at + 4096)
                np.maximum.at(out, owner[part], _sigmoid(self.logits(inputs, grid[:, part], mask[:, part])))
        return out


def lay_out(windows: list[list[str]]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of the windows, their places (step, window), and 1 where a word is."""
    words = list(dict.fromkeys(word for own in windows for word in own))
    index = dict(zip(words, range(len(words))))
    sizes = np.fromiter(map(len, windows), np.int64, len(windows))
    mask = np.arange(sizes.max())[:, None] < sizes
    grid = np.zeros(mask.shape, np.int64)
    grid.T[mask.T] = np.fromiter((index[word] for own in windows for word in own), np.int64, sizes.sum())
    return words, grid, mask.astype(np.float32)


def train(texts: list[str], labels: np.ndarray, vocabulary_size: int = 8192) -> Network:
    """Learn from whole texts with a label each.

    A label says that some window is toxic, not which. From each text the window whose words
    are the most typical of toxic texts is learned from: the likeliest reason for a label 1,
    and the hardest case for a label 0.
    """
    split = [words_of(text) for text in texts]
    seen = [Counter(), Counter()]
    for own, label in zip(split, labels):
        seen[int(label)].update(set(own))
    totals = [max(1, int((labels == k).sum())) for k in (0, 1)]
    lean = {w: float(np.log((seen[1][w] + 0.5) / totals[1]) - np.log((seen[0][w] + 0.5) / totals[0]))
            for w in seen[0] | seen[1] if seen[0][w] + seen[1][w] > 2}
    common = sorted(lean, key=lambda w: (-abs(lean[w]), w))[:vocabulary_size]
    chosen, kept = [], []
    for own, label in zip(split, labels):
        if own:
            sums = np.cumsum([0.0, *[max(0.0, lean.get(w, 0.0)) for w in own]])
            at = max(window_starts(len(own)), key=lambda a: sums[min(len(own), a + WINDOW)] - sums[a])
            chosen.append(own[at:at + WINDOW])
            kept.append(label)
    network = Network({w: i for i, w in enumerate(common, 1)})
    if chosen:
        network.fit(chosen, np.array(kept, np.float32), epochs=max(6, min(60, 60_000 // len(chosen))))
    return network


def toxicity(docs: DataFrame, labelled: DataFrame, most_labelled: int = 6000, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of one half) per document.

    ``labelled`` has ``doc_id`` and ``toxic`` (0 or 1) for documents to learn from; about
    ``most_labelled`` of them are drawn, half of each label where there are enough. Rows with a
    null label or id are not learned from. A null or empty text, or one without words, scores 0;
    so does every text if no document is labelled.
    """
    texts = identified(docs, id_col, text_col)
    usable = labelled.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic")
    sizes = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, most_labelled / 2 / sizes.get(1, 1)).otherwise(most_labelled / 2 / sizes.get(0, 1))
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    rows = texts.join(F.broadcast(drawn), "doc_id").where("text IS NOT NULL").select("text", "toxic").collect()
    rows.sort()
    network = train([r["text"] for r in rows], np.array([r["toxic"] for r in rows])) if rows else None
    model = docs.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, limit=2 << 20):
            own = [text or "" for text in batch.column("text").to_pylist()]
            scores = model.value.score(own) if model.value else np.zeros(len(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return texts.mapInArrow(predict, "doc_id long, score double, predicted int")

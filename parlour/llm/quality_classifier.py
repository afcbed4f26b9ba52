"""Document quality from a linear-chain model over lines.

Every line is good or bad. A conditional random field sees what each line and
its two neighbours are made of (case, symbols, marks, word length, repetition)
and how labels follow each other; the forward-backward algorithm gives each
line its probability of being good. A document's value is the mean over its
lines, weighted by their length, put on the scale of probabilities by a
logistic curve. Only documents are labelled: their lines start with the
document's label, and in bad documents the lines that look good are relabelled
between fits.
"""

from __future__ import annotations

from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlour.llm.optimizer import Adam
from parlour.llm.subwords import ship_package

# Classes of bytes that are counted in every line.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\x0b\x0c", b".,;:'\"()-", b"!?",
           b"|", b"#*$%&<>=+/\\@^_~{}[]`")
_COUNTED = np.zeros((len(CLASSES), 256), "u1")
for _k, _class in enumerate(CLASSES):
    _COUNTED[_k, list(_class)] = 1


def _stutter(line: str) -> float:
    """Share of a line's words that repeat the word before."""
    words = line.split()
    return sum(map(eq, words, islice(words, 1, None))) / len(words) if words else 0.0


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line of all texts, and each text's first line."""
    raws = [(t or "").encode() + b"\n" for t in texts]
    joined = np.frombuffer(b"".join(raws), "u1")
    ends = np.flatnonzero(joined == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = ends - starts
    text_starts = np.cumsum([0, *map(len, raws)])[:-1]
    first = np.searchsorted(starts, text_starts)
    counts = np.stack([np.add.reduceat(c.take(joined), starts, dtype="i4") for c in _COUNTED], 1)
    n = np.maximum(size, 1)[:, None]
    share = counts / n
    letters = np.maximum(size - counts[:, 1:].sum(axis=1), 1)
    stutter = np.array([_stutter(line) for t in texts for line in (t or "").split("\n")])
    own = np.column_stack([
        share, stutter, counts[:, 0] / letters, np.minimum(letters / (counts[:, 2] + 1) / 10, 3),
        np.log1p(size) / 5, size == 0])
    own = np.concatenate([own, np.sqrt(own[:, :9])], axis=1)
    # Neighbours: the lines before and after in the same text, else zeros.
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = 0
    after[np.append(first[1:] - 1, len(own) - 1)] = 0
    return np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1), size, first


def marginals(emission: np.ndarray, transition: np.ndarray, first: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and expected label pairs (2, 2).

    ``emission`` is each line's score for good against bad, ``transition`` the
    scores of (label, next label). All texts take each step together.
    """
    n = np.diff(np.append(first, len(emission)))
    order = np.argsort(-n, kind="stable")
    first, n = first[order], n[order]
    live = np.searchsorted(-n, -np.arange(1, n[0] + 1), side="right") if len(n) else []
    here = np.ones((len(emission), 2))
    here[:, 1] = np.exp(np.clip(emission, -30, 30))
    here /= here.sum(axis=1, keepdims=True)
    move = np.exp(transition)
    ahead, back = np.empty_like(here), np.ones_like(here)
    for t, k in enumerate(live):
        at = first[:k] + t
        now = here[at] if t == 0 else (ahead[at - 1] @ move) * here[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(live) - 1, 0, -1):
        at = first[:live[t]] + t
        later = here[at] * back[at]
        joint = ahead[at - 1][:, :, None] * move * later[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        message = later @ move.T
        back[at - 1] = message / message.sum(axis=1, keepdims=True)
    both = ahead * back
    return both[:, 1] / both.sum(axis=1), pairs


def _per_text(values: np.ndarray, weight: np.ndarray, first: np.ndarray) -> np.ndarray:
    weight = weight + 1e-3
    return np.add.reduceat(values * weight, first) / np.add.reduceat(weight, first)


class LineModel:
    """Weights of the field and of the curve that scales document values."""

    def __init__(self):
        self.weights: dict[str, np.ndarray] = {}
        self.curve = np.array([0.0, 1.0])

    def lines(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of being good, for every line."""
        return marginals(features @ self.weights["line"], self.weights["move"], first)[0]

    def _fit_lines(self, features, first, label, steps) -> None:
        adam = Adam(self.weights, 0.05)
        inside = np.ones(len(label), bool)
        inside[first] = False
        here = np.flatnonzero(inside)
        seen = np.zeros((2, 2))
        np.add.at(seen, ((label[here - 1] > 0.5).astype(int), (label[here] > 0.5).astype(int)), 1)
        for step in range(steps):
            good, pairs = marginals(features @ self.weights["line"], self.weights["move"], first)
            adam.step({"line": features.T @ (good - label) / len(label)
                       + 1e-4 * self.weights["line"],
                       "move": (pairs - seen) / len(label) + 1e-4 * self.weights["move"]},
                      1 - 0.9 * step / steps)

    def fit(self, texts: list[str], quality: np.ndarray, rounds: int = 2, steps: int = 100
            ) -> LineModel:
        features, size, first = line_features(texts)
        document = np.repeat(quality, np.diff(np.append(first, len(size))))
        label = document.astype("f8")
        self.weights = {"line": np.zeros(features.shape[1]), "move": np.zeros((2, 2))}
        for _ in range(rounds):
            self._fit_lines(features, first, label, steps)
            good = self.lines(features, first)
            label = np.where((document == 0) & (good > 0.7), 1.0, document)
        value = _per_text(self.lines(features, first), size, first)
        self.curve = np.zeros(2)
        x = np.column_stack([np.ones(len(value)), value])
        for _ in range(30):  # Newton steps of a logistic fit with a small ridge
            p = 1 / (1 + np.exp(-np.clip(x @ self.curve, -30, 30)))
            slope = x.T @ (p - quality) + 0.02 * self.curve
            self.curve -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x
                                          + 0.02 * np.eye(2), slope)
        return self

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each whole text is of good quality."""
        if not texts:
            return np.zeros(0)
        features, size, first = line_features(texts)
        value = _per_text(self.lines(features, first), size, first)
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + self.curve[1] * value, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
          label: str = "quality", sample: int = 2000) -> LineModel | None:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of the
    id; None if there is none."""
    chosen = labels.filter(F.col(label).isNotNull()) \
        .select(F.col(doc_id).alias("l_id"), F.col(label).alias("l_quality")) \
        .orderBy(F.xxhash64("l_id"), "l_quality").limit(sample)
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")) \
        .join(F.broadcast(chosen), F.col("id") == F.col("l_id")) \
        .select("id", "text", "l_quality").toPandas().sort_values(["id", "text", "l_quality"])
    if rows.empty:
        return None
    return LineModel().fit(list(rows["text"]), rows["l_quality"].to_numpy("f8"))


def score_quality(docs: DataFrame, model: LineModel | None, key: list[Column | str],
                  text: str = "text") -> DataFrame:
    """``key`` columns of every row with ``score`` from 0 (bad) to 1 (good).

    Null texts count as empty, which is one empty line; without a model every
    score is 0.5. Repeated rows get equal results; an empty table gives an
    empty result.
    """
    ship_package(docs.sparkSession)
    own = docs.select(*key)
    names = [f"k{i}" for i in range(len(own.columns))]
    rows = docs.select(*[F.col(c).alias(n) if isinstance(c, str) else c.alias(n)
                         for c, n in zip(key, names)], F.col(text).alias("text"))
    schema = own.schema.add("score", "double")

    def judge(batches):
        for batch in batches:
            texts = batch["text"].to_pylist()
            score = np.concatenate([np.zeros(0), *[
                model.score(texts[i:i + 1000]) if model else np.full(len(texts[i:i + 1000]), 0.5)
                for i in range(0, len(texts), 1000)]])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(score, pa.float64())], names=schema.names)

    return rows.mapInArrow(judge, schema)

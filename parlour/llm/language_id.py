"""Language identification by a bidirectional gated recurrent network.

Texts are read as bytes (letters in lower case, everything else a space), in
windows of 96. A network with a gated recurrent layer in each direction gives
every position a probability for each language; a document's probabilities are
the mean over all its positions. The network is trained in numpy by
backpropagation through time on a bounded sample of labelled documents. Its
gates are piecewise linear, which is several times cheaper than the logistic
curve and as good here.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlour.llm.optimizer import Adam
from parlour.llm.subwords import ship_package

WINDOW = 96
UNDETERMINED = "und"
_KEEP = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32
              for c in range(256))


def windows(text: str, width: int = WINDOW) -> np.ndarray:
    """The text's bytes in rows of ``width``; 0 pads the last row."""
    raw = b" ".join(text.encode().translate(_KEEP).split())
    rows = max(1, -(-len(raw) // width))
    return np.frombuffer(raw.ljust(rows * width, b"\0"), "u1").reshape(rows, width)


class GatedNetwork:
    """Two gated recurrent layers (forward and backward) and a softmax."""

    def __init__(self, languages: list[str], hidden: int = 8, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden

        def normal(*shape, scale):
            return rng.normal(0, scale, shape).astype("f4")

        self.weights = {"out": normal(2 * hidden, len(languages), scale=0.3),
                        "bias": np.zeros(len(languages), "f4")}
        for way in "fb":
            for gate, start in (("z", 0.3), ("r", 0.5), ("c", 0.0)):
                self.weights[f"{way}{gate}x"] = start + normal(256, hidden, scale=0.3)
                self.weights[f"{way}{gate}h"] = normal(hidden, hidden, scale=0.3)

    def _run(self, x: np.ndarray, way: str, tape: list | None = None) -> np.ndarray:
        """States (time, row, hidden) after each byte of ``x`` (time, row)."""
        w = self.weights
        zx, rx, cx, zh, rh, ch = (w[way + k] for k in ("zx", "rx", "cx", "zh", "rh", "ch"))
        states = np.empty((*x.shape, self.hidden), "f4")
        h = np.zeros(states.shape[1:], "f4")
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            at = x[t].astype(np.intp)
            z, r, inner = h @ zh, h @ rh, h @ ch
            z += zx.take(at, axis=0)
            r += rx.take(at, axis=0)
            np.clip(z, 0, 1, out=z)
            np.clip(r, 0, 1, out=r)
            c = r * inner
            c += cx.take(at, axis=0)
            np.clip(c, -1, 1, out=c)
            if tape is not None:
                tape.append((t, at, h, z, r, inner, c))
            c = c - h
            c *= z
            h = np.add(h, c, out=states[t])
        return states

    def positions(self, rows: np.ndarray, tapes: dict | None = None) -> np.ndarray:
        """Language probabilities (time, row, language) at every position."""
        x = np.ascontiguousarray(rows.T)
        both = [self._run(x, way, None if tapes is None else tapes.setdefault(way, []))
                for way in "fb"]
        out, k = self.weights["out"], self.hidden
        scores = both[0] @ out[:k] + both[1] @ out[k:] + self.weights["bias"]
        if tapes is not None:
            tapes["states"] = both
        np.exp(np.clip(scores, -30, 30, out=scores), out=scores)
        scores /= scores.sum(axis=2, keepdims=True)
        return scores

    def gradients(self, rows: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over positions, by time reversed."""
        tapes: dict = {}
        error = self.positions(rows, tapes)
        error[:, np.arange(len(rows)), label] -= 1
        error *= (rows.T != 0)[:, :, None] / rows.size
        w, k = self.weights, self.hidden
        flat = error.reshape(-1, error.shape[2])
        grads = {"out": np.concatenate([s.reshape(-1, k).T @ flat for s in tapes["states"]]),
                 "bias": flat.sum(axis=0)}
        for way, out in (("f", w["out"][:k]), ("b", w["out"][k:])):
            own = {g: np.zeros_like(w[way + g]) for g in ("zx", "rx", "cx", "zh", "rh", "ch")}
            into, steps = error @ out.T, {"z": [], "r": [], "c": []}
            back = np.zeros((len(rows), k), "f4")
            for t, at, h, z, r, inner, c in reversed(tapes[way]):
                back = back + into[t]
                dz = back * (c - h) * ((z > 0) & (z < 1))
                dc = back * z * (np.abs(c) < 1)
                dr = dc * inner * ((r > 0) & (r < 1))
                through = dc * r
                for gate, d, dh in (("z", dz, dz), ("r", dr, dr), ("c", dc, through)):
                    steps[gate].append(d)
                    own[gate + "h"] += h.T @ dh
                back = back * (1 - z) + dz @ w[way + "zh"].T + dr @ w[way + "rh"].T \
                    + through @ w[way + "ch"].T
            at = np.concatenate([step[1] for step in reversed(tapes[way])])
            for gate, parts in steps.items():
                d = np.concatenate(parts)
                own[gate + "x"] = np.stack([np.bincount(at, d[:, j], 256) for j in range(k)], 1)
            grads |= {way + g: v for g, v in own.items()}
        return grads

    def fit(self, texts: list[str], label: np.ndarray, steps: int = 260, batch: int = 256,
            width: int = 40, seed: int = 1) -> GatedNetwork:
        """Train on windows drawn from all over the texts, languages alike."""
        rng = np.random.default_rng(seed)
        rows = [windows(t, width) for t in texts]
        by_language = [np.flatnonzero(label == k) for k in range(len(self.languages))]
        adam = Adam(self.weights, 0.02)
        for step in range(steps):
            drawn = [rng.choice(by_language[k]) for k in rng.integers(0, len(by_language), batch)]
            x = np.stack([rows[i][rng.integers(len(rows[i]))] for i in drawn])
            adam.step(self.gradients(x, label[drawn]), 1 - 0.9 * step / steps)
        return self

    def predict(self, texts: list[str | None], block: int = 2048) -> tuple[list[str], np.ndarray]:
        """Language and probability of each whole text."""
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        names, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if not known:
            return names, score
        rows = [windows(texts[i]) for i in known]
        first = np.cumsum([0, *map(len, rows)])
        all_rows = np.concatenate(rows)
        summed = np.empty((len(all_rows), len(self.languages)), "f4")
        for at in range(0, len(all_rows), block):
            part = all_rows[at:at + block]
            p = self.positions(part)
            p *= (part.T != 0)[:, :, None]
            summed[at:at + block] = p.sum(axis=0)
        pooled = np.add.reduceat(summed.astype("f8"), first[:-1], axis=0)
        pooled /= pooled.sum(axis=1, keepdims=True)
        score[known] = pooled.max(axis=1)
        for i, best in zip(known, pooled.argmax(axis=1)):
            names[i] = self.languages[best]
        return names, score


def train(labelled: DataFrame, text: str = "text", lang: str = "lang",
          per_language: int = 150) -> GatedNetwork | None:
    """Fit on at most ``per_language`` different texts of each language, those
    with the smallest hashes; None if no row has a language and letters.

    The hashes are chosen first, so only the chosen texts are gathered. Their
    limits are sent to every task: one row for each output of the model."""
    lettered = labelled.filter(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")) \
        .select(F.col(lang).alias("lang"), F.col(text).alias("text"),
                F.xxhash64(F.col(text)).alias("hash"))
    order = Window.partitionBy("lang").orderBy("hash")
    last = lettered.select("lang", "hash").distinct() \
        .withColumn("n", F.row_number().over(order)).filter(F.col("n") <= per_language) \
        .groupBy(F.col("lang").alias("l_lang")).agg(F.max("hash").alias("last"))
    rows = lettered.join(F.broadcast(last), (F.col("lang") == F.col("l_lang"))
                         & (F.col("hash") <= F.col("last"))) \
        .dropDuplicates(["lang", "hash"]).select("lang", "hash", "text") \
        .toPandas().sort_values(["lang", "hash"])
    if rows.empty:
        return None
    names = sorted(rows["lang"].unique())
    label = np.array([names.index(x) for x in rows["lang"]])
    return GatedNetwork(names).fit(list(rows["text"]), label)


def predicted_language(docs: DataFrame, model: GatedNetwork | None, key: list[Column | str],
                       text: str = "text") -> DataFrame:
    """``key`` columns of every row with ``lang_pred`` and ``score``.

    Texts that are null or have no letter, and all texts if there is no
    model, get "und" and 0. Repeated rows get equal results; an empty table
    gives an empty result.
    """
    ship_package(docs.sparkSession)
    own = docs.select(*key)
    names = [f"k{i}" for i in range(len(own.columns))]
    rows = docs.select(*[F.col(c).alias(n) if isinstance(c, str) else c.alias(n)
                         for c, n in zip(key, names)], F.col(text).alias("text"))
    schema = own.schema.add("lang_pred", "string").add("score", "double")

    def label(batches):
        for batch in batches:
            texts = batch["text"].to_pylist()
            found, score = model.predict(texts) if model else ([UNDETERMINED] * len(texts),
                                                               np.zeros(len(texts)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(found, pa.string()), pa.array(score, pa.float64())],
                names=schema.names)

    return rows.mapInArrow(label, schema)

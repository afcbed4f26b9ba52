"""A small causal self-attention model over words.

A word's class is that of its first subword id. Attention over the classes of the
words before a position predicts the class of the next one, starting from how
often each class begins a word. Which word of its class it is follows from the
counted words (``spelling``). The factors make a proper distribution over texts at
the cost of a few dozen outputs.

A text is read in windows of 48 words. The first twelve of a window are context
that the window before has scored, so windows overlap and each word is scored
once.
"""

from __future__ import annotations

import numpy as np

from parlour.llm.optimizer import Adam

WINDOW = 48
CONTEXT = 12
STEP = WINDOW - CONTEXT
FREQUENT = 1024  # ids with counts of their own; the others share one place
CLASSES = 64


def _clusters(pairs: np.ndarray, ending: np.ndarray, mass: np.ndarray, most: int,
              seed: int = 1) -> np.ndarray:
    """Group ids that stand beside the same ids and end words alike: nearest
    centres among the leading directions of their association."""
    if len(pairs) <= most:
        return np.arange(len(pairs))
    both = pairs + pairs.T
    own = both.sum(axis=1) + 1
    tie = np.maximum(0, np.log((both + 0.1) * own.sum() / np.outer(own, own)))
    values, vectors = np.linalg.eigh(tie)
    at = vectors[:, -16:] * np.sqrt(np.abs(values[-16:]))
    at /= np.linalg.norm(at, axis=1, keepdims=True) + 1e-9
    at = np.hstack([at, ending[:, None]])
    rng = np.random.default_rng(seed)
    centres = at[rng.choice(len(at), most, replace=False, p=mass / mass.sum())]
    for _ in range(30):
        near = ((at ** 2).sum(1)[:, None] - 2 * at @ centres.T + (centres ** 2).sum(1)).argmin(1)
        for c in np.unique(near):
            centres[c] = np.average(at[near == c], axis=0, weights=mass[near == c])
    return near


class Vocabulary:
    """Places of ids among the frequent ones, their classes, and how likely
    each follows another in a word."""

    def __init__(self, seen: np.ndarray, place: np.ndarray, inside: np.ndarray,
                 starts: np.ndarray, ends: np.ndarray):
        """``seen``: count of every id (the last one ends a text). ``place``:
        that of each id among the frequent ones, or the last. ``inside``: how
        often one place follows another in words, ``starts`` and ``ends``: how
        often each starts and ends one."""
        self.place, self.start = place, len(inside)
        mass = np.maximum(np.bincount(place, seen + 1, len(inside)), 1e-9)
        pairs = np.vstack([inside, starts])
        # Few pairs were seen after a rare id, so it leans on all counts more.
        lean = np.minimum(pairs.sum(axis=1) * 0.05, 20)[:, None] + 1
        follow = (pairs + lean * mass / mass.sum()) / (pairs.sum(axis=1)[:, None] + lean)
        self.classes = _clusters(inside, ends > inside.sum(axis=1), mass, CLASSES).astype("u1")
        self.size = int(self.classes.max()) + 1  # the class number of "before the text"
        # Some classes may have no ids.
        by_class = np.maximum(follow @ np.eye(self.size)[self.classes], 1e-20)
        self.prior = np.log(by_class).astype("f4")
        self.within = (follow / by_class[:, self.classes]).astype("f4")
        self.share = np.where(place < len(inside) - 1, 1.0, (seen + 1) / mass[place])
        self.ending = (ends + 1) / (ends + inside.sum(axis=1) + 2)

    def read(self, ids: np.ndarray, length: np.ndarray, begun: np.ndarray):
        """Windows over texts whose ids, ends included, stand in one array."""
        return self.windows(self.classes[self.place[ids]], length, begun)

    def windows(self, found: np.ndarray, length: np.ndarray, begun: np.ndarray):
        """Windows over texts whose classes stand in one array; ``begun`` numbers
        the class probabilities that hold before each.

        Returns rows of 49 classes (a window and the one after it), ``begun`` of
        each scored place, and whether there is such a place.
        Class ``size + 1`` marks places after the end."""
        rows = -(-length // STEP)
        room = rows * STEP + CONTEXT + 1
        start = np.cumsum(room) - room
        line = np.full(room.sum(), self.size + 1, "u1")
        line[(start[:, None] + np.arange(CONTEXT + 1)).ravel()] = self.size
        inside = np.arange(len(found)) + np.repeat(start + CONTEXT + 1 - np.cumsum(length) + length, length)
        line[inside] = found
        prior = np.zeros(len(line), "i4")
        prior[inside - 1] = begun
        top = np.arange(rows.sum()) - np.repeat(np.cumsum(rows) - rows, rows)
        top = np.repeat(start, rows) + STEP * top
        classes = line[top[:, None] + np.arange(WINDOW + 1)]
        return (classes, prior[top[:, None] + np.arange(CONTEXT, WINDOW)],
                classes[:, CONTEXT + 1:] < self.size)


class Attention:
    """One causal attention head with a residual connection, on top of the
    class log probabilities that follow from how a word has begun."""

    def __init__(self, prior: np.ndarray, width: int = 8, seed: int = 1):
        rng = np.random.default_rng(seed)
        classes = prior.shape[1]

        def normal(*shape):
            return rng.normal(0, 0.3, shape).astype("f4")

        self.prior = prior
        self.weights = {"embed": normal(classes + 2, width), "place": normal(WINDOW, width),
                        "query": normal(width, width), "key": normal(width, width),
                        "value": normal(width, width), "out": np.zeros((width, classes), "f4")}
        self.ones = np.ones(max(WINDOW, classes), "f4")
        self.seen = np.tri(WINDOW, dtype="f4")[CONTEXT:]

    def _forward(self, rows: np.ndarray, before: np.ndarray):
        w = self.weights
        now = rows[:, :WINDOW].astype(np.intp)
        x = w["embed"].take(now, axis=0)
        x += w["place"]
        ask = x[:, CONTEXT:]
        q, k, v = ask @ w["query"], x @ w["key"], x @ w["value"]
        for part in (q, k):  # so that no exponential overflows
            np.clip(part, -3, 3, out=part)
        a = q @ k.transpose(0, 2, 1)
        np.exp(a, out=a)
        a *= self.seen
        a /= (a.reshape(-1, WINDOW) @ self.ones[:WINDOW]).reshape(*a.shape[:2], 1)
        h = a @ v
        h += ask
        np.clip(h, -8, 8, out=h)
        scores = h.reshape(-1, h.shape[2]) @ w["out"]
        scores += self.prior.take(before.ravel(), axis=0)
        np.exp(scores, out=scores)
        return now, x, q, k, v, a, h, scores, scores @ self.ones[:scores.shape[1]]

    def log10(self, rows: np.ndarray, before: np.ndarray, real: np.ndarray) -> np.ndarray:
        """log10 probability of each class that is scored, in order."""
        scores, total = self._forward(rows, before)[-2:]
        at = np.flatnonzero(real)
        hit = scores[at, rows[:, CONTEXT + 1:].ravel()[at]]
        return np.log10(hit / total[at])

    def gradients(self, rows: np.ndarray, before: np.ndarray, real: np.ndarray) -> dict:
        """Of the mean cross-entropy of the scored classes."""
        w = self.weights
        now, x, q, k, v, a, h, error, total = self._forward(rows, before)
        # Summed first and divided last: tiny numbers would slow the products.
        at = np.flatnonzero(real)
        error *= (real.ravel() / total)[:, None].astype(error.dtype)
        error[at, rows[:, CONTEXT + 1:].ravel()[at]] -= 1

        def product(left, right):
            return left.reshape(-1, left.shape[2]).T @ right.reshape(-1, right.shape[2])

        dh = (error @ w["out"].T).reshape(h.shape)
        ds = dh @ v.transpose(0, 2, 1)
        ds *= a
        ds -= a * (ds.reshape(-1, WINDOW) @ self.ones[:WINDOW]).reshape(*a.shape[:2], 1)
        dv, dq, dk = a.transpose(0, 2, 1) @ dh, ds @ k, ds.transpose(0, 2, 1) @ q
        dx = dk @ w["key"].T + dv @ w["value"].T
        dx[:, CONTEXT:] += dh + dq @ w["query"].T
        embed = np.stack([np.bincount(now.ravel(), d, len(w["embed"]))
                          for d in dx.reshape(-1, dx.shape[2]).T], axis=1).astype(dx.dtype)
        sums = {"embed": embed, "place": dx.sum(axis=0), "query": product(x[:, CONTEXT:], dq),
                "key": product(x, dk), "value": product(x, dv),
                "out": h.reshape(-1, h.shape[2]).T @ error}
        return {k: v / max(1, len(at)) for k, v in sums.items()}

    def learn(self, windows: tuple, adam: Adam, passes: int = 1, batch: int = 96,
              seed: int = 1) -> None:
        """Learn from each window ``passes`` times, in mixed order."""
        rows, before, real = windows
        rng = np.random.default_rng(seed)
        for done in range(passes):
            order = rng.permutation(len(rows))
            for part in np.array_split(order, -(-len(rows) // batch)):
                adam.step(self.gradients(rows[part], before[part], real[part]), 1 - 0.9 * done / passes)
                np.clip(self.weights["out"], -1, 1, out=self.weights["out"])

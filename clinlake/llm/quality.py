"""A quality classifier for documents: an additive model with pairwise interactions.

Every text is described by a few shape figures.  The score is the logistic function of a sum of
table entries: one table for each figure, and one for each chosen pair of figures.  The tables
are learnt by cyclic boosting: in turn, each figure gets a shallow tree on the current residuals,
and the tree's leaves are added to its table.  Scoring bins the figures and adds up entries.

Null and empty texts are described as having no characters and get a score like any other.
Labels other than 0 and 1, and labelled rows without a document, are not learnt from.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("characters", "upper_case", "digits", "marks", "symbols", "beyond_ascii", "lines", "mean_word", "long_words",
            "short_words", "distinct_words", "commonest_word", "repeated_words", "repeated_lines", "marked_words", "capital_words")
# Most labelled documents learnt from; beyond it, those with the smallest hash of their id.
TRAINING_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 48, 12, 8
PASSES, RATE, LEAF_WEIGHT = 250, 0.15, 5.0

CLASSES = np.zeros(256, np.uint8)
for _class, _bytes in enumerate((range(65, 91), range(48, 58), b".,;:!?'\"-()", b"#$%&*+/<=>@[\\]^_`{|}~", range(128, 256), b"\n"), start=1):
    CLASSES[list(_bytes)] = _class


def describe(text: str) -> list[float]:
    """The figures named in ``FEATURES`` for one whole text."""
    raw = text.encode(errors="replace")
    kinds = np.bincount(CLASSES[np.frombuffer(raw, np.uint8)], minlength=7)[1:7] / max(1, len(raw))
    words = text.split()
    n = max(1, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    counts = Counter(words)
    lines = text.split("\n")
    return [
        math.log1p(len(text)), *kinds.tolist(), float(lengths.sum()) / n, float((lengths > 12).sum()) / n,
        float((lengths < 4).sum()) / n, len(counts) / n, max(counts.values(), default=0) / n,
        sum(map(eq, words, words[1:])) / n, 1 - len(set(lines)) / len(lines),
        sum(c for w, c in counts.items() if not w[-1].isalnum()) / n, sum(c for w, c in counts.items() if w[0].isupper()) / n,
    ]


def described(text: Column) -> Column:
    """``describe`` as an ``array<double>`` column."""

    @F.arrow_udf("array<double>")
    def figures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([describe(t.as_py() or "") for t in batch], pa.list_(pa.float64()))

    return figures(text)


@dataclass
class AdditiveModel:
    """Cut points of every figure, and a table for each figure or pair of figures."""

    cuts: list[np.ndarray]
    pair_cuts: list[np.ndarray]
    base: float
    tables: dict[tuple[int, ...], np.ndarray]

    def margins(self, figures: np.ndarray) -> np.ndarray:
        total = np.full(len(figures), self.base)
        for parts, table in self.tables.items():
            total += table[bins_of(figures, parts, self.cuts if len(parts) == 1 else self.pair_cuts)]
        return total

    def scores(self, figures: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of figures."""
        return 1 / (1 + np.exp(-self.margins(figures)))


def bins_of(figures: np.ndarray, parts: tuple[int, ...], cuts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Table indexes of the rows; a single figure uses the first column of its table."""
    rows = np.searchsorted(cuts[parts[0]], figures[:, parts[0]], side="right")
    return rows, np.searchsorted(cuts[parts[1]], figures[:, parts[1]], side="right") if len(parts) == 2 else np.zeros_like(rows)


def tree_leaves(slope: np.ndarray, weight: np.ndarray, depth: int) -> tuple[np.ndarray, float]:
    """Leaf values of the best shallow tree over a table of summed residuals, and its gain."""
    own = slope.sum() ** 2 / (weight.sum() + LEAF_WEIGHT)
    best = None
    for axis in (0, 1) if depth else ():
        s, w = slope.sum(1 - axis).cumsum()[:-1], weight.sum(1 - axis).cumsum()[:-1]
        if len(s):
            gains = s ** 2 / (w + LEAF_WEIGHT) + (slope.sum() - s) ** 2 / (weight.sum() - w + LEAF_WEIGHT)
            at = int(gains.argmax())
            if best is None or gains[at] > best[0]:
                best = gains[at], axis, at + 1
    if best is None or best[0] <= own + 1e-9:
        return np.full(slope.shape, slope.sum() / (weight.sum() + LEAF_WEIGHT)), own
    _, axis, at = best
    halves = [tree_leaves(s, w, depth - 1) for s, w in zip(np.split(slope, [at], axis), np.split(weight, [at], axis), strict=True)]
    return np.concatenate([h[0] for h in halves], axis), halves[0][1] + halves[1][1]


def fit(figures: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn the tables from labelled rows; without rows, or with one label only, a constant."""
    rate = (labels.sum() + 1) / (len(labels) + 2)
    base = math.log(rate / (1 - rate))
    cuts, pair_cuts = ([np.unique(np.quantile(c, np.arange(1, n) / n)) if len(c) else np.zeros(0) for c in figures.T] for n in (BINS, PAIR_BINS))
    model = AdditiveModel(cuts, pair_cuts, base, {})
    if len(np.unique(labels)) < 2:
        return model
    margin = np.full(len(labels), base)
    for size in (1, 2):
        used = cuts if size == 1 else pair_cuts
        places = {p: bins_of(figures, p, used) for p in combinations(range(figures.shape[1]), size)}
        shapes = {p: (len(used[p[0]]) + 1, len(used[p[1]]) + 1 if size == 2 else 1) for p in places}

        def step(parts: tuple[int, ...]) -> tuple[np.ndarray, float]:
            chance = 1 / (1 + np.exp(-margin))
            at = np.ravel_multi_index(places[parts], shapes[parts])
            sums = [np.bincount(at, v, math.prod(shapes[parts])).reshape(shapes[parts]) for v in (labels - chance, chance * (1 - chance))]
            return tree_leaves(*sums, depth=2)

        chosen = sorted(places, key=lambda p: -step(p)[1])[:PAIRS] if size == 2 else list(places)
        for parts in chosen:
            model.tables[parts] = np.zeros(shapes[parts])
        for _ in range(PASSES):
            for parts in chosen:
                change = RATE * step(parts)[0]
                model.tables[parts] += change
                margin += change[places[parts]]
    return model


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          rows: int = TRAINING_ROWS) -> AdditiveModel:
    """A model fitted on at most ``rows`` labelled documents, chosen by a hash of their key."""
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).alias("label"))
    known = known.orderBy(F.xxhash64("key"), "key", "label").limit(rows)
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(known), "key")
    held = found.select("key", "label", described(F.col("text")).alias("figures")).toPandas().sort_values(["key", "label"])
    figures = np.array(held.figures.tolist(), float).reshape(len(held), len(FEATURES))
    return fit(figures, held.label.to_numpy(float))


def score(model: AdditiveModel, text: Column) -> Column:
    """The model's probability that each text is of good quality."""

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            figures = np.array([describe(t.as_py() or "") for t in batch], float).reshape(len(batch), len(FEATURES))
            yield pa.array(model.scores(figures))

    return scores(text)

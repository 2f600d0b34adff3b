"""Text quality by gradient-boosted trees over statistics of each document.

Statistics are cut into bins at quantiles, trees grow level by level from histograms of
gradients, and all trees lie in flat arrays, so a batch of documents walks down every tree
at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm.text_batches import add_columns, mix, text_bytes, word_hashes

STATISTICS = (
    "length", "words", "word length", "upper case", "digits", "punctuation", "symbols", "beyond ASCII", "lines", "distinct words",
    "commonest word", "repeated triples", "repeated neighbours", "commas and stops",
)
BINS = 64
DEPTH = 4
TREES = 80
RATE = 0.15
#: Added to the hessian of a leaf, which keeps leaves with few rows near zero.
RIDGE = 2.0

_CLASS = np.zeros((6, 256), dtype=np.float32)
_CLASS[0, 65:91] = 1
_CLASS[1, 48:58] = 1
_CLASS[2, [c for c in range(33, 127) if not chr(c).isalnum()]] = 1
_CLASS[3, list(b"#$%&*+/<=>@[\\]^_`{|}~")] = 1
_CLASS[4, 128:] = 1
_CLASS[5, list(b",.")] = 1


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text; all zero for an empty one."""
    data, starts = text_bytes(texts)
    sizes = np.diff(starts) - 1
    words, counts = word_hashes(texts)
    length, many = np.maximum(sizes, 1), np.maximum(counts, 1)
    shares = [np.add.reduceat(kind[data], starts[:-1]) / length for kind in _CLASS]
    lines = np.add.reduceat((data == 10).astype(np.int64), starts[:-1]) - 1
    repeats = np.zeros((len(sizes), 4))
    for i, end in enumerate(np.cumsum(counts).tolist()):
        own = words[end - counts[i] : end]
        if len(own):
            times = np.unique(own, return_counts=True)[1]
            repeats[i, :2] = len(times) / len(own), times.max() / len(own)
        if len(own) > 2:
            triples = mix(own[:-2] * np.uint64(3) + own[1:-1] * np.uint64(5) + own[2:] * np.uint64(7))
            repeats[i, 2:] = 1 - len(np.unique(triples)) / len(triples), (own[1:] == own[:-1]).mean()
    columns = [np.log1p(sizes), np.log1p(counts), sizes / many, *shares[:5], lines / many, *repeats.T, shares[5]]
    return np.column_stack(columns) * (sizes > 0)[:, None]


@dataclass(frozen=True)
class Forest:
    """Full binary trees of one depth; node i of a tree has the children 2i+1 and 2i+2, and its last level holds values."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Of label 1, for each row of statistics."""
        total = np.full(len(rows), self.base)
        if len(self.feature):
            trees = np.arange(len(self.feature))[None, :]
            node = np.zeros((len(rows), len(self.feature)), dtype=np.int64)
            for _ in range(DEPTH):
                chosen = np.take_along_axis(rows, self.feature[trees, node], axis=1)
                node = 2 * node + 1 + (chosen > self.threshold[trees, node])
            total += self.value[trees, node - (2**DEPTH - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train(rows: np.ndarray, labels: np.ndarray) -> Forest:
    """Boosted trees for the labels 0 and 1; with fewer than two of either, every row gets the share of ones."""
    ones = labels.sum()
    share = np.clip(ones / max(len(labels), 1), 1e-4, 1 - 1e-4) if len(labels) else 0.5
    base = float(np.log(share / (1 - share)))
    inner = 2**DEPTH - 1
    trees = TREES if min(ones, len(labels) - ones) > 1 else 0
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    width = rows.shape[1]
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T if trees else np.zeros((width, 0))
    binned = np.column_stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T)])
    score = np.full(len(rows), base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(DEPTH):
            first, count = 2**level - 1, 2**level
            slots = ((node - first)[:, None] * width + np.arange(width)) * BINS + binned
            left = [np.cumsum(np.bincount(slots.ravel(), np.repeat(w, width), count * width * BINS).reshape(count, width, BINS), axis=2) for w in (slope, curve)]
            whole = [x[:, :, -1:] for x in left]
            gain = left[0] ** 2 / (left[1] + RIDGE) + (whole[0] - left[0]) ** 2 / (whole[1] - left[1] + RIDGE) - whole[0] ** 2 / (whole[1] + RIDGE)
            best = gain[:, :, :-1].reshape(count, -1).argmax(axis=1)
            of, cut = best // (BINS - 1), best % (BINS - 1)
            feature[tree, first : first + count] = of
            threshold[tree, first : first + count] = edges[of, cut]
            at = node - first
            node = 2 * node + 1 + (binned[np.arange(len(rows)), of[at]] > cut[at])
        leaf = node - inner
        value[tree] = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + RIDGE)
        score += value[tree][leaf]
    return Forest(base, feature, threshold, value)


def fit(
    docs: DataFrame, labels: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most_rows: int = 20_000
) -> Forest:
    """Learn from at most `most_rows` labelled documents, those whose hashed id comes first; `usable` is a condition on labels."""
    known = labels.where(usable & labels[label_col].isin(0, 1)).select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")).dropna().distinct()
    drawn = known.orderBy(F.xxhash64("id"), "id").limit(most_rows)
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(F.broadcast(drawn), "id")
    found = add_columns(texts, lambda t: {"row": [r.tolist() for r in statistics(pa.array(t, pa.string()))]}, "row array<double>").select("id", "label", "row")
    rows = sorted(found.collect(), key=lambda r: (str(r.id), r.row))
    matrix = np.array([r.row for r in rows]).reshape(len(rows), len(STATISTICS))
    return train(matrix, np.array([r.label for r in rows], dtype=float))


def score(docs: DataFrame, forest: Forest, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """All columns of docs and the probability that each whole text is good; null texts count as empty. A column named `score_col` is replaced."""
    return add_columns(docs, lambda t: {score_col: forest.probability(statistics(pa.array(t, pa.string())))}, f"`{score_col}` double", text_col)

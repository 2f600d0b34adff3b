"""Toxicity by compression distance: which of two dictionaries shortens a passage more.

Two zstandard dictionaries are built from labelled documents. The ordinary one holds the
words that ordinary text uses in most contexts; the toxic one holds the same words after
those that toxic text uses in many contexts and ordinary text hardly ever. Each window of
a document is compressed with both, and what the toxic dictionary saves is its distance.
How likely each saving is in toxic and in ordinary documents, together with
a document's largest savings, gives its probability; both are calibrated on documents
that the dictionaries have not seen.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm.text_batches import add_columns

#: A window: whole words, about 40 bytes.
WINDOW = re.compile(rb"\S.{0,39}\S*", re.DOTALL)
EDGES = b".,;:!?()\"'|"
LEVEL = 6
#: Further words would push the toxic ones, which stand before them, out of cheap reach: zstandard spends more bits on a
#: match farther back. All toxic words that the labelled rows teach are kept.
ORDINARY_WORDS = 4000
#: Lengths in bytes at which beginnings of words are counted too, as endings vary.
STEMS = (4, 5, 6, 7)
#: How many times rarer a toxic word is in ordinary text.
RARER = 20
#: Savings beyond these many bytes count as the nearest of them.
LOWEST, HIGHEST = -2, 12
TOP = 3


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    evidence: tuple[float, ...]
    """Log of how much likelier each saving from LOWEST to HIGHEST is in a toxic document."""
    weights: tuple[float, ...]
    """Of the intercept, the sum of the evidence and each of the TOP largest savings."""


def _contexts(texts: list[str], stems: tuple[int, ...] = (), among: set[bytes] | None = None) -> dict[bytes, int]:
    """In how many contexts (words before it) each word occurs, and each word's beginnings of the lengths `stems`.

    Copies of a text add no context. With `among`, only those words and beginnings count.
    """
    found = defaultdict(set)
    for text in texts:
        words = [w.strip(EDGES) for w in text.encode("utf-8", "replace").lower().split()]
        for before, word in zip([b"", *words], words):
            for part in {word, *(word[:n] for n in stems)}:
                if part and (among is None or part in among):
                    found[part].add(before)
    return {w: len(s) for w, s in found.items()}


def _dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    least = max(4, 0.02 * len(toxic))
    bad = {w: n for w, n in _contexts(toxic, STEMS).items() if len(w) >= min(STEMS) and n >= least}
    good = _contexts(ordinary, STEMS, set(bad))
    rate = len(ordinary) / len(toxic)
    marked = {w for w, n in bad.items() if n * rate >= RARER * (good.get(w, 0) + 0.5)}
    # A beginning adds nothing to a longer one that is nearly as frequent, and otherwise stands for all that start with it.
    marked -= {w[:n] for w in marked for n in range(len(w)) if bad.get(w[:n], 0) <= 1.2 * bad[w]}
    marked = {w for w in marked if not any(w[:n] in marked for n in range(len(w)))}
    marked = sorted(marked, key=lambda w: (bad[w], w))
    usual = {w: n for w, n in _contexts(ordinary).items() if n >= 3 and w not in bad}
    usual |= {w: good[w] for w in bad if good.get(w, 0) >= 3}
    # The end of a dictionary is the cheapest to refer to, so the commonest words come last.
    base = b" ".join(sorted(usual, key=lambda w: (usual[w], w))[-ORDINARY_WORDS:]) or b"        "
    return b" ".join([*marked, base]), base


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


def savings(text: str, toxic: bytes, ordinary: bytes) -> np.ndarray:
    """How many windows the toxic dictionary shortens by each number of bytes from LOWEST to HIGHEST."""
    one, other = _compressor(toxic).compress, _compressor(ordinary).compress
    saved = [len(other(w)) - len(one(w)) for w in WINDOW.findall(text.encode("utf-8", "replace").lower())]
    return np.bincount(np.clip(np.array(saved, dtype=np.int64), LOWEST, HIGHEST) - LOWEST, minlength=HIGHEST - LOWEST + 1)


def _features(counts: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """Intercept, summed evidence and largest savings (0 where there are fewer windows) of each row of counts."""
    beyond = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1][:, -LOWEST + 1 :]  # windows with savings of at least 1, 2, ...
    largest = [(beyond > k).sum(axis=1) for k in range(TOP)]
    return np.column_stack([np.ones(len(counts)), counts @ evidence, *largest]).astype(float)


def _logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method; the first column of features is the intercept's."""
    weights = np.zeros(features.shape[1])
    penalty = np.diag([1e-6, *[ridge] * (features.shape[1] - 1)])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - chance) - penalty @ weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + penalty
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def train(rows: list[tuple[str, int]]) -> ToxicityModel:
    """Fit on (text, label) rows: even ones build the dictionaries, odd ones calibrate the score.

    Without rows of both labels there is nothing to tell apart, and every text scores the share of toxic rows.
    """
    groups = {label: [t for t, x in rows if x == label] for label in (0, 1)}
    if min(map(len, groups.values())) < 2:
        share = min(max(len(groups[1]) / max(len(rows), 1), 1e-6), 1 - 1e-6)
        return ToxicityModel(b"        ", b"        ", (0.0,) * (HIGHEST - LOWEST + 1), (float(np.log(share / (1 - share))), *[0.0] * (TOP + 1)))
    toxic, ordinary = _dictionaries(groups[1][::2], groups[0][::2])
    held = [(t, x) for x, texts in groups.items() for t in texts[1::2]]
    marks = np.array([x for _, x in held])
    counts = np.array([savings(t, toxic, ordinary) for t, _ in held])
    rates = [(counts[marks == x].sum(axis=0) + 1) / (counts[marks == x].sum() + counts.shape[1]) for x in (0, 1)]
    evidence = np.log(rates[1] / rates[0])
    return ToxicityModel(toxic, ordinary, tuple(evidence.tolist()), tuple(_logistic(_features(counts, evidence), marks).tolist()))


def scores(texts: list[str], model: ToxicityModel) -> np.ndarray:
    """The probability that each text is toxic."""
    counts = np.array([savings(t, model.toxic, model.ordinary) for t in texts])
    return 1 / (1 + np.exp(-np.clip(_features(counts, np.array(model.evidence)) @ np.array(model.weights), -30, 30)))


def fit(
    docs: DataFrame, labels: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    toxic_rows: int = 1500, ordinary_rows: int = 3000, longest: int = 20_000,
) -> ToxicityModel:
    """Learn from at most so many toxic and ordinary labelled documents, none longer than `longest` characters.

    `usable` is a condition on `labels`. The sample is the rows whose hashed id comes first, so it doesn't depend on partitions.
    """
    known = labels.where(usable & labels[label_col].isin(0, 1)).select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")).dropna()
    order = [F.xxhash64("id"), F.col("id")]
    drawn = [known.where(F.col("label") == x).distinct().orderBy(*order).limit(n) for x, n in ((0, ordinary_rows), (1, toxic_rows))]
    short = docs.where(F.length(docs[text_col]) <= longest).select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    rows = short.join(F.broadcast(drawn[0].unionAll(drawn[1])), "id").select("id", "text", "label").collect()
    return train([(r.text, r.label) for r in sorted(rows, key=lambda r: (str(r.id), r.text))])


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """All columns of docs and the probability (0 to 1) that each whole text is toxic.

    A null or empty text scores as one on which no dictionary saves anything. A column named `score_col` is replaced.
    """
    return add_columns(docs, lambda texts: {score_col: scores(texts, model)}, f"`{score_col}` double", text_col)

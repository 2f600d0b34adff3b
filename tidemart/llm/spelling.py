"""Words that are likely misspellings of more frequent ones.

Two words are near if one inserted, deleted or replaced letter makes one of the other. That
changes how often each letter occurs by two in all at most, so a word's neighbours lie close
to it among vectors of letter counts. For every length there is a k-d tree over them: each
node asks how often one letter occurs, and each path asks for a letter only once, so what a
word lacks at its nodes adds up. A search leaves out every branch that is further away than
one edit allows, in the tree of the word's own length and in that of the next one.

Trees of frequent lengths have their upper part, fitted on a bounded sample, dealt over
tasks: words are sent to their own branch and to those that their search reaches. The lower
part is split further in each task. What is left is compared letter by letter. The sample
only decides where trees split, so all neighbours are found whatever it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.text_batches import slices

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 5
LEAST_OCCURRENCES = 3
#: Words of one length that a task takes as one branch, and words on which the upper parts of all trees are fitted.
BRANCH_WORDS = 16_000
SAMPLE_WORDS = 200_000
#: A branch of so few words is compared with all searches that reach it.
LEAF_WORDS = 64

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letters(words: list[str]) -> np.ndarray:
    """The letters of words of equal length, a row for each word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def letter_counts(rows: np.ndarray) -> np.ndarray:
    """How often each of 64 classes of letters occurs in each word, up to 255 times."""
    place = np.arange(len(rows))[:, None] * 64 + (rows & 63)
    return np.minimum(np.bincount(place.ravel(), minlength=64 * len(rows)), 255).astype(np.uint8).reshape(-1, 64)


def _best_split(counts: np.ndarray, free: np.ndarray) -> tuple[int, int] | None:
    """The free letter and the count that halve the words best."""
    best, even = None, 0
    for most in range(3):
        above = (counts[:, free] > most).sum(axis=0)
        fair = np.minimum(above, len(counts) - above)
        if fair.max(initial=0) > even:
            best, even = (int(free[fair.argmax()]), most), fair.max()
    return best


def fit_tree(counts: np.ndarray, words: float, free: np.ndarray | None = None, name: str = "") -> tuple | str:
    """The upper part of a tree for so many words, like those given: (letter, most, branch up to it, branch above) or a branch's name."""
    free = np.arange(64) if free is None else free
    split = _best_split(counts, free) if words > BRANCH_WORDS and len(counts) > 15 else None
    if split is None:
        return name
    letter, most = split
    above, free = counts[:, letter] > most, free[free != letter]
    share = above.mean()
    return letter, most, fit_tree(counts[~above], words * (1 - share), free, name + "0"), fit_tree(counts[above], words * share, free, name + "1")


def branches(tree: tuple | str, counts: np.ndarray, reach: int) -> Iterator[tuple[str, np.ndarray]]:
    """Each branch's name, and the words whose search reaches it."""
    left = [(tree, np.arange(len(counts)), np.full(len(counts), reach))]
    while left:
        node, rows, slack = left.pop()
        if isinstance(node, str):
            yield node, rows
            continue
        letter, most, below, above = node
        own = counts[rows, letter].astype(np.int64)
        for branch, lacks in ((below, own - most), (above, most + 1 - own)):
            rest = slack - np.maximum(lacks, 0)
            if (rest >= 0).any():
                left.append((branch, rows[rest >= 0], rest[rest >= 0]))


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by one edit from the same row of the other array, whose words are as long or one letter longer."""
    size = short.shape[1]
    if long.shape[1] == size:
        return (short != long).sum(axis=1) == 1
    differs = np.column_stack([short != long[:, :size], np.ones(len(short), bool)])
    shifted = np.column_stack([np.ones(len(short), bool), short != long[:, 1:]])
    return differs.argmax(axis=1) + shifted[:, ::-1].argmax(axis=1) >= size


def near_pairs(words: np.ndarray, others: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of `words` and of `others`, which are as long or one letter longer, that are one edit apart."""
    counts, sought = letter_counts(others), letter_counts(words)
    odd, sought_odd = (np.packbits(c & 1, axis=1).view(np.uint64).ravel() for c in (counts, sought))
    left = [(np.arange(len(others)), np.arange(len(words)), np.full(len(words), reach), np.arange(64))]
    while left:
        rows, asking, slack, free = left.pop()
        split = _best_split(counts[rows], free) if len(rows) > LEAF_WORDS else None
        if split is None:
            step = max(1, 2_000_000 // len(rows))
            for part in (asking[i : i + step] for i in range(0, len(asking), step)):
                a, b = np.nonzero(np.bitwise_count(sought_odd[part][:, None] ^ odd[rows]) <= reach)
                a, b = part[a], rows[b]
                close = _one_edit(words[a], others[b])
                yield a[close], b[close]
            continue
        letter, most = split
        above, own, free = counts[rows, letter] > most, sought[asking, letter].astype(np.int64), free[free != letter]
        for branch, lacks in ((rows[~above], own - most), (rows[above], most + 1 - own)):
            rest = slack - np.maximum(lacks, 0)
            if (rest >= 0).any():
                left.append((branch, asking[rest >= 0], rest[rest >= 0], free))


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): words of the texts, A-Z lower-cased, that are long and frequent enough."""
    found = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(f"([{LETTERS}]{{{LEAST_LETTERS},}})"))).alias("word"))
    return found.groupBy(F.translate("word", _UPPER, _LOWER).alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_OCCURRENCES)


def _near(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every pair of near words, in both directions."""
    sizes = words.groupBy(F.length("word").alias("length")).count().where(F.col("count") > BRANCH_WORDS).collect()
    trees: dict[int, tuple | str] = {}
    if sizes:
        large = words.where(F.length("word").isin([r.length for r in sizes]))
        share = min(1.0, SAMPLE_WORDS / sum(r["count"] for r in sizes))
        sample = [r.word for r in large.select("word").sample(share, seed=11).collect()]
        for r in sizes:
            own = [w for w in sample if len(w) == r.length]
            trees[r.length] = fit_tree(letter_counts(letters(own)), r["count"]) if own else ""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            every = batch.column(0).to_pylist()
            lengths = np.array([len(w) for w in every])
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                counts = letter_counts(letters([every[i] for i in rows]))
                for role, tree, reach in (("own", length, 0), ("equal", length, 2), ("longer", length + 1, 1)):
                    for branch, found in branches(trees.get(tree, ""), counts, reach):
                        sent = batch.take(pa.array(rows[found]))
                        same = [pa.array([value] * len(found)) for value in (tree, branch, role)]
                        yield pa.RecordBatch.from_arrays([*same, *sent.columns], ["length", "branch", "role", "word", "n"])

    def compare(branch: pa.Table) -> pa.Table:
        role = np.array(branch["role"].to_pylist())
        word, n = branch["word"].combine_chunks(), branch["n"].combine_chunks()
        own, pairs = np.flatnonzero(role == "own"), [(np.zeros(0, np.int64),) * 2]
        spelled = letters(word.take(pa.array(own)).to_pylist()) if len(own) else None
        for kind, reach in (("equal", 2), ("longer", 1)):
            asking = np.flatnonzero(role == kind)
            if len(own) and len(asking):
                found = near_pairs(letters(word.take(pa.array(asking)).to_pylist()), spelled, reach)
                pairs += [(asking[a], own[b]) for a, b in found]
                if kind == "longer":
                    pairs += [(b, a) for a, b in pairs[1:] if len(a) and role[a[0]] == kind]
        a, b = (pa.array(np.concatenate(x)) for x in zip(*pairs))
        return pa.table({"word": word.take(a), "near": word.take(b), "near_n": n.take(b)})

    dealt = words.select("word", "n").mapInArrow(deal, "length long, branch string, role string, word string, n long")
    return dealt.groupBy("length", "branch").applyInArrow(compare, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form), by letting every word point to where its form points until none moves."""
    now = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        now = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return now


def variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """word, n, n_near, form, form_n and root of every word that is long and frequent enough in the texts.

    A word's form is the most frequent word near it (of equally frequent ones the first by code
    points) if that occurs at least twice as often, and else null. Its root is where its form, that
    word's form and so on end, or the word itself. Null and empty texts have no words. Rows that
    repeat count each time. Other columns of `docs` play no part.
    """
    words = word_counts(docs, text_col).checkpoint()
    first = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("first")
    best = _near(words).groupBy("word").agg(F.count("*").alias("n_near"), first)
    usual = F.col("n") * 2 <= -F.col("first.order")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("first.near")).alias("form"), F.when(usual, -F.col("first.order")).alias("form_n")
    ).checkpoint()
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))

"""Scores texts with a trigram language model of the whole corpus.

Every word, pair and triple of the training texts counts, however rare it is. No machine
holds all counts: the texts are dealt to parts, and each part sends its distinct n-grams to
the ranges that own them by their codes. A range adds up the counts of all parts and answers
each. The part then builds a backoff automaton of its n-grams and walks its texts. A part
names an n-gram once, so a frequent one is no more work for its range than a rare one.

The chance of a word after its context is that of the shorter context, moved towards what
followed the context in the training texts, the more the oftener the context was seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm.text_batches import mix, slices, with_last, word_hashes

#: So many sightings of a context weigh as much as all that the shorter context tells.
PAIR_PRIOR = 5.0
TRIPLE_PRIOR = 2.0
#: Text that one part holds, and text whose n-grams one range counts.
PART_BYTES = 10 << 20
RANGE_BYTES = 12 << 20
#: Tokens whose different words are found together.
HELD_TOKENS = 2_000_000
#: Codes have so many bits more than the number of the table's bytes: of a million n-grams, about one shares its code.
SPARE_BITS = 20
#: Stands for the end of a text.
END = np.uint64(0x23456789ABCDEF)
_STEP = np.uint64(0xD6E8FEB86659FD93)
#: Words are counted in 64 ranges of their codes.
_EDGES = np.arange(1, 64, dtype=np.uint64) << np.uint64(58)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts' words, an end after each text, and the number of tokens of each."""
    words, counts = word_hashes(texts)
    return np.insert(words, np.cumsum(counts), END), counts + 1


def ngrams(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the words, of the pairs and of the triples that end at each token; 0 where the text begins too late for one."""
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    pairs = np.where(place >= 1, mix(np.roll(words, 1) * _STEP + words), np.uint64(0))
    triples = np.where(place >= 2, mix(np.roll(pairs, 1) * _STEP + words), np.uint64(0))
    return words, pairs, triples


def _pack(values: np.ndarray) -> bytes:
    """64-bit values, compressed with all their lowest bytes first, then all second ones and so on."""
    return zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _learned(codes: np.ndarray, learns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct codes, and how many of each are in texts to learn from."""
    order = np.argsort(codes)
    codes = codes[order]
    first = np.flatnonzero(np.diff(codes, prepend=~codes[:1]) != 0)
    return codes[first], np.add.reduceat(learns[order].astype(np.int64), first) if len(first) else np.zeros(0, np.int64)


class Automaton:
    """A weighted backoff automaton over the n-grams of some texts.

    Its states are contexts: none, a word, or a pair of words that training texts hold. An arc
    leads from a context over a word that followed it in training texts. A state without an arc
    for a word has a failure arc to the next shorter context, and the first state has an arc for
    every word. All weights are log10 of chances, and those of a state's words sum to 1.
    """

    def __init__(self, times: tuple[np.ndarray, np.ndarray, np.ndarray], total: int, distinct: int):
        """`times` says how often the word, pair and triple that end at each token occur in training texts."""
        word, pair, triple = times
        before = lambda values: np.concatenate([[0], values[:-1]])
        single = (word + 1) / (total + distinct + 1)
        double = (pair + PAIR_PRIOR * single) / (before(word) + PAIR_PRIOR)
        self.known = (word > 0, pair > 0, triple > 0)
        self.arcs = np.log10([single, double, (triple + TRIPLE_PRIOR * double) / (before(pair) + TRIPLE_PRIOR)])
        self.failures = np.log10([PAIR_PRIOR / (before(word) + PAIR_PRIOR), TRIPLE_PRIOR / (before(pair) + TRIPLE_PRIOR)])

    def walk(self, place: np.ndarray) -> np.ndarray:
        """The weight of each token's step on a walk through the texts from left to right; `place` counts tokens from each text's start.

        An arc's target is the longest known context that ends with its word, whatever the way
        there, so the state before every token is known at once and all steps are taken together.
        """
        word, pair, triple = self.known
        state = np.where(np.concatenate([[False], pair[:-1]]) & (place > 1), 2, np.where(np.concatenate([[False], word[:-1]]) & (place > 0), 1, 0))
        weight = np.zeros(len(place))
        for context, arc in ((2, triple), (1, pair)):
            stuck = (state == context) & ~arc
            weight[stuck] += self.failures[context - 1][stuck]
            state[stuck] -= 1
        return weight + self.arcs[state, np.arange(len(place))]


def _sizes(texts: DataFrame) -> tuple[int, int]:
    """The number of tokens to learn from, and of different ones among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for last, batch in with_last(slices(batches)):
            if batch is not None:
                held.append(tokens(batch.column(0))[0])
                size += len(held[-1])
            if held and (last or size >= HELD_TOKENS):
                codes = np.unique(np.concatenate(held))
                cuts = np.searchsorted(codes, _EDGES)
                parts = [(k, x) for k, x in enumerate(np.split(codes, cuts)) if len(x)]
                sizes = [size, *[0] * (len(parts) - 1)]
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in parts]), pa.array([_pack(np.diff(x, prepend=np.uint64(0))) for _, x in parts]), pa.array(sizes)], ["range", "codes", "tokens"])
                held, size = [], 0

    def count(rows: pa.Table) -> pa.Table:
        codes = np.unique(np.concatenate([np.cumsum(_unpack(x), dtype=np.uint64) for x in rows["codes"].to_pylist()]))
        return pa.table({"tokens": [sum(rows["tokens"].to_pylist())], "words": [len(codes)]})

    found = texts.where("learns").select("text").mapInArrow(run, "range long, codes binary, tokens long").groupBy("range").applyInArrow(count, "tokens long, words long")
    return tuple(x or 0 for x in found.agg(F.sum("tokens"), F.sum("words")).first())


def score(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows of docs that meet `learns` and score all: id_col, `n_tokens`, `n_known` (tokens that occur in
    training texts), `train_tokens`, `base_score` (log10 by smoothed word frequencies) and `score` (log10 by the model).

    Null and empty texts consist of their end alone. Each row gives one row, and equal texts have equal scores.
    """
    texts = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    total, distinct = _sizes(texts)
    parts, ranges = max(1, math.ceil(size / PART_BYTES)), max(1, math.ceil(size / RANGE_BYTES))
    bits = min(64, SPARE_BITS + int(size).bit_length())
    edges = (np.arange(1, ranges) * (2.0**bits / ranges)).astype(np.uint64)
    kind = texts.schema["id"].dataType.simpleString()
    dealt = texts.withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(parts))).repartition("part")

    def grams(part: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes of the part's words, pairs and triples one after another, the tokens of each text, and which texts to learn from."""
        found = [tokens(batch.column(1)) for batch in slices(part.select(["id", "text"]).to_batches(), 1)]
        words, counts = (np.concatenate(x) for x in zip(*found))
        return np.concatenate(ngrams(words, counts)) >> np.uint64(64 - bits), counts, part["learns"].to_numpy().astype(bool)

    def ask(part: pa.Table) -> pa.Table:
        codes, counts, learned = grams(part)
        codes, times = _learned(codes, np.tile(np.repeat(learned, counts), 3))
        cuts = [0, *np.searchsorted(codes, edges).tolist(), len(codes)]
        rows = [(k, _pack(np.diff(codes[a:b], prepend=np.uint64(0))), _pack(times[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        number = pa.array([part["part"][0].as_py()] * len(rows), pa.int64())
        return pa.table({"range": pa.array([r[0] for r in rows], pa.int64()), "part": number, "codes": [r[1] for r in rows], "times": [r[2] for r in rows]})

    def answer(asked: pa.Table) -> pa.Table:
        codes = [np.cumsum(_unpack(x), dtype=np.uint64) for x in asked["codes"].to_pylist()]
        which = np.unique(np.concatenate(codes), return_inverse=True)[1]
        times = np.bincount(which, np.concatenate([_unpack(x) for x in asked["times"].to_pylist()]))[which]
        answers = np.split(times.astype(np.uint64), np.cumsum([len(x) for x in codes])[:-1])
        return pa.table({"range": asked["range"], "part": asked["part"], "times": [_pack(x) for x in answers]})

    def judge(part: pa.Table, answers: pa.Table) -> pa.Table:
        codes, counts, _ = grams(part)
        times = np.concatenate([_unpack(x) for x in answers.sort_by("range")["times"].to_pylist()]).astype(float)
        seen = tuple(times[np.unique(codes, return_inverse=True)[1]].reshape(3, -1))
        place = np.arange(len(seen[0])) - np.repeat(np.cumsum(counts) - counts, counts)
        seen = (seen[0], np.where(place > 0, seen[1], 0), np.where(place > 1, seen[2], 0))
        automaton = Automaton(seen, total, distinct)
        row = np.repeat(np.arange(len(counts)), counts)
        sums = lambda values: pa.array(np.bincount(row, values, len(counts)))
        return pa.table({
            "id": part["id"], "n_tokens": counts, "n_known": sums(seen[0] > 0).cast(pa.int64()), "train_tokens": np.full(len(counts), total),
            "base_score": sums(automaton.arcs[0]), "score": sums(automaton.walk(place)),
        })

    asked = dealt.groupBy("part").applyInArrow(ask, "range long, part long, codes binary, times binary")
    answered = asked.groupBy("range").applyInArrow(answer, "range long, part long, times binary")
    scored = dealt.groupBy("part").cogroup(answered.groupBy("part")).applyInArrow(judge, f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("id", id_col)

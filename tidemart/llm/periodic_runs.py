"""Runs of words that repeat with a fixed period, in texts of any length.

A run is a stretch in which every word equals the one `period` words before it, with no
smaller period, that no neighbouring word extends. Periods are dealt with by octaves P to
2P. A run of at least four periods holds a boundary, a multiple of P, after which 2P words
come again one period later, so hashed blocks of 2P words show which boundaries may lie in
a run. Around those, the document is cut into overlapping tiles, whose length grows with P.

Tiles are spread over all tasks, however long their document is. The Z-function at a
boundary (how many words from each later place on equal those at the boundary) gives the
period there; at most one in an octave has no smaller one within it. Its stretch is followed
to the tile's ends. Pieces from overlapping tiles then meet by document and period, and are
joined where they touch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.text_batches import mix, slices, word_hashes

#: A run has at least so many words, and so many times its period.
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: A tile has at most so many words between its first and its last boundary, or 16 boundaries.
TILE_WORDS = 8192

RUNS = "array<struct<start:long,length:long,period:long>>"
_TILES = "array<struct<octave:long,start:long,first:long,last:long,words:binary>>"


def _boundaries(codes: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each octave, the boundaries after which twice as many words come again one period of the octave later."""
    block, octave = codes, 1
    while LEAST_PERIODS * octave <= longest:
        size = len(block) - octave
        block = mix(block[:size] * np.uint64(0x9E3779B97F4A7C15) + block[octave:])
        rows = np.concatenate([block, np.zeros(-size % octave, np.uint64)]).reshape(-1, octave)
        yield octave, np.flatnonzero((rows[:-1, :1] == rows[1:]).any(axis=1)) * octave
        octave *= 2


def tiles(texts: pa.Array) -> list[list[dict]]:
    """Each text's tiles: octave, first word, first and last boundary within the tile, and numbers that stand for its words."""
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    codes, counts = word_hashes(texts, lower=False)
    # A code of its own after each text keeps blocks of two texts apart.
    ends = np.cumsum(counts)
    codes = np.insert(codes, ends, mix(np.arange(1, len(ends) + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)))
    ends += np.arange(len(ends))
    starts = ends - counts
    numbers = None
    for octave, at in _boundaries(codes, int(counts.max(initial=0))):
        owner = np.searchsorted(ends, at)
        at, owner = at[at < ends[owner]], owner[at < ends[owner]]
        if not len(at):
            continue
        if numbers is None:
            numbers = np.unique(codes, return_inverse=True)[1].astype(np.int32)
        apart = (np.diff(at, prepend=-1) != octave) | (np.diff(owner, prepend=-1) != 0)
        heads = np.flatnonzero(apart)
        place = np.arange(len(at)) - np.repeat(heads, np.diff(np.append(heads, len(at))))
        heads = np.flatnonzero(place % max(16, TILE_WORDS // octave) == 0)
        for first, last, text in zip(at[heads].tolist(), at[np.append(heads[1:], len(at)) - 1].tolist(), owner[heads].tolist()):
            low, high = max(starts[text], first - octave), min(ends[text], last + 5 * octave)
            found[text].append({"octave": octave, "start": int(low - starts[text]), "first": int(first - low), "last": int(last - low), "words": numbers[low:high].tobytes()})
    return found


def z_function(words: list, count: int) -> list[int]:
    """For each of the first `count` places, how many words from there on equal those at the start."""
    z, left, right = [0] * count, 0, 0
    for i in range(1, count):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < len(words) and words[k] == words[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    return z


def stretches(words: np.ndarray, octave: int, first: int, last: int) -> list[tuple[int, int, int]]:
    """(period, start, end) of the tile's stretches of words that equal the one a period later, for periods of the octave."""
    found, done = [], 0
    for at in range(first, last + 1, octave):
        if at + 2 * octave <= done:
            continue
        z = z_function(words[at : at + 4 * octave].tolist(), 2 * octave)
        period = next((q for q in range(octave, 2 * octave) if z[q] >= 2 * octave), None)
        if period is None:
            continue
        differ = np.flatnonzero(words[:-period] != words[period:])
        after = int(np.searchsorted(differ, at))
        start = int(differ[after - 1]) + 1 if after else 0
        done = int(differ[after]) if after < len(differ) else len(words) - period
        if not any(period % d == 0 and z[d] >= period - d for d in range(1, period // 2 + 1)):
            found.append((period, start, done))
    return found


def _screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1):
        lists = [(t or "").encode().split() for t in batch.column(1).to_pylist()]
        cut = pa.array(tiles(batch.column(1)), pa.list_(pa.struct([(n, pa.int64()) for n in ("octave", "start", "first", "last")] + [("words", pa.binary())])))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([b" ".join(x).decode() for x in lists]), pa.array([len(x) for x in lists], pa.int64()), cut], ["id", "text", "n_words", "tiles"])


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for key, octave, start, first, last, words in zip(*(c.to_pylist() for c in batch.columns)):
            rows += [(key, q, start + a, start + b) for q, a, b in stretches(np.frombuffer(words, np.int32), octave, first, last)]
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])], ["key", "period", "start", "end"])


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words of runs that come after a run's first period."""
    for batch in slices(batches, 1):
        texts = []
        for text, runs in zip(batch.column(1).to_pylist(), batch.column(3).to_pylist()):
            words = text.split(" ")
            kept = np.ones(len(words), bool)
            for run in runs:
                kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
            texts.append(" ".join([w for w, k in zip(words, kept.tolist()) if k]))
        yield batch.set_column(1, "text", pa.array(texts, pa.string()))


def _joined(pieces: DataFrame) -> DataFrame:
    """(key, runs): pieces of the same document and period joined where they overlap or touch, if the whole is long enough."""
    order = Window.partitionBy("key", "period").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    islands = pieces.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    islands = islands.withColumn("island", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    whole = islands.groupBy("key", "period", "island").agg(F.min("start").alias("start"), (F.max("end") - F.min("start") + F.col("period")).alias("length"))
    long_enough = whole.where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period")))
    by_start = F.array_sort(F.collect_list(F.struct("start", "period", "length")))
    return long_enough.groupBy("key").agg(F.transform(by_start, lambda r: F.struct(r.start, r.length, r.period)).cast(RUNS).alias("runs"))


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id_col, `n_words`, `runs` (by start, then period) and `collapsed` of every row.

    Words are runs without ASCII white space, compared as they are spelled, and numbered from 0.
    `collapsed` has the words, joined by one space, without those that any run contains after its
    first period. Null and empty texts have no words; rows without an id and repeated rows are
    treated like all others. Other columns of `docs` play no part.
    """
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    screened = texts.mapInArrow(_screen, f"id {kind}, text string, n_words long, tiles {_TILES}")
    plain = screened.where(F.size("tiles") == 0).select("id", "text", "n_words", F.array().cast(RUNS).alias("runs"))
    key = F.md5(F.concat(F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(" "), F.col("text")))
    cut = screened.where(F.size("tiles") > 0).withColumn("key", key).checkpoint()
    dealt = cut.select("key", F.inline("tiles")).repartition("key", "octave", "start")
    pieces = dealt.mapInArrow(_solve, "key string, period long, start long, end long")
    runs = cut.drop("tiles").join(_joined(pieces), "key", "left").select("id", "text", "n_words", F.coalesce("runs", F.array().cast(RUNS)).alias("runs"))
    found = plain.unionAll(runs.mapInArrow(_collapse, runs.schema))
    return found.select(F.col("id").alias(id_col), "n_words", "runs", F.col("text").alias("collapsed"))

"""Removal of passages that an earlier document already has, word by word.

A window is so many consecutive words. Nearly all windows occur in one document only, so
counting every one exactly would send the whole corpus through a shuffle for nothing. First,
each part of the documents counts its windows in a count-min sketch: one wide row of counters
that stop at two, sent as the positions that aren't zero. Merged over all parts, a counter is
never below the true count. Then only windows whose counter reached two are grouped exactly,
each with the smallest document that has it, and documents lose the words of windows that a
smaller document has too.

The sketch has WIDTH counters for every window of the table and is cut into segments of
bounded size, so it grows with the table and is never held in one place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.text_batches import mix, slices, word_hashes

WINDOW_WORDS = 13
#: Counters of the sketch for each window of the table; of the windows that occur once, one in so many is looked at in vain.
WIDTH = 64
#: Text that one part of the documents holds, and windows that one segment of the sketch counts.
PART_BYTES = 12 << 20
SEGMENT_WINDOWS = 1 << 21
#: Texts have at least so many bytes for each word, on the whole; fewer only make the sketch narrower.
WORD_BYTES = 6

_FACTORS = np.random.default_rng(13).integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SALT = np.uint64(0xD6E8FEB86659FD93)
_LENGTHS = np.arange(0, 70, 7, dtype=np.uint64)


def packed(values: np.ndarray) -> bytes:
    """Sorted whole numbers as their gaps, seven bits to a byte."""
    gaps = np.diff(values, prepend=values.dtype.type(0)).astype(np.uint64)
    digits = gaps[:, None] >> _LENGTHS
    more = digits[:, 1:] > 0
    out = (digits & np.uint64(127)).astype(np.uint8)
    out[:, :-1] |= more.astype(np.uint8) << 7
    return out[np.column_stack([np.ones(len(gaps), bool), more])].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """What `packed` was given."""
    digits = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero(digits < 128)
    if not len(ends):
        return np.zeros(0, np.uint64)
    starts = np.concatenate([[0], ends[:-1] + 1])
    place = np.arange(len(digits)) - np.repeat(starts, ends - starts + 1)
    return np.cumsum(np.add.reduceat((digits & 127).astype(np.uint64) << _LENGTHS[place], starts))


def window_codes(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all windows, the number of each window's text, and how many words each text has."""
    codes, counts = word_hashes(texts, lower=False)
    rows = max(len(codes) - words + 1, 0)
    windows = np.zeros(rows, np.uint64)
    for k in range(words):
        windows += codes[k : k + rows] * _FACTORS[k]
    owner = np.repeat(np.arange(len(counts)), counts)
    whole = owner[:rows] == owner[words - 1 :][:rows]
    return mix(windows[whole]), owner[:rows][whole], counts


def _deal(windows: np.ndarray, segments: int, counters: int) -> tuple[np.ndarray, np.ndarray]:
    """Each window's segment of the sketch and its counter there, from another code than the window's own."""
    spread = mix(windows ^ _SALT)
    return (spread % np.uint64(segments)).astype(np.int64), (spread >> np.uint64(20)) % np.uint64(counters)


def _windows_of(part: pa.Table, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the part's windows and the ids of their documents; rows without an id have none."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for batch in slices(part.select(["id", "text"]).filter(pc.is_valid(part["id"])).to_batches(), 1):
        windows, owner, _ = window_codes(batch.column(1), words)
        found.append((windows, batch.column(0).to_numpy(zero_copy_only=False)[owner]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _by_segment(segment: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Where each segment's entries lie in arrays that are sorted by segment."""
    starts = np.flatnonzero(np.diff(segment, prepend=-1))
    for start, end in zip(starts.tolist(), np.append(starts[1:], len(segment)).tolist()):
        yield int(segment[start]), slice(start, end)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WINDOW_WORDS) -> DataFrame:
    """id_col, `n_words`, `n_removed` and `kept` (the words left, joined by one space) of every row.

    A word goes if it lies in a window whose words, in their order and spelling, also start in a
    document with a smaller id; windows are judged on the whole input. Words are runs without
    ASCII white space. Ids are whole numbers. Rows with the same id count as one document; rows
    without an id keep all their words and take none from others. Null and empty texts, and texts
    shorter than a window, lose nothing. Columns of `docs` but these two play no part.
    """
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / PART_BYTES))
    segments = max(1, math.ceil(total / WORD_BYTES / SEGMENT_WINDOWS))
    counters = WIDTH * SEGMENT_WINDOWS
    dealt = texts.withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(parts))).repartition("part")

    def sketch(part: pa.Table) -> pa.Table:
        segment, counter = _deal(_windows_of(part, words)[0], segments, counters)
        places, times = np.unique(segment.astype(np.uint64) * np.uint64(counters) + counter, return_counts=True)
        segment = (places // np.uint64(counters)).astype(np.int64)
        twice = (places % np.uint64(counters)) * np.uint64(2) + (times > 1).astype(np.uint64)
        rows = [(s, packed(twice[at])) for s, at in _by_segment(segment)]
        return pa.table({"segment": pa.array([r[0] for r in rows], pa.int64()), "part": pa.array([part["part"][0].as_py()] * len(rows), pa.int64()), "counters": pa.array([r[1] for r in rows], pa.binary())})

    def merge(sketches: pa.Table) -> pa.Table:
        sent = [unpacked(x) for x in sketches["counters"].to_pylist()]
        every = np.sort(np.concatenate(sent))
        places = every >> np.uint64(1)
        repeated = np.unique(places[((every & np.uint64(1)) == 1) | (np.diff(places, prepend=np.uint64(2**63)) == 0)])
        back = [packed(p[np.isin(p, repeated, assume_unique=True)]) for p in (x >> np.uint64(1) for x in sent)]
        return sketches.select(["segment", "part"]).append_column("counters", pa.array(back, pa.binary()))

    def candidates(part: pa.Table, repeated: pa.Table) -> pa.Table:
        """The part's windows that may repeat, each with its smallest document here and whether there are others."""
        rows = []
        if part.num_rows and repeated.num_rows:
            windows, ids = _windows_of(part, words)
            segment, counter = _deal(windows, segments, counters)
            wanted = np.concatenate([np.uint64(s * counters) + unpacked(c) for s, c in zip(repeated["segment"].to_pylist(), repeated["counters"].to_pylist())])
            often = np.isin(segment.astype(np.uint64) * np.uint64(counters) + counter, wanted)
            windows, ids, segment = windows[often], ids[often], segment[often]
            order = np.lexsort((ids, windows, segment))
            windows, ids, segment = windows[order], ids[order], segment[order]
            first = np.flatnonzero(np.diff(windows, prepend=~windows[:1]) != 0)
            last = np.append(first[1:], len(windows)) - 1
            windows, more, ids, segment = windows[first], ids[last] != ids[first], ids[first], segment[first]
            rows = [(s, windows[at].tobytes(), ids[at].tobytes(), np.packbits(more[at]).tobytes()) for s, at in _by_segment(segment)]
        number = part["part"][0].as_py() if part.num_rows else 0
        names = ("windows", "ids", "more")
        return pa.table({"segment": pa.array([r[0] for r in rows], pa.int64()), "part": pa.array([number] * len(rows), pa.int64())} | {n: pa.array([r[i + 1] for r in rows], pa.binary()) for i, n in enumerate(names)})

    def first_documents(sent: pa.Table) -> pa.Table:
        """For each part, its windows that a document outside or inside it must lose, and the smallest document of each."""
        lists = [(np.frombuffer(w, np.uint64), np.frombuffer(i, np.int64)) for w, i in zip(sent["windows"].to_pylist(), sent["ids"].to_pylist())]
        windows, ids = (np.concatenate(x) for x in zip(*lists))
        order = np.lexsort((ids, windows))
        heads = order[np.diff(windows[order], prepend=~windows[order[:1]]) != 0]
        known, smallest = windows[heads], ids[heads]
        back = []
        for (own, mine), more in zip(lists, sent["more"].to_pylist()):
            least = smallest[np.searchsorted(known, own)]
            lost = (least < mine) | np.unpackbits(np.frombuffer(more, np.uint8), count=len(own)).astype(bool)
            back.append((own[lost].tobytes(), least[lost].tobytes()))
        return pa.table({"part": sent["part"], "windows": pa.array([b[0] for b in back], pa.binary()), "ids": pa.array([b[1] for b in back], pa.binary())})

    def remove(part: pa.Table, firsts: pa.Table) -> pa.Table:
        known = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(w, np.uint64) for w in firsts["windows"].to_pylist())])
        least = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(i, np.int64) for i in firsts["ids"].to_pylist())])
        order = np.argsort(known)
        known, least = known[order], least[order]
        n_words, n_removed, kept = [], [], []
        for batch in slices(part.select(["id", "text"]).to_batches(), 1):
            windows, owner, counts = window_codes(batch.column(1), words)
            ids = batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
            place = np.minimum(np.searchsorted(known, windows), max(len(known) - 1, 0))
            lost = (known[place] == windows) & (least[place] < ids[owner]) if len(known) else np.zeros(len(windows), bool)
            starts = np.cumsum(counts) - counts
            within = np.arange(len(owner)) - np.searchsorted(owner, owner)
            begins = (starts[owner] + within)[lost]
            edges = np.bincount(begins, minlength=counts.sum() + words + 1) - np.bincount(begins + words, minlength=counts.sum() + words + 1)
            gone = np.cumsum(edges)[: counts.sum()] > 0
            for text, start, count in zip(batch.column(1).to_pylist(), starts.tolist(), counts.tolist()):
                own = gone[start : start + count]
                all_words = (text or "").encode().split()
                n_words.append(count)
                n_removed.append(int(own.sum()))
                kept.append(b" ".join([w for w, g in zip(all_words, own.tolist()) if not g] if n_removed[-1] else all_words).decode())
        return pa.table({"id": part["id"], "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "kept": pa.array(kept, pa.string())})

    sketches = dealt.groupBy("part").applyInArrow(sketch, "segment long, part long, counters binary")
    repeated = sketches.groupBy("segment").applyInArrow(merge, "segment long, part long, counters binary")
    sent = dealt.groupBy("part").cogroup(repeated.groupBy("part")).applyInArrow(candidates, "segment long, part long, windows binary, ids binary, more binary")
    firsts = sent.groupBy("segment").applyInArrow(first_documents, "part long, windows binary, ids binary")
    found = dealt.groupBy("part").cogroup(firsts.groupBy("part")).applyInArrow(remove, "id long, n_words long, n_removed long, kept string")
    return found.withColumnRenamed("id", id_col)

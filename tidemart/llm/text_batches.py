"""Helpers for operators that work on Arrow batches of texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Text handled at once by one Python worker; its arrays take a small multiple of this.
SLICE_BYTES = 1 << 20

SPACES = b" \t\n\x0b\x0c\r"


def slices(batches: Iterator[pa.RecordBatch], column: int = 0, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of text; a longer text is a batch by itself."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.binary_length(batch.column(column).cast(pa.binary())).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(lengths)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def with_last(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch | None]]:
    """Each batch with False, and then True, when what is held back must be sent."""
    for batch in batches:
        yield False, batch
    yield True, None


Work = Callable[[list[str]], dict[str, object]]


def add_columns(docs: DataFrame, work: Work, schema: str, text_col: str = "text") -> DataFrame:
    """All columns of `docs` and those that `work` gives for a list of texts, as `schema` types them.

    A null text counts as an empty one. A column of docs that has the name of a new one is replaced.
    """
    added = docs.sparkSession.createDataFrame([], schema).schema
    kept = [i for i, name in enumerate(docs.columns) if name not in added.names]
    out = StructType([*(docs.schema[i] for i in kept), *added])
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, place):
            columns = work([t or "" for t in batch.column(place).to_pylist()])
            new = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *new], out.names)

    return docs.mapInArrow(run, out)


def map_texts(docs: DataFrame, work: Work, schema: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id_col and the columns that `work` gives for a list of texts, one row for each row of `docs`."""
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return add_columns(rows, work, schema).drop("text").withColumnRenamed("id", id_col)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, each followed by a line break, and where each text starts (one more start at the end)."""
    parts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    joined = np.frombuffer(b"\n".join([*parts, b""]), dtype=np.uint8)
    starts = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])]).astype(np.int64)
    return joined, starts


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit codes of all texts' words (runs without ASCII white space), and how many words each text has.

    With `lower`, A-Z count as a-z.

    Equal words always have equal codes; two different ones share a code with a chance of about 2**-63.
    """
    data, text_starts = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    space = _IS_SPACE[data]
    inside = ~space
    first = inside.copy()
    first[1:] &= space[:-1]
    starts = np.flatnonzero(first)
    per_text = np.diff(np.searchsorted(starts, text_starts))
    if not len(starts):
        return np.zeros(0, np.uint64), per_text
    letters = np.flatnonzero(inside)
    begins = np.searchsorted(letters, starts)
    place = np.arange(len(letters)) - np.repeat(begins, np.diff(np.append(begins, len(letters))))
    powers = np.ones(int(place.max()) + 1, dtype=np.uint64)
    powers[1:] = _BASE
    np.multiply.accumulate(powers, out=powers)
    used = data[letters]
    codes = _BYTE_CODES[_LOWER[used] if lower else used] * powers[place]
    return mix(np.add.reduceat(codes, begins)), per_text

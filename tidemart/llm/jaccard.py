"""Groups of documents linked by a Jaccard similarity of word shingles of 0.8 or more, exactly.

Unrelated documents are all equally far from any pivot, so pivots are found where documents
meet. Two documents can only be that similar if they share one of the first fifth of their
shingles, in one order for the whole corpus that puts frequent shingles last. What they
share comes after the first such shingle in both, so its places bound the partner's size.
The smallest document with such a shingle is its pivot, and the documents that share it and
fit one another form the pivot's region; those near several pivots belong to several regions.

Within a region the metric does the pruning. How many shingles of a document fall into each
of many classes, even or odd, is a distance to fixed pivots, and by the triangle inequality
two documents differ in at least as many shingles as these parities differ. Documents with
no possible partner leave. Of the rest, one after another is compared with its region,
until all that are left belong to one component. Regions that are too large for a task are
cut into blocks that share some members, and then only documents outside the region's main
component are compared with all blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.text_batches import mix, slices, with_last, word_hashes
from tidemart.operators.components import connected_components

SHINGLE_WORDS = 5
#: Two sets link when 100 times their intersection is at least this many times their union.
SIMILAR = 80
#: Shingles in more than one of so many documents are ordered by frequency, after all others.
COMMON_SHARE = 5000
#: Documents of a region that one task compares.
BLOCK = 3000
#: Members of a large region that all its blocks hold.
SHARED = 200
ID_CODES = 1 << 20

_FACTORS = np.random.default_rng(5).integers(1, 2**62, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit codes; a text of fewer words is one shingle, one without words none."""
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    rows = max(len(words) - SHINGLE_WORDS + 1, 0)
    codes = np.zeros(rows, np.uint64)
    for k, factor in enumerate(_FACTORS):
        codes += words[k : k + rows] * factor
    codes = mix(codes)
    sets = []
    for start, end in zip((ends - counts).tolist(), ends.tolist()):
        if end - start >= SHINGLE_WORDS:
            sets.append(np.unique(codes[start : end - SHINGLE_WORDS + 1]))
        else:
            short = words[start:end]
            sets.append(mix((short * _FACTORS[: len(short)]).sum(keepdims=True) + np.uint64(len(short)))[: len(short)])
    return sets


def _repeated(codes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The codes that occur at least `least` times, and how often; sorts `codes` in place, as a copy would double a worker's memory."""
    codes.sort()
    ends = codes[least - 1 :]
    found, times = np.unique(ends[ends == codes[: len(ends)]], return_counts=True)
    return found, times + (least - 1)


def _common(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that occur in more than one of COMMON_SHARE documents, and each one's rank by frequency.

    There are at most COMMON_SHARE times as many as a document has on average. Counts below
    the share within a task's rows aren't sent; any order keeps the result exact.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs, size = [], 0, 0
        for last, batch in with_last(slices(batches, 1)):
            sets = shingle_sets(batch.column(1)) if batch is not None else []
            held += sets
            docs, size = docs + len(sets), size + sum(map(len, sets))
            if held and (last or size > 4_000_000):
                codes = np.concatenate(held)
                held = []
                found, times = _repeated(codes, max(3, math.ceil(docs / COMMON_SHARE)))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times.astype(np.int64))], ["code", "times"])
                docs, size = 0, 0

    total = texts.count()
    often = texts.mapInArrow(count, "code long, times long").groupBy("code").agg(F.sum("times").alias("times"))
    rows = often.where(F.col("times") > total / COMMON_SHARE).toPandas().sort_values(["times", "code"])
    codes = rows["code"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(codes)
    return codes[order], order


def _parities(codes: np.ndarray) -> bytes:
    """One bit for each of about as many classes as there are codes: whether an odd number of them falls into it."""
    bits = max(64, 1 << int(len(codes) - 1).bit_length())
    odd = np.bincount((codes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _by_rarity(codes: np.ndarray, common: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The codes in the corpus's order: those that aren't common, then the others from the rarest to the most frequent."""
    if not len(common):
        return codes
    place = np.minimum(np.searchsorted(common, codes), len(common) - 1)
    usual = common[place] == codes
    return np.concatenate([codes[~usual], codes[usual][np.argsort(ranks[place[usual]])]])


def _marks(texts: DataFrame, common: np.ndarray, ranks: np.ndarray) -> DataFrame:
    """Per document: set size, two codes that stand for the whole set, the shingles of which a similar document has one, and parities."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            sets = shingle_sets(batch.column(1))
            first = []
            for codes in sets:
                needed = len(codes) - -(-SIMILAR * len(codes) // 100) + 1 if len(codes) else 0
                first.append(_by_rarity(codes, common, ranks)[:needed].view(np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in first])]).astype(np.int32)
            sums = [np.array([mix(s ^ np.uint64(salt)).sum() for s in sets], dtype=np.uint64).view(np.int64) for salt in (0, 0x5BD1E995)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[0]), pa.array(sums[1]),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(first))), pa.array([_parities(s) if len(s) else b"" for s in sets], pa.binary())],
                ["id", "size", "one", "two", "first", "parities"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, size long, one long, two long, first array<long>, parities binary")


def _possible(sizes: np.ndarray, parities: list[bytes]) -> np.ndarray:
    """Which of a region's documents may have a partner in it, by their sizes and parities."""
    found = np.zeros(len(sizes), dtype=bool)
    widths = np.array([len(p) for p in parities])
    for width in np.unique(widths):
        rows = np.flatnonzero((widths == width) | (widths == 2 * width))
        bits = np.zeros((len(rows), width // 8), dtype=np.uint64)
        for i, r in enumerate(rows):
            raw = np.frombuffer(parities[r], dtype=np.uint64)
            bits[i] = raw if widths[r] == width else raw[: width // 8] ^ raw[width // 8 :]
        for i, r in enumerate(rows):
            if widths[r] == width:
                apart = np.bitwise_count(bits ^ bits[i]).sum(axis=1, dtype=np.int64)
                near = apart * (100 + SIMILAR) <= (100 - SIMILAR) * (sizes[rows] + sizes[r])
                near[i] = False
                found[rows[near]] = True
                found[r] |= near.any()
    return found


def links_within(sets: list[np.ndarray], asking: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that join what is similar among `sets` into the right components; with `asking`, only links of those members count.

    Members are compared with all others one at a time, until those not yet compared lie in one component.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(count), sizes)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    order = np.argsort(codes, kind="stable")
    holders = owners[order]
    starts = np.searchsorted(codes[order], np.arange(codes.max() + 2 if len(codes) else 1))
    places = np.concatenate([[0], np.cumsum(sizes)])
    component = np.arange(count)
    waiting = np.ones(count, dtype=bool) if asking is None else asking.copy()
    links = []
    while True:
        rest = waiting
        if asking is None:
            rest = waiting & (component != np.bincount(component, minlength=count).argmax())
        if not rest.any():
            return links
        at = int(rest.argmax())
        waiting[at] = False
        own = codes[places[at] : places[at + 1]]
        lengths = starts[own + 1] - starts[own]
        shift = np.repeat(starts[own] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
        overlap = np.bincount(holders[np.arange(len(shift)) + shift], minlength=count)
        near = np.flatnonzero(100 * overlap >= SIMILAR * (sizes + sizes[at] - overlap))
        joined, first = np.unique(component[near], return_index=True)
        links += [(at, int(near[i])) for c, i in zip(joined, first) if c != component[at]]
        component[np.isin(component, joined)] = component[at]


def _links(members: DataFrame, texts: DataFrame, keys: list[str]) -> DataFrame:
    """(a, b) links among the documents that have the same keys; `asking`, where given, says whose links count."""
    kind = texts.schema["id"].dataType.simpleString()

    def run(group: pa.Table) -> pa.Table:
        ids = group["id"].combine_chunks()
        asking = group["asking"].to_numpy() if "asking" in group.column_names else None
        found = links_within(shingle_sets(group["text"].combine_chunks()), asking)
        a, b = (pa.array([x[i] for x in found], pa.int64()) for i in (0, 1))
        return pa.table({"a": ids.take(a), "b": ids.take(b)})

    members = members.checkpoint()
    # Texts without a member stay where they are: at most ID_CODES numbers say which to send.
    code = F.pmod(F.xxhash64("id"), F.lit(ID_CODES))
    wanted = members.select(code.alias("code")).distinct()
    sent = texts.join(F.broadcast(wanted), code == F.col("code"), "left_semi")
    return members.join(sent, "id").groupBy(*keys).applyInArrow(run, f"a {kind}, b {kind}")


def _block(parts: Column, salt: str = "") -> Column:
    return F.pmod(F.xxhash64("id", F.lit(salt)), parts)


def _regions(usable: DataFrame) -> DataFrame:
    """(pivot, id): the documents that share one of their first shingles with a document of fitting size.

    What two similar documents share lies behind the first shingle that both have. With `place` shingles before it, a
    document of `size` shingles has at most size - place in common with another, which bounds the other's size by `most`.
    """
    most = F.expr(f"((size - place) * {100 + SIMILAR} - size * {SIMILAR}) div {SIMILAR}")
    shared = usable.select("id", "size", F.posexplode("first").alias("place", "shingle")).select("shingle", "id", "size", most.alias("most"))
    by_size = Window.partitionBy("shingle").orderBy("size")
    smaller = F.max("most").over(by_size.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("size")
    larger = F.lead("size").over(by_size) <= F.col("most")
    pivot = F.min("id").over(by_size.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return shared.select("id", pivot.alias("pivot"), (smaller | larger).alias("fits")).where("fits").select("pivot", "id").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id_col, `n_shingles` and `component` (the smallest id reachable by links, its own included) of every row.

    Null and empty texts have no shingles and link with nothing, nor do rows without an id, whose component is null.
    Rows that repeat give as many rows. An id that stands for several texts joins what those texts are linked with.
    """
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    marks = _marks(texts, *_common(texts)).checkpoint()
    usable = marks.where("id is not null and size > 0")
    # One document stands for all with the same set.
    classes = usable.groupBy("one", "two", "size").agg(F.min("id").alias("node"))
    # Each step is a bit: sizes on it differ by less than the largest factor between similar sets.
    step = F.pow(F.lit(2.0), F.least(F.floor(F.log("size") / float(np.log(100 / SIMILAR))), F.lit(62))).cast("long")
    regions = _regions(usable).join(classes.select(F.col("node").alias("id"), step.alias("step")), "id").checkpoint()
    parts = regions.groupBy("pivot").agg(
        F.ceil(F.count("*") / BLOCK).alias("parts"), F.count("*").alias("members"), F.bit_or("step").alias("some")
    ).where("members > 1")
    # Similar sets are at most a step of size apart. A member leaves if every step has one member only, and the next ones none.
    near = F.shiftleft("step", 1).bitwiseOR(F.shiftrightunsigned("step", 1)).bitwiseAND(F.col("some")) != 0
    regions = regions.join(parts, "pivot").where(near | (F.bit_count("some") < F.col("members"))).select("pivot", "id", "parts")

    def possible(group: pa.Table) -> pa.Table:
        keep = _possible(group["size"].to_numpy(), group["parities"].to_pylist())
        return group.select(["pivot", "id"]).filter(pa.array(keep))

    kind = regions.select("pivot", "id").schema
    few = regions.where("parts = 1").join(usable.select("id", "size", "parities"), "id").groupBy("pivot").applyInArrow(possible, kind)
    large = regions.where("parts > 1")
    anchors = large.withColumn("order", _block(F.col("parts") * BLOCK, "shared")).where(F.col("order") < SHARED)
    blocks = large.select("pivot", "id", _block(F.col("parts")).alias("block")).unionAll(
        anchors.select("pivot", "id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    )
    links = _links(few.withColumn("block", F.lit(0).cast("long")).unionAll(blocks).distinct(), texts, ["pivot", "block"]).checkpoint()
    groups = connected_components(links, "a", "b")
    if not large.isEmpty():
        placed = large.join(groups, large.id == groups.node, "left").select("pivot", "id", "parts", F.coalesce("component", "id").alias("component"))
        main = placed.groupBy("pivot", "component").count().groupBy("pivot").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
        outside = placed.join(main, "pivot").where("component != main")
        rounds = outside.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).alias("rounds"))
        every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
        askers = outside.join(rounds, "pivot").select("pivot", "id", _block(F.col("rounds"), "round").alias("round"), every("parts").alias("block"), F.lit(True).alias("asking"))
        asked = large.join(rounds, "pivot").select("pivot", "id", every("rounds").alias("round"), _block(F.col("parts")).alias("block"), F.lit(False).alias("asking"))
        more = _links(askers.unionAll(asked), texts, ["pivot", "round", "block"])
        groups = connected_components(links.unionAll(more), "a", "b")
    named = classes.join(groups, "node", "left")
    named = named.select("one", "two", "size", F.coalesce("component", "node").alias("component"))
    found = marks.select("id", "one", "two", "size").join(named, ["one", "two", "size"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), component.alias("component"))

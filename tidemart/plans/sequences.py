"""Which product categories customers buy one after another."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Customers are packed together until they have so many lines, a few megabytes.
PACK_LINES = 200_000
#: So many sequences are looked for in a pack at once.
SEQUENCES_AT_ONCE = 20_000

PACKED = "buyers int, begins binary, ends binary, names array<string>, purchases array<binary>"
COUNTED = "categories array<string>, customers long"


def _pack(lines: pa.Table) -> pa.RecordBatch:
    """Whole customers' lines, sorted by customer and time, as one row of numbered moments.

    Moments count on from customer to customer.  Each customer begins with one before their first order; ``ends`` has
    the customer's last moment for every moment, and ``purchases`` the moments at which each category was bought.
    """
    ids, times = lines["customer_id"].combine_chunks(), lines["order_date"].to_numpy()
    first = np.ones(len(ids), bool)
    first[1:] = pc.not_equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False)
    later = first.copy()
    later[1:] |= times[1:] != times[:-1]
    moments = (np.cumsum(later) + np.cumsum(first) - 1).astype(np.int32)
    begins = moments[first] - 1
    after = np.append(begins[1:], moments[-1] + 1).astype(np.int32)
    coded = lines["category"].combine_chunks().dictionary_encode()
    codes = pc.fill_null(coded.indices, len(coded.dictionary)).to_numpy(zero_copy_only=False)
    order = np.argsort(codes, kind="stable")
    bounds = np.searchsorted(codes[order], np.arange(len(coded.dictionary) + 1))
    purchases = [moments[order[a:b]].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
    row = [len(begins), begins.tobytes(), np.repeat(after - 1, after - begins).tobytes(), coded.dictionary.to_pylist(), purchases]
    types = [pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.string()), pa.list_(pa.binary())]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], ["buyers", "begins", "ends", "names", "purchases"])


def packs(batches: Iterator[pa.RecordBatch], size: int = PACK_LINES) -> Iterator[pa.RecordBatch]:
    """Lines sorted by customer and time, packed about ``size`` at a time without parting a customer's."""
    held = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, new]) if held else new
        if len(held) >= size:
            last = pc.index(held["customer_id"], held["customer_id"][-1]).as_py()
            if last:
                yield _pack(held.slice(0, last))
                held = held.slice(last)
    if held:
        yield _pack(held)


def _customers_of(pack: dict, sequences: list[dict]) -> Iterator[tuple[list[str], int]]:
    """How many of a pack's customers follow each of the sequences with one of its ``more`` categories added.

    Sorted sequences share the moments at which their common beginning was first followed.
    """
    never = np.int32(np.iinfo(np.int32).max)
    bought = {name: np.append(np.frombuffer(at, np.int32), never) for name, at in zip(pack["names"], pack["purchases"])}
    ends = np.frombuffer(pack["ends"], np.int32)

    def follow(at: np.ndarray, category: str) -> np.ndarray:
        if category not in bought:
            return at[:0]
        then = bought[category][np.searchsorted(bought[category], at, side="right")]
        return then[then <= ends[at]]

    path, reached = [], [np.frombuffer(pack["begins"], np.int32)]
    for sequence in sequences:
        categories = sequence["categories"]
        shared = next((i for i, (a, b) in enumerate(zip(path, categories)) if a != b), min(len(path), len(categories)))
        del reached[shared + 1 :]
        for category in categories[shared:]:
            reached.append(follow(reached[-1], category))
        path = categories
        for category in pack["names"] if sequence["more"] is None else sequence["more"]:
            if customers := len(follow(reached[-1], category)):
                yield [*categories, category], customers


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            categories, customers = zip(*_customers_of(row, row["sequences"])) if row["sequences"] else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(categories, pa.list_(pa.string())), pa.array(customers, pa.int64())], ["categories", "customers"])


def _extensible(frequent: DataFrame) -> DataFrame:
    """Frequent sequences of one length with the categories by which they may grow.

    Without its first element, a frequent sequence is frequent too, so only ends of such sequences can follow.
    """
    ends = frequent.select(F.expr("slice(categories, 1, size(categories) - 1)").alias("rest"), F.element_at("categories", -1).alias("end"))
    more = ends.groupBy("rest").agg(F.collect_set("end").alias("more"))
    return frequent.withColumn("rest", F.expr("slice(categories, 2, size(categories))")).join(more, "rest").select("categories", "more")


def purchase_sequences(fact_order_items: DataFrame, min_support: float = 0.1) -> DataFrame:
    """Sequences of two or more categories that at least a share ``min_support`` of customers buy in that order.

    A customer follows a sequence if they have one order per element, each later than the one before; other orders may
    lie between.  The earliest time by which a customer has followed a sequence decides whether they also follow its
    extensions, so sequences grow by one category at a time, from the frequent ones only: no extension has more
    customers than its beginning.  Lines without a customer or a date don't count.

    Lines are shuffled once, into packs of whole customers.  For each length the packs only give numbers of customers,
    so what is exchanged grows with the sequences and not with the customers who follow them.
    """
    if min_support <= 0:
        raise ValueError("min_support must be above 0")
    lines = fact_order_items.where("customer_id IS NOT NULL AND order_date IS NOT NULL").select(
        "customer_id", F.col("product_category").alias("category"), "order_date"
    )
    packed = lines.repartition("customer_id").sortWithinPartitions("customer_id", "order_date").mapInArrow(packs, PACKED).checkpoint()
    buyers = packed.agg(F.sum("buyers")).first()[0] or 0
    needed = math.ceil(Decimal(str(min_support)) * buyers)
    grown = fact_order_items.sparkSession.createDataFrame([([], None)], "categories array<string>, more array<string>")
    found, number = [], 1
    while number:
        group = F.pmod(F.xxhash64("categories"), F.lit(math.ceil(number / SEQUENCES_AT_ONCE)))
        asked = grown.groupBy(group).agg(F.sort_array(F.collect_list(F.struct("categories", "more"))).alias("sequences")).select("sequences")
        counts = packed.crossJoin(F.broadcast(asked)).mapInArrow(_counted, COUNTED).groupBy("categories").agg(F.sum("customers").alias("customers"))
        found.append(counts.where(F.col("customers") >= needed).checkpoint())
        number = found[-1].count()
        grown = _extensible(found[-1])
    longer = functools.reduce(DataFrame.unionAll, found[1:] or found)
    return longer.withColumn("support", F.col("customers") / F.lit(buyers))

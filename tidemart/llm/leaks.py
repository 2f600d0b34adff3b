"""Finds benchmark items inside documents, by an exact prefix-filtered set join.

An item is cut into windows of a few words. Of the shingles (short runs of words) that a
window holds, all must occur in a document that contains it, so joining on one of them is
enough: the one that is rarest over all documents. Its place in the window says where the
window would start; those that would stick out of the document are dropped, and the rest
are compared word by word. Everything runs as Spark expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Windows compared in one pass over the documents; their table is sent to every executor. More windows take more passes.
WINDOWS_PER_PASS = 200_000

#: What lies between words: ASCII other than letters and digits. (Splitting is some ten times faster than extracting matches.)
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; none for a null text."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), BETWEEN_WORDS), "")


def _shingle(words: Column, start: Column, size: int) -> Column:
    """A code of `size` words from the zero-based start; null where the text ends before."""
    return F.when(start + size <= F.size(words), F.xxhash64(F.lit(size), *(F.get(words, start + i) for i in range(size))))


def _windows(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """Item id and words of each window; items without an id or without words have none."""
    words = items.where(items[item_col].isNotNull()).select(items[item_col].cast("string").alias("item"), words_of(items[text_col]).alias("words"))
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - WINDOW_WORDS + 1)))
    placed = words.where(F.size("words") > 0).select("item", "words", starts.alias("start"))
    return placed.select("item", F.slice("words", F.col("start"), WINDOW_WORDS).alias("window")).distinct()


def _shingles(texts: DataFrame, words: str, sizes: list[int], *kept: str) -> DataFrame:
    """The kept columns, `place` and `shingle` of every shingle of the given sizes."""
    # An outer explode lets no filter be inferred from it, in which the text would be split once more.
    places = texts.select(*dict.fromkeys([*kept, words]), F.explode_outer(F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(words) - 1))).alias("place"))
    codes = [_shingle(F.col(words), F.col("place"), size) for size in sizes]
    code = codes[0] if len(codes) == 1 else F.explode(F.array(*codes))
    return places.select(*dict.fromkeys([*kept, "place"]), code.alias("shingle")).where("shingle is not null")


def _anchors(windows: DataFrame, texts: DataFrame, sizes: list[int]) -> DataFrame:
    """Each window with its shingle that is rarest in the texts, and that one's place in it."""
    by_size = [_shingles(windows.where(F.least(F.size("window"), F.lit(SHINGLE_WORDS)) == size), "window", [size], "item", "window") for size in sizes]
    held = by_size[0]
    for more in by_size[1:]:
        held = held.unionAll(more)
    wanted = held.select("shingle").distinct()
    common = _shingles(texts, "words", sizes).join(F.broadcast(wanted), "shingle").groupBy("shingle").count()
    rarity = F.struct(F.coalesce("count", F.lit(0)), "shingle", "place")
    return held.join(common, "shingle", "left").groupBy("item", "window").agg(F.min(rarity).alias("first")).select(
        "item", "window", F.col("first.shingle").alias("anchor"), F.col("first.place").alias("offset")
    )


def leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """What each document holds of the items: id_col, `fingerprint` (of the text), `n_words`, `n_hit` (words inside any
    item window found) and `items` (sorted ids, as strings, of the items with windows found).

    Each row of docs gives one row; null and empty texts hold nothing. Rows with the same id are told apart by their texts.
    Items without an id or without words are left out, and repeated ones count once.
    """
    texts = docs.select(docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("fingerprint"), words_of(docs[text_col]).alias("words"))
    windows = _windows(items, item_col, item_text_col)
    size = F.least(F.size("window"), F.lit(SHINGLE_WORDS))
    found = windows.groupBy(size.alias("size")).count().collect()  # at most SHINGLE_WORDS rows
    sizes = sorted(r["size"] for r in found)
    passes = -(-sum(r["count"] for r in found) // WINDOWS_PER_PASS)
    # One row without a place stands for each document, so that those without leaks are kept too.
    hits = texts.select("id", "fingerprint", F.size("words").alias("n_words"), *(F.lit(None).cast(t).alias(n) for n, t in (("item", "string"), ("start", "int"), ("end", "int"))))
    for turn in range(passes):
        part = windows.where(F.pmod(F.xxhash64("item", "window"), F.lit(passes)) == turn) if passes > 1 else windows
        anchors = F.broadcast(_anchors(part, texts, sizes))
        start = F.col("place") - F.col("offset")
        fits = (F.col("shingle") == F.col("anchor")) & (start >= 0) & (start + F.size("window") <= F.size("words"))
        same = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")
        places = _shingles(texts, "words", sizes, "id", "fingerprint", "words")
        hits = hits.unionAll(
            places.join(anchors, fits & same).select("id", "fingerprint", F.lit(None).cast("int"), "item", start, start + F.size("window"))
        )
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("until")),
        lambda a, s: F.struct(
            (a.words + F.greatest(F.lit(0), s.end - F.greatest(s.start, a.until))).alias("words"), F.greatest(a.until, s.end).alias("until")
        ),
        lambda a: a.words,
    )
    found_at = F.when(F.col("item").isNotNull(), F.struct("start", "end"))
    per_text = hits.groupBy("id", "fingerprint").agg(
        F.max("n_words").alias("n_words"), F.count("n_words").alias("rows"), F.collect_set(found_at).alias("spans"), F.collect_set("item").alias("items")
    )
    rows = per_text.select("id", "fingerprint", "n_words", covered.alias("n_hit"), F.array_sort("items").alias("items"), F.explode(F.sequence(F.lit(1), F.col("rows"))))
    return rows.drop("col").withColumnRenamed("id", id_col)


def without_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, that hold no window of any item."""
    found = leaks(docs, items, id_col, text_col, item_col, item_text_col).where("n_hit > 0").select(F.col(id_col).alias("leaky"), "fingerprint")
    found = found.select(F.col("leaky"), F.col("fingerprint").alias("leaky_text"))
    return docs.join(found, docs[id_col].eqNullSafe(found.leaky) & (F.xxhash64(docs[text_col]) == found.leaky_text), "left_anti")

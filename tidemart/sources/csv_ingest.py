"""Loading feed CSV files into the raw (bronze) tables.

Files are routed to feeds by name: a file belongs to every feed whose name it
contains.  Fields bind by position to the feed's columns, all as text.  An
unquoted empty field is NULL and a quoted empty field ("") is the empty string;
quoted fields may hold commas, doubled quotes and line breaks.  A row with the
wrong number of fields fails the load.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.sources.schemas import FEEDS, Feed
from tidemart.sources.store import TableStore

# Marker for "no value" that no export contains; only unquoted empty fields map to it.
_NULL_MARKER = "\u0000"


def csv_reader_options(multi_line: bool = True) -> dict[str, str]:
    """Reader options for the shop's export format.

    ``multi_line`` allows quoted line breaks; it makes each file one split, so it
    can be switched off for feeds known to have none.
    """
    return {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "multiLine": "true" if multi_line else "false",
        "mode": "FAILFAST",
        "nullValue": _NULL_MARKER,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "enforceSchema": "true",
    }


def feed_glob(feed: Feed) -> str:
    """File-name pattern of a feed's files."""
    return f"*{feed.name}*.csv"


def list_feed_files(spark: SparkSession, folder: str, feed: Feed) -> list[str]:
    """Paths of the feed's CSV files in ``folder`` (a listing of names only)."""
    sc = spark.sparkContext
    jvm = sc._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(folder.rstrip("/") + "/" + feed_glob(feed))
    fs = pattern.getFileSystem(sc._jsc.hadoopConfiguration())
    statuses = fs.globStatus(pattern) or []
    return sorted(str(s.getPath().toString()) for s in statuses if s.isFile())


def has_line_breaks(spark: SparkSession, paths: list[str]) -> bool:
    """True unless every line of the files is a whole row, so that several tasks can read parts of a file.

    A line isn't one for certain if a quote in it stays open or stands inside an unquoted field, if it holds a
    carriage return or if it is blank.
    """
    line = F.col("value")
    unsure = (F.length(line) - F.length(F.replace(line, F.lit('"')))) % 2 == 1
    unsure = unsure | line.rlike('(^|,)[^",]+"') | line.contains("\r") | ((F.trim(line) == "") & (line != ""))
    return bool(spark.read.option("lineSep", "\n").text(paths).select(F.max(unsure)).first()[0])


def ingest_csv(spark: SparkSession, paths: list[str], feed: Feed, multi_line: bool = True) -> DataFrame:
    """Read CSV files of one feed as text columns bound by position."""
    if not paths:
        return spark.createDataFrame([], feed.file_schema)
    reader = spark.read.schema(feed.file_schema).options(**csv_reader_options(multi_line))
    return (reader if multi_line else reader.option("lineSep", "\n")).csv(paths)


def stamp_load(df: DataFrame, load_ts: datetime.datetime) -> DataFrame:
    """Add the load's ingestion_ts, one instant for every row of the load."""
    return df.withColumn("ingestion_ts", F.lit(load_ts).cast(T.TimestampType()))


def bronze_load(spark: SparkSession, folder: str, store: TableStore, feeds: list[str] | None = None) -> DataFrame:
    """Append every feed's CSV files in ``folder`` to its raw table, one load time per feed.

    Existing rows stay, so loading the same files twice doubles them.  A malformed
    row raises and stops the load.  Returns feed, files_read and rows_loaded.
    """
    results = []
    for name in feeds or list(FEEDS):
        feed = FEEDS[name]
        paths = list_feed_files(spark, folder, feed)
        load_ts = datetime.datetime.now(datetime.timezone.utc)
        multi_line = bool(paths) and has_line_breaks(spark, paths)
        rows = stamp_load(ingest_csv(spark, paths, feed, multi_line), load_ts)
        seen = Observation()
        store.append("bronze", feed.table, rows.observe(seen, F.count(F.lit(1)).alias("rows")) if paths else rows)
        results.append((feed.name, len(paths), seen.get["rows"] if paths else 0))
    schema = "feed string, files_read int, rows_loaded bigint"
    return spark.createDataFrame(results, schema)


def ensure_raw_tables(spark: SparkSession, store: TableStore, feeds: list[str] | None = None) -> list[str]:
    """Create an empty raw table, with the feed's columns and ingestion_ts, for every feed
    that has none yet; existing tables are left as they are.  Returns the feeds created."""
    created = []
    for name in feeds or list(FEEDS):
        feed = FEEDS[name]
        if not store.exists("bronze", feed.table):
            store.append("bronze", feed.table, spark.createDataFrame([], feed.raw_schema))
            created.append(name)
    return created


def reset_raw_tables(spark: SparkSession, store: TableStore) -> None:
    """Create every raw table anew, empty; what it held before stays readable to queries that already run."""
    for feed in FEEDS.values():
        store.replace("bronze", feed.table, spark.createDataFrame([], feed.raw_schema))

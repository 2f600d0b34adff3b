"""Versioned key-value state on shared storage, for incremental and streaming upserts.

A state is a folder of immutable versions plus an append-only commit log.  Each
commit writes a complete new version and then appends one log row (version,
high-water mark, batch id and stream).  Readers take the last logged version, so a run that
stops before its log row leaves the previous version current, and running it
again produces the same version.  Upserting is a per-key merge: existing rows of
keys that did not change are carried over, changed keys take the winning row.
"""

from __future__ import annotations

import datetime
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.operators.dedup import keep_latest

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("high_water", T.TimestampType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("stream", T.StringType(), True),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)


class VersionedState:
    """Immutable versions of one table under ``root`` with a commit log."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root
        self.schema = schema

    @property
    def _log_path(self) -> str:
        return os.path.join(self.root, "_commits")

    def _exists(self, path: str) -> bool:
        sc = self.spark.sparkContext
        p = sc._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))
        return p.getFileSystem(sc._jsc.hadoopConfiguration()).exists(p)

    def last_commit(self):
        """The last commit row (version, high_water, batch_id, stream, committed_at), or None."""
        if not self._exists(self._log_path):
            return None
        log = self.spark.read.schema(LOG_SCHEMA).parquet(self._log_path)
        return log.orderBy(F.col("version").desc()).limit(1).first()

    def current(self) -> DataFrame:
        """The rows of the current version (empty before the first commit)."""
        last = self.last_commit()
        if last is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(os.path.join(self.root, f"v{last['version']}"))

    def previous(self) -> DataFrame:
        """The rows of the version before the current one (empty where there is none)."""
        last = self.last_commit()
        if last is None or last["version"] == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(os.path.join(self.root, f"v{last['version'] - 1}"))

    def commit(self, rows: DataFrame, high_water=None, batch_id: int | None = None, stream: str | None = None) -> DataFrame:
        """Write ``rows`` as the next version, then log it; returns the new current rows.

        ``batch_id`` counts the batches of ``stream``, and only of that one.
        """
        last = self.last_commit()
        version = 0 if last is None else last["version"] + 1
        path = os.path.join(self.root, f"v{version}")
        rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode("overwrite").parquet(path)
        entry = self.spark.createDataFrame(
            [(version, high_water, batch_id, stream, datetime.datetime.now(datetime.timezone.utc))], LOG_SCHEMA
        )
        entry.coalesce(1).write.mode("append").parquet(self._log_path)
        return self.spark.read.schema(self.schema).parquet(path)


def upsert_latest(current: DataFrame, incoming: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Merge ``incoming`` rows into ``current`` so each key keeps its winning row.

    Only keys present in ``incoming`` are re-ranked; all other rows pass through.
    Merging the same rows twice gives the same result, which makes reruns safe.
    """
    changed_keys = incoming.select(key).distinct()
    untouched = current.join(changed_keys, key, "left_anti")
    contenders = current.join(changed_keys, key, "left_semi").unionByName(incoming)
    return untouched.unionByName(keep_latest(contenders, key, order))

"""Where the warehouse keeps its tables.

Layers are stored as Parquet folders under one root on shared storage.  Every table is
also a catalog view over its current folder, and reports are views over those, so any
session queries them by name and sees each refresh.  By default the root lives inside
the folder the cluster names in ``spark.checkpoint.dir``: every executor can read what
another wrote, and lineage is cut by writing a table and reading it back.
"""

from __future__ import annotations

import contextlib
import datetime
import hashlib
import os
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

# Folder layout version of stores under the shared root.
STORE_LAYOUT = "v3"
# Tables are written once and read often; these take less room than Spark's defaults.
COMPRESSION = "zstd"
PARQUET_OPTIONS = {"compression": COMPRESSION, "parquet.writer.version": "PARQUET_2_0"}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir`` setting."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; the warehouse needs a shared folder")
    return root


def hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, as Spark itself reads them."""
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(sc._jsc.hadoopConfiguration())


def full_address(spark: SparkSession, path: str) -> str:
    """The path with its scheme and host, the same from every working directory."""
    if "://" not in path and not path.startswith("/"):
        path = os.path.abspath(path)
    jpath, fs = hadoop_path(spark, path)
    return fs.makeQualified(jpath).toString()


@contextlib.contextmanager
def set_aside(df: DataFrame, root: str) -> Iterator[DataFrame]:
    """The rows of ``df``, computed once and stored under ``root`` until the block ends.

    Unlike a checkpoint they are compressed, and gone when they are no longer needed.
    """
    folder = os.path.join(root, f"_aside_{uuid.uuid4().hex}")
    try:
        df.write.options(**PARQUET_OPTIONS).parquet(folder)
        yield df.sparkSession.read.schema(df.schema).parquet(folder)
    finally:
        jpath, fs = hadoop_path(df.sparkSession, folder)
        fs.delete(jpath, True)


class TableStore:
    """Parquet tables grouped by layer under ``root``, with views in database ``database``.

    ``replace`` writes each new content of a table to its own version folder and then
    defines the table's view over it, so a DataFrame read before a refresh keeps reading
    the snapshot it started with while new readers see the new one, new columns included.
    ``append`` adds files to the current version.

    A table can be clustered by a column: its rows are stored as Spark would deal them out for
    a join on it.  Clustered tables then join each other where they are, without a shuffle.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "tidemart"):
        self.spark = spark
        self.root = root
        self.database = database
        self._written: dict[str, list[str]] = {}

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str, name: str = "warehouse") -> "TableStore":
        """A store in the shared folder, separate for each raw source folder."""
        digest = hashlib.sha1(f"{name}:{full_address(spark, source_dir)}".encode()).hexdigest()[:12]
        return cls(spark, os.path.join(shared_root(spark), "tidemart", STORE_LAYOUT, name, digest), f"tidemart_{digest}")

    def path(self, layer: str, table: str) -> str:
        """The table's folder, which holds its version folders."""
        return os.path.join(self.root, layer, table)

    def table_name(self, layer: str, table: str) -> str:
        """The name by which SQL finds the table."""
        return f"{self.database}.{layer}_{table}"

    def versions(self, layer: str, table: str) -> list[str]:
        """The folders of the table's complete versions, oldest first."""
        base, fs = hadoop_path(self.spark, self.path(layer, table))
        if not fs.exists(base):
            return []
        names = sorted(s.getPath().getName() for s in fs.listStatus(base) if s.isDirectory() and s.getPath().getName().startswith("v"))
        folders = [os.path.join(self.path(layer, table), n) for n in names]
        return [f for f in folders if self._complete(f)]

    def _complete(self, folder: str) -> bool:
        jpath, fs = hadoop_path(self.spark, os.path.join(folder, "_SUCCESS"))
        return fs.exists(jpath)

    def _create_database(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{os.path.join(self.root, '_catalog')}'")

    def _clustered_name(self, location: str) -> str:
        """The catalog table that tells how a clustered version's files are dealt out."""
        return f"{self.database}.{os.path.basename(location)}"

    def _rows(self, location: str) -> DataFrame:
        name = self._clustered_name(location)
        return self.spark.table(name) if self.spark.catalog.tableExists(name) else self.spark.read.parquet(location)

    def define_view(self, name: str, query: str) -> str:
        """Give a query over the stored tables a name that every session can read; returns the full name."""
        self._create_database()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS {query}")
        return f"{self.database}.{name}"

    def replace(self, layer: str, table: str, df: DataFrame, cluster_by: str | None = None) -> DataFrame:
        """Write ``df`` as the table's new version and return the stored rows.

        With ``cluster_by``, ``df`` should come from a join or window on that column, or every
        task writes a file for each of the clusters.
        """
        stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        location = os.path.join(self.path(layer, table), f"v{stamp}_{uuid.uuid4().hex[:8]}")
        writer = df.write.mode("errorifexists").options(**PARQUET_OPTIONS)
        if cluster_by is None:
            writer.parquet(location)
        else:
            self._create_database()
            clusters = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            writer.format("parquet").bucketBy(clusters, cluster_by).option("path", location).saveAsTable(self._clustered_name(location))
        self._written.setdefault(self.path(layer, table), []).append(location)
        self.define_view(f"{layer}_{table}", f"SELECT * FROM parquet.`{location}`")
        return self._rows(location)

    def append(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Add ``df``'s rows to the table's current version, which isn't clustered, creating the table if needed."""
        versions = self.versions(layer, table)
        if not versions:
            return self.replace(layer, table, df)
        df.write.mode("append").options(**PARQUET_OPTIONS).parquet(versions[-1])
        return self.spark.read.parquet(versions[-1])

    def read(self, layer: str, table: str) -> DataFrame:
        """The table as it is now."""
        versions = self.versions(layer, table)
        if not versions:
            raise FileNotFoundError(f"no stored table {layer}/{table} under {self.root}")
        if not self.spark.catalog.tableExists(self.table_name(layer, table)):
            self.define_view(f"{layer}_{table}", f"SELECT * FROM parquet.`{versions[-1]}`")
        return self._rows(versions[-1])

    def exists(self, layer: str, table: str) -> bool:
        """True when the table has been written completely at least once."""
        return bool(self.versions(layer, table))

    def folder_exists(self, layer: str, table: str) -> bool:
        """True when the table's folder exists (it may have been written in parts)."""
        jpath, fs = hadoop_path(self.spark, self.path(layer, table))
        return fs.exists(jpath)

    def drop_old_versions(self, layer: str, table: str) -> list[str]:
        """Delete the table's superseded versions that this object wrote itself; returns the folders of all others."""
        mine = self._written.get(self.path(layer, table), [])
        left = []
        for folder in self.versions(layer, table)[:-1]:
            if folder in mine:
                jpath, fs = hadoop_path(self.spark, folder)
                fs.delete(jpath, True)
                self.spark.sql(f"DROP TABLE IF EXISTS {self._clustered_name(folder)}")
            else:
                left.append(folder)
        return left

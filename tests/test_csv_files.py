"""CSV exports are read in parts where they can be, and streamed without being held in memory; all rows are made up."""

import pytest

from tidemart.sources.csv_ingest import bronze_load, has_line_breaks, ingest_csv
from tidemart.sources.schemas import FEEDS
from tidemart.sources.store import TableStore
from tidemart.streaming.jobs import stream_csv_to_bronze

ITEMS = FEEDS["order_items"]


def export(path, rows):
    path.write_text("\n".join([",".join(ITEMS.columns), *rows]) + "\n")
    return [str(path)]


def test_a_large_file_of_whole_lines_is_read_in_parts(spark, tmp_path):
    paths = export(tmp_path / "order_items.csv", [f'OI{n},OR{n},,"",{n}' for n in range(2000)])
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, 8192)
    try:
        assert not has_line_breaks(spark, paths)
        parts, whole = ingest_csv(spark, paths, ITEMS, False), ingest_csv(spark, paths, ITEMS)
        assert parts.rdd.getNumPartitions() > 1 == whole.rdd.getNumPartitions()
        assert sorted(parts.collect()) == sorted(whole.collect())
        loaded = TableStore(spark, str(tmp_path / "store"), "csv_parts")
        assert {r.feed: r.rows_loaded for r in bronze_load(spark, str(tmp_path), loaded, ["order_items"]).collect()} == {"order_items": 2000}
        assert len(loaded.read("bronze", ITEMS.table).inputFiles()) > 1
    finally:
        spark.conf.set(size, before)


@pytest.mark.parametrize("row", ['OI1,"OR\n1",PR1,1,2', 'OI1,OR"1,"PR\n"",1",1,2', "OI1,OR\r1,PR1,1,2"])
def test_rows_that_may_span_lines_are_noticed(spark, tmp_path, row):
    assert has_line_breaks(spark, export(tmp_path / "order_items.csv", [row]))


def test_streamed_files_are_not_held_in_memory(spark, tmp_path, monkeypatch):
    (tmp_path / "in").mkdir()
    export(tmp_path / "in" / "order_items.csv", ["OI1,OR1,PR1,1,2", "OI2,OR1,PR1,1,2"])

    def refuse(df):
        raise AssertionError("rows of a file were cached")

    monkeypatch.setattr(type(spark.range(1)), "cache", refuse)
    store = TableStore(spark, str(tmp_path / "store"), "csv_stream")
    found = stream_csv_to_bronze(spark, str(tmp_path / "in"), store, str(tmp_path / "ck")).collect()
    assert {r.feed: (r.files_ingested, r.rows_appended) for r in found}["order_items"] == (1, 2)

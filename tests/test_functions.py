"""Column rules on small hand-made rows, including malformed values."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tidemart.functions.dates import elapsed_days, utc_date, week_start
from tidemart.functions.parsing import parse_flag, parse_money, parse_quantity, parse_timestamp
from tidemart.functions.text import code, default_if_blank, full_name, is_missing


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_money_accepts_only_plain_decimals(spark):
    cases = {"12.50": Decimal("12.50"), "-5.00": Decimal("-5.00"), "7": Decimal("7.00"), "3.5": Decimal("3.50"),
             "N/A": None, "12,99": None, "$19.99": None, "1.234,50": None, " 4.00": None, "1.234": None, None: None}
    for raw, want in cases.items():
        assert _one(spark, raw, parse_money("v")) == want, raw


def test_quantity_accepts_zero_fractions(spark):
    cases = {"3": 3, "2.0": 2, "-1": -1, "0": 0, "2.5": None, "abc": None, None: None, "99999999999": None}
    for raw, want in cases.items():
        assert _one(spark, raw, parse_quantity("v")) == want, raw


def test_timestamp_is_strict(spark):
    assert _one(spark, "2024-01-31 23:00:00", parse_timestamp("v")) == datetime.datetime(2024, 1, 31, 23, 0)
    for bad in ("03/15/2023 10:00:00", " 2024-01-01 00:00:00", "2024-02-30 00:00:00", "2024-01-01", None):
        assert _one(spark, bad, parse_timestamp("v")) is None, bad


def test_flags_and_text(spark):
    assert _one(spark, "True", parse_flag("v", None)) is True
    assert _one(spark, " true", parse_flag("v", None)) is None
    assert _one(spark, "maybe", parse_flag("v", True)) is True
    assert _one(spark, "FALSE", parse_flag("v", True)) is False
    assert _one(spark, " eur", code("v")) == "EUR"
    assert _one(spark, "  ", default_if_blank("v", "UNCATEGORIZED")) == "UNCATEGORIZED"
    assert _one(spark, "   ", is_missing("v")) is True
    assert _one(spark, None, is_missing("v")) is True
    row = spark.createDataFrame([("Ann", None), ("Ann", "Lee")], "a string, b string").select(full_name("a", "b").alias("n")).collect()
    assert [r.n for r in row] == [None, "Ann Lee"]


def test_dates(spark):
    df = spark.createDataFrame(
        [(datetime.datetime(2024, 2, 1, 23, 0), datetime.datetime(2024, 2, 2, 1, 0))], "a timestamp_ntz, b timestamp_ntz"
    )
    assert df.select(elapsed_days("a", "b")).first()[0] == 1
    d = spark.createDataFrame([(datetime.date(2025, 1, 1),)], "d date")
    assert d.select(week_start("d")).first()[0] == datetime.date(2024, 12, 30)


def test_utc_date_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(1704151800,)], "s long").select(F.timestamp_seconds("s").alias("t"))
        # 2024-01-01 23:30 UTC is still 2024-01-01 in UTC, 18:30 in New York.
        assert df.select(utc_date("t")).first()[0] == datetime.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)

"""Queries without a SQL restatement, checked against brute force or their stated bounds."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemart import jobs
from tidemart.plans import customers, estimates, models


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def gold(spark, sf):
    g = jobs.gold_frames(spark, sf)
    return {k: g[k].cache() for k in ("fact_orders", "fact_order_items", "fact_payments", "fact_shipments")}


def _find(parent, x):
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def test_identity_clusters_match_union_find(spark, data_root):
    clean = jobs.silver_frames(spark, os.path.join(data_root, "odd"))["customers"].cache()
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in customers.customer_identity_clusters(clean).collect()}
    rows = clean.select("customer_id", "email", "phone", "is_email_missing", "is_phone_missing").collect()
    parent = {r.customer_id: r.customer_id for r in rows}
    owner = {}
    for r in rows:
        for token, missing in (("e:" + str(r.email), r.is_email_missing), ("p:" + str(r.phone), r.is_phone_missing)):
            if missing:
                continue
            if token in owner:
                a, b = _find(parent, owner[token]), _find(parent, r.customer_id)
                parent[max(a, b)] = min(a, b)
            else:
                owner[token] = r.customer_id
    groups = {}
    for cid in parent:
        groups.setdefault(_find(parent, cid), []).append(cid)
    want = {cid: (min(members), len(members)) for members in groups.values() for cid in members}
    assert got == want


def test_identity_clusters_on_made_up_chain(spark):
    # Made-up customers: C3 shares an email with C1 and a phone with C2, C4 stands alone.
    rows = [
        ("C1", "a@x.example", "555-1", False, False),
        ("C2", "b@x.example", "555-2", False, False),
        ("C3", "a@x.example", "555-2", False, False),
        ("C4", "", None, True, True),
        ("C5", "   ", "555-9", True, False),
    ]
    df = spark.createDataFrame(rows, "customer_id string, email string, phone string, is_email_missing boolean, is_phone_missing boolean")
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in customers.customer_identity_clusters(df).collect()}
    assert got == {"C1": ("C1", 3), "C2": ("C1", 3), "C3": ("C1", 3), "C4": ("C4", 1), "C5": ("C5", 1)}


def test_distinct_customer_estimates_within_five_percent(gold):
    fo = gold["fact_orders"]
    est = estimates.approx_daily_unique_customers(fo)
    exact = fo.where(F.col("order_date_key").isNotNull()).groupBy("order_date_key").agg(
        F.count_distinct("customer_id").alias("ex"), F.count(F.lit(1)).alias("n")
    )
    j = est.join(exact, "order_date_key")
    assert j.count() == exact.count()
    assert j.where((F.abs(F.col("approx_customers") - F.col("ex")) > 0.05 * F.col("ex")) | (F.col("orders") != F.col("n"))).count() == 0


def test_percentiles_within_rank_error(gold):
    fs = gold["fact_shipments"]
    for r in estimates.approx_delivery_percentiles(fs).collect():
        vals = sorted(x[0] for x in fs.where(F.col("delivery_days").isNotNull() & F.col("carrier").eqNullSafe(r.carrier)).select("delivery_days").collect())
        n = len(vals)
        assert r.deliveries == n
        tol = math.ceil(0.01 * n)
        for q, got in ((0.5, r.p50_delivery_days), (0.9, r.p90_delivery_days)):
            pos = math.ceil(q * n)
            assert got in vals[max(0, pos - 1 - tol): pos + tol]


def test_heavy_products_bounds(gold):
    fi = gold["fact_order_items"]
    got = {r.product_id: r.est_lines for r in estimates.approx_heavy_products(fi).collect()}
    exact = {r.product_id: r.c for r in fi.groupBy("product_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    n = sum(exact.values())
    assert all(p in got for p, c in exact.items() if c >= 0.01 * n)
    assert all(exact[p] >= 0.005 * n for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.005 * n for p in got)


def test_heavy_products_with_a_dominant_value(spark):
    # Made-up lines: one product on a third of them, the rest spread thin.
    rows = [("HOT",)] * 3000 + [(f"P{i}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "product_id string").repartition(7)
    got = {r.product_id: r.est_lines for r in estimates.approx_heavy_products(df).collect()}
    assert set(got) == {"HOT"} and abs(got["HOT"] - 3000) <= 45


def test_sample_is_a_fraction_of_lines(gold):
    fi = gold["fact_order_items"]
    s = estimates.sampled_revenue_estimate(fi, 0.5, seed=3)
    total = s.agg(F.sum("sampled_lines")).first()[0]
    n = fi.count()
    assert abs(total - n / 2) < 5 * math.sqrt(n / 4)


def test_rfm_scores_match_brute_force(spark, sf):
    clv = jobs.mart_frames(spark, sf)["customer_lifetime_value"]
    base = customers.rfm_table(clv).collect()
    got = {r.customer_id: (r.r_score, r.f_score, r.m_score, r.rfm) for r in customers.rfm_scores(clv).collect()}
    n = len(base)
    for b in base:
        wr = sum(1 for y in base if y.recency_days > b.recency_days)
        wf = sum(1 for y in base if y.frequency < b.frequency)
        wm = sum(1 for y in base if y.monetary < b.monetary)
        want = (1 + 5 * wr // n, 1 + 5 * wf // n, 1 + 5 * wm // n)
        assert got[b.customer_id] == want + ("".join(map(str, want)),)


def test_payment_failure_model_minimises_the_stated_loss(gold):
    fp = gold["fact_payments"]
    coef = {r.feature: r.coefficient for r in models.payment_failure_model(fp).collect()}
    rows = fp.where(F.col("payment_status").isin("SUCCESS", "FAILED")).select(
        "payment_method", "original_currency", "payment_amount_usd", "payment_status").collect()
    names = [f for f in coef if f != "intercept"]
    X = np.zeros((len(rows), len(names) + 1))
    X[:, 0] = 1.0
    y = np.array([1.0 if r.payment_status == "FAILED" else 0.0 for r in rows])
    for i, r in enumerate(rows):
        for j, name in enumerate(names, start=1):
            if name == "log_amount":
                X[i, j] = math.log1p(float(r.payment_amount_usd)) if r.payment_amount_usd is not None else 0.0
            else:
                kind, level = name.split("=", 1)
                value = r.payment_method if kind == "method" else r.original_currency
                X[i, j] = 1.0 if (value is None and level == "NULL") or value == level else 0.0
    b = np.zeros(X.shape[1])
    pen = np.full(X.shape[1], 2 * 0.0005)
    pen[0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ b))
        grad = X.T @ (p - y) / len(y) + pen * b
        hess = (X * (p * (1 - p))[:, None]).T @ X / len(y) + np.diag(pen)
        b -= np.linalg.solve(hess, grad)
    for j, name in enumerate(["intercept"] + names):
        assert abs(coef[name] - b[j]) <= max(1e-4, 1e-3 * abs(b[j])), name


def test_delivery_model_is_least_squares(gold):
    fs = gold["fact_shipments"]
    out = models.delivery_days_model(fs).collect()
    coef = {r.feature: r.coefficient for r in out}
    rows = fs.where(F.col("delivery_days").isNotNull() & F.col("shipment_date").isNotNull()).select(
        "carrier", F.date_format("shipment_date", "EEE").alias("wd"), "delivery_days").collect()
    names = [f for f in coef if f != "intercept"]
    X = np.ones((len(rows), len(names) + 1))
    for i, r in enumerate(rows):
        for j, name in enumerate(names, start=1):
            kind, level = name.split("=", 1)
            value = r.carrier if kind == "carrier" else r.wd
            X[i, j] = 1.0 if (value is None and level == "NULL") or value == level else 0.0
    b, *_ = np.linalg.lstsq(X, np.array([float(r.delivery_days) for r in rows]), rcond=None)
    for j, name in enumerate(["intercept"] + names):
        assert abs(coef[name] - b[j]) <= max(1e-4, 1e-3 * abs(b[j])), name
    assert {r.feature: r.rows for r in out}["intercept"] == len(rows)


def test_forecast_covers_every_category(gold):
    fi = gold["fact_order_items"]
    f = models.category_demand_forecast(fi, horizon=3)
    cats = {r[0] for r in fi.select("product_category").distinct().collect()}
    rows = f.collect()
    assert {r.product_category for r in rows} == cats and len(rows) == 3 * len(cats)
    assert all(r.forecast_units >= 0 for r in rows)

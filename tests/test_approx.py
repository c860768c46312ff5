"""Approximate aggregates within their stated error, against exact brute force."""

from __future__ import annotations

import math

from decimal import Decimal

import pytest

from salesframe.plans import approx as AP
from salesframe.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def fact_pdf(spark, request):
    import os
    from tests.conftest import data_root
    d = os.path.join(data_root(), request.param)
    return read_table(spark, d, "order_fact"), read_table(spark, d, "order_fact").toPandas()


def _rank_ok(values_sorted, value, q):
    n = len(values_sorted)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values_sorted) if v == value]
    return any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def test_distinct_orders_within_error(fact_pdf):
    fact, pdf = fact_pdf
    exact = pdf.groupby("state", dropna=False)["order_id"].nunique(dropna=True)
    exact.index = [None if (isinstance(i, float) and math.isnan(i)) else i for i in exact.index]
    got = {r.state: r.approx_orders for r in AP.approx_distinct_orders_by_state(fact).collect()}
    assert set(got) == set(exact.index)
    for state, n in exact.items():
        assert abs(got[state] - n) <= max(0.05 * n, 2 if n < 40 else 0)


def test_profit_quantiles_within_rank_error(fact_pdf):
    fact, pdf = fact_pdf
    got = {r.category: r for r in AP.approx_profit_quantiles(fact).collect()}
    used = pdf[pdf["profit"].notna()]
    for cat, grp in used.groupby("category", dropna=False):
        key = None if (isinstance(cat, float) and math.isnan(cat)) else cat
        vals = sorted(grp["profit"])
        r = got[key]
        assert r.n == len(vals)
        assert r.p25 <= r.p50 <= r.p75 <= r.p95
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)]:
            assert _rank_ok(vals, v, q)


def test_median_order_value_within_rank_error(fact_pdf):
    fact, pdf = fact_pdf
    orders = pdf[pdf["order_id"].notna()].groupby("order_id")["sale_price"].apply(
        lambda s: s.dropna().sum() if s.notna().any() else None).dropna()
    vals = sorted(orders)
    r = AP.approx_median_order_value(fact).collect()[0]
    assert r.n == len(vals)
    assert _rank_ok(vals, r.median_value, 0.5) and _rank_ok(vals, r.p90_value, 0.9)


def test_heavy_hitters(fact_pdf):
    fact, pdf = fact_pdf
    t = pdf["sale_price"].dropna().sum()
    sales = pdf[pdf["product_id"].notna()].groupby("product_id")["sale_price"].apply(lambda s: s.dropna().sum())
    got = {r.product_id: r.approx_sales for r in AP.approx_top_products(fact).collect()}
    must = {p for p, v in sales.items() if v >= t * Decimal("0.02")}
    assert must <= set(got)
    assert all(float(sales[p]) >= float(t) * 0.01 for p in got)
    assert all(abs(got[p] - float(sales[p])) <= 0.005 * float(t) for p in got)

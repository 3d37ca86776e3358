"""Analyses against plain Python over the star schema of the smallest feed, and on small invented feeds."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeward import jobs
from lakeward.plans import analyses
from lakeward.plans.gold import Gold
from lakeward.plans.history import silver_as_of
from lakeward.plans.staging import type_records
from lakeward.plans.warehouse import warehouse_for
from tests.conftest import data_dir, record, staged

FOLDER = f"{data_dir()}/sf0.001"


@pytest.fixture(scope="module")
def lines(spark):
    """The fact with the attributes of its dimensions, as plain dictionaries."""
    g = warehouse_for(spark, FOLDER).gold
    joined = g.fact.join(g.customer, "customer_key").join(g.product, "product_key").join(g.location, "location_key")
    rows = [r.asDict() for r in joined.collect()]
    for r in rows:
        r["year"], r["month"] = r["order_date_key"] // 10_000, r["order_date_key"] // 10_000 * 12 + r["order_date_key"] // 100 % 100 - 1
    return rows


def money(value):
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.mark.parametrize("basket", [1_000, 2])
def test_pairs_equal_those_of_every_order(spark, lines, monkeypatch, basket):
    """Also when orders of more than two products are shared among tasks."""
    monkeypatch.setattr(analyses, "BASKET", basket)
    orders = defaultdict(set)
    for r in lines:
        orders[r["order_number"]].add(r["product_id"])
    single, pairs = defaultdict(int), defaultdict(int)
    for held in orders.values():
        for p in held:
            single[p] += 1
        for pair in combinations(sorted(held), 2):
            pairs[pair] += 1
    found = jobs.products_bought_together(spark, FOLDER).collect()
    expected = {(a, b, n, single[a], single[b], n * len(orders) / (single[a] * single[b])) for (a, b), n in pairs.items()}
    assert {(*r[:5], round(r.lift, 9)) for r in found} == {(*e[:5], round(e[5], 9)) for e in expected}
    assert len(found) == len(pairs) > 100


def test_every_level_of_the_cube_is_a_plain_aggregation(spark, lines):
    sides = ["year", "region", "category", "segment"]
    expected = {}
    for kept in product([True, False], repeat=4):
        groups = defaultdict(list)
        for r in lines:
            groups[tuple(r[s] if k else None for s, k in zip(sides, kept, strict=True))].append(r)
        for key, rows in groups.items():
            expected[key] = (len(rows), len({r["order_number"] for r in rows}), len({r["customer_id"] for r in rows}),
                             sum(r["sales"] for r in rows), sum(r["profit"] for r in rows))
    found = jobs.sales_cube(spark, FOLDER).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == expected and len(found) == len(expected)


def test_cohorts_cover_every_month_and_add_up(spark, lines):
    months, sales = defaultdict(set), defaultdict(Decimal)
    for r in lines:
        months[r["customer_id"]].add(r["month"])
        sales[r["customer_id"], r["month"]] += r["sales"]
    last = max(r["month"] for r in lines)
    cohorts = defaultdict(list)
    for customer, held in months.items():
        cohorts[min(held)].append(customer)
    expected = set()
    for cohort, members in cohorts.items():
        for month in range(cohort, last + 1):
            active = sum(month in months[c] for c in members)
            expected.add((dt.date(cohort // 12, cohort % 12 + 1, 1), month - cohort, len(members), active,
                          money(Decimal(100 * active) / len(members)), sum((sales[c, month] for c in members), Decimal(0))))
    found = jobs.customer_cohort_retention(spark, FOLDER).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)
    assert sum(r.sales for r in found) == sum(r["sales"] for r in lines)


def months_of(gold, spark, keep):
    """The star schema with only the fact lines that ``keep`` selects."""
    return Gold(gold.fact.where(keep), gold.customer, gold.product, gold.location, gold.date)


def test_forecasts_use_no_later_month_and_beat_last_year(spark, lines):
    gold = warehouse_for(spark, FOLDER).gold
    last = max(r["month"] for r in lines)
    held_back = F.col("order_date_key") < (last - 11) // 12 * 10_000 + ((last - 11) % 12 + 1) * 100
    full = {tuple(r)[:3]: r for r in analyses.monthly_sales_forecast(gold).collect()}
    early = {tuple(r)[:3]: r for r in analyses.monthly_sales_forecast(months_of(gold, spark, held_back)).collect()}
    past = {k: r for k, r in full.items() if r.actual_sales is not None}
    assert len(full) == 2 * len(past) and all(r.forecast_sales >= 0 for r in full.values())
    for key, row in past.items():
        assert row.forecast_sales == pytest.approx(early[key].forecast_sales if key in early else 0.0)
    actual = defaultdict(float)
    for r in lines:
        actual[r["category"], r["sub_category"], r["month"]] += float(r["sales"])
    error = naive = 0.0
    for (category, sub, first), row in past.items():
        now = actual[category, sub, first.year * 12 + first.month - 1]
        assert float(row.actual_sales) == pytest.approx(now)
        error += abs(row.forecast_sales - now)
        naive += abs(actual[category, sub, first.year * 12 + first.month - 13] - now)
    assert error <= 0.95 * naive
    customers = {r.customer_id: r for r in analyses.customer_value_forecast(gold).collect()}
    before = {r.customer_id: r for r in analyses.customer_value_forecast(months_of(gold, spark, held_back)).collect()}
    assert {c for c, r in customers.items() if r.backtest_sales is not None} == set(before)
    assert all(customers[c].backtest_sales == pytest.approx(r.forecast_sales) for c, r in before.items())
    year = sum(r["sales"] for r in lines if r["month"] > last - 12)
    assert sum(r.last_year_sales for r in customers.values()) == year


def test_discount_slope_is_that_of_least_squares(spark, lines):
    groups = defaultdict(list)
    for r in lines:
        groups[r["category"], r["sub_category"]].append(r)
    found = jobs.discount_breakeven(spark, FOLDER).collect()
    assert len(found) == len(groups)
    for row in found:
        held = groups[row.category, row.sub_category]
        sales, profit, discount = (np.array([float(r[c]) for r in held]) for c in ("sales", "profit", "discount"))
        names = sorted({r["product_id"] for r in held})
        design = np.array([[float(r["product_id"] == n) for n in names] + [float(r["discount"])] for r in held])
        root = np.sqrt(sales)
        slope = np.linalg.lstsq(design * root[:, None], profit / sales * root, rcond=None)[0][-1]
        assert row.lines == len(held) and row.avg_discount == pytest.approx((sales * discount).sum() / sales.sum())
        assert row.margin_slope == pytest.approx(slope, rel=1e-6)
        assert row.breakeven_discount == pytest.approx(row.avg_discount - row.margin / slope, rel=1e-6)


def test_restatements_equal_silver_at_the_end_of_each_month(spark):
    w = warehouse_for(spark, FOLDER)
    found = jobs.monthly_sales_restatements(spark, FOLDER).collect()
    months = sorted({r.report_month for r in found})
    final = {r.order_month: r.total_sales for r in found if r.report_month == months[-1]}
    for month in (months[3], months[len(months) // 2], months[-1]):
        end = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1) - dt.timedelta(microseconds=1)
        stood = silver_as_of(w.bronze, end).groupBy(F.trunc("order_date", "month").alias("m")).agg(
            F.count("*"), F.sum("sales"), F.sum("profit")).collect()
        expected = {(*r, money(100 * r[2] / final[r.m]) if r.m in final else None) for r in stood}
        assert {tuple(r)[1:] for r in found if r.report_month == month} == expected


def test_quarantine_names_every_failed_column_once(spark):
    """Invented records with deliberately broken fields."""
    records = staged(spark, [("a.csv", "2024-01-01T05:00:00", [
        record(row_id="x", sales="1,2"), record(row_id="3", quantity="two", sales="N/A"), record(row_id="4")])])
    ragged = spark.createDataFrame([("b.csv", 2, 20), ("b.csv", 3, 22)], "file_name string, record_no int, field_count int")
    files = spark.createDataFrame([("a.csv",), ("b.csv",), ("b.csv",), ("c.csv",)], "file_name string")
    found = analyses.quarantine_by_file(files, type_records(records), ragged).orderBy("file_name").collect()
    assert [tuple(r) for r in found] == [
        ("a.csv", 3, 0, 2, ["row_id", "sales", "quantity"]), ("b.csv", 2, 2, 0, []), ("c.csv", 0, 0, 0, [])]


def test_analyses_take_an_empty_warehouse(spark):
    gold = warehouse_for(spark, FOLDER).gold
    nothing = months_of(gold, spark, F.lit(False))
    for analysis in (analyses.products_bought_together, analyses.customer_cohort_retention, analyses.monthly_sales_forecast,
                     analyses.customer_value_forecast, analyses.discount_breakeven):
        assert analysis(nothing).count() == 0

"""Silver rules, star schema and report edge cases on small invented feeds."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeward.plans import bronze as bronze_plan
from lakeward.plans import gold as gold_plan
from lakeward.plans import reports
from lakeward.plans import silver as silver_plan
from lakeward.plans.gold import build_gold
from lakeward.plans.pipeline import LoadError, WarehouseLoader, WarehouseStore
from lakeward.plans.staging import typed_rows
from tests.conftest import record, staged

T1, T2 = "2023-01-09T03:00:00", "2023-01-16T03:00:00"


def latest_of(spark, recs, files=None):
    files = files or [("f1", T1, recs)]
    b = bronze_plan.build_bronze(typed_rows(staged(spark, files)), dt.datetime(2024, 1, 1))
    return silver_plan.latest_versions(b)


def silver_of(spark, recs, **kw):
    return silver_plan.refine(latest_of(spark, recs), dt.datetime(2024, 1, 1), **kw)


def test_base_enrichment(spark):
    s = silver_of(spark, [record()]).first()
    assert (s["profit_margin"], s["shipping_delay_days"], s["is_loss_making"], s["order_year"], s["order_month"]) == (
        Decimal("0.2500"), 3, False, 2023, 1)


@pytest.mark.parametrize("changes,rule", [
    ({"sales": "-1"}, "sales_positive"), ({"quantity": "0"}, "quantity_positive"),
    ({"discount": "1.01"}, "discount_range"), ({"ship_date": "2022-12-31"}, "ship_after_order"),
    ({"ship_mode": "Drone"}, "ship_mode_domain"), ({"city": None}, "not_null_city"),
    ({"profit": None}, "not_null_profit"), ({"sub_category": None}, "not_null_sub_category"),
    ({"sales": "0.0001", "profit": "10"}, "margin_fits"), ({"segment": " Consumer"}, "segment_domain"),
    ({"segment": "consumer"}, "segment_domain"), ({"ship_mode": None}, "ship_mode_domain"),
])
def test_rule_failures_are_rejected_and_named(spark, changes, rule):
    latest = latest_of(spark, [record(**changes)])
    assert silver_plan.refine(latest).count() == 0
    assert silver_plan.rejects(latest).first()["failed_rules"] == [rule]


def test_zero_sales_leaves_the_margin_undefined(spark):
    latest = latest_of(spark, [record(sales="0")])
    assert silver_plan.rejects(latest).first()["failed_rules"] == ["sales_positive", "margin_fits"]


def test_null_dates_fail_only_their_not_null_rules(spark):
    latest = latest_of(spark, [record(ship_date=None, sales=None)])
    assert silver_plan.rejects(latest).first()["failed_rules"] == ["not_null_ship_date", "sales_positive", "margin_fits"]


@pytest.mark.parametrize("changes", [{"discount": "0"}, {"discount": "1"}, {"ship_date": "2023-01-01"},
                                     {"profit": "0"}, {"segment": "Consumer "}])
def test_rule_boundaries_are_kept(spark, changes):
    s = silver_of(spark, [record(**changes)]).collect()
    assert len(s) == 1 and s[0]["is_loss_making"] is False and s[0]["segment"] == "Consumer"


def test_ignore_case_keeps_value_as_delivered_after_trimming(spark):
    assert silver_of(spark, [record(segment="consumer  ")], ignore_case=True).first()["segment"] == "consumer"
    assert silver_of(spark, [record(segment=" consumer")], ignore_case=True).count() == 0


def test_invalid_latest_removes_the_line(spark):
    files = [("f1", T1, [record()]), ("f2", T2, [record(quantity="0")])]
    assert silver_plan.refine(latest_of(spark, None, files)).count() == 0


def test_constraint_check_counts_violations(spark):
    good = silver_of(spark, [record()])
    assert {r["constraint_name"]: r["violations"] for r in silver_plan.check_constraints(good).collect()} == {
        n: 0 for n in [r["constraint_name"] for r in silver_plan.check_constraints(good).collect()]}
    bad = good.unionByName(good.withColumn("segment", F.lit("consumer")))
    counts = {r["constraint_name"]: r["violations"] for r in silver_plan.check_constraints(bad).collect()}
    assert len(counts) == 28 and counts["unique_row_id"] == 2 and counts["check_segment"] == 1


def test_failed_refresh_keeps_previous_silver(spark, scratch):
    store = WarehouseStore(spark, scratch + "/wh")
    loader = WarehouseLoader(store)
    loader.load_bronze(staged(spark, [("f1", T1, [record()])]))
    loader.refresh_silver()
    loader.ignore_case = True  # accepts 'consumer', which the checks of the default loader then refuse
    loader.load_bronze(staged(spark, [("f2", T2, [record(row_id="2", segment="consumer")])]))
    loader.ignore_case, checks = False, loader._check
    loader._check = lambda df: (_ for _ in ()).throw(LoadError("refused"))
    with pytest.raises(LoadError):
        loader.refresh_silver()
    loader._check = checks
    assert [r["row_id"] for r in store.read("silver").collect()] == [1]


def test_fan_out_and_attribute_join(spark):
    s = silver_of(spark, [record(), record(row_id="2", product_name="Chair, other name")])
    g = build_gold(s)
    assert g.product.count() == 2 and g.fact.count() == 2
    natural = gold_plan.fact_sales_natural(s, g.customer, g.product, g.location)
    assert natural.count() == 4


def test_null_postal_code_finds_its_location(spark):
    g = build_gold(silver_of(spark, [record(postal_code=None)]))
    assert g.fact.first()["location_key"] == 1


def test_ship_date_key_is_not_an_order_date(spark):
    g = build_gold(silver_of(spark, [record()]))
    orphans = gold_plan.ship_date_key_orphans(g.fact, g.date).collect()
    assert [(r["sales_key"], r["ship_date_key"]) for r in orphans] == [(1, 20230104)]
    assert g.date.first()["day_name"] == "Sunday"


def test_bands(spark):
    recs = [record(row_id=str(i), discount=d) for i, d in enumerate(["0", "0.20", "0.21", "0.40", "0.60", "0.61"], 1)]
    g = build_gold(silver_of(spark, recs))
    got = {r["discount_band"]: r["line_items"] for r in reports.margin_by_discount_band(g).collect()}
    assert got == {"0% (No Discount)": 1, "1-20%": 1, "21-40%": 2, "41-60%": 1, "61%+": 1}


def test_integer_and_exact_mean_delay(spark):
    recs = [record(row_id=str(i), ship_date=d) for i, d in enumerate(["2023-01-04", "2023-01-05", "2023-01-05"], 1)]
    g = build_gold(silver_of(spark, recs))
    assert reports.profit_by_ship_mode(g).first()["avg_shipping_delay_days"] == Decimal("3.00")
    assert reports.profit_by_ship_mode_exact_mean(g).first()["avg_shipping_delay_days"] == Decimal("3.67")


def test_single_rounding_of_margin(spark):
    g = build_gold(silver_of(spark, [record(profit="123449.9960", sales="1000000")]))
    assert reports.margin_by_subcategory(g).first()["profit_margin_pct"] == Decimal("12.34")


def test_one_order_two_lines_is_one_time(spark):
    g = build_gold(silver_of(spark, [record(), record(row_id="2")]))
    r = reports.repeat_vs_one_time(g).first()
    assert (r["customer_type"], r["customer_count"]) == ("One-Time Customer", 1)
    assert reports.top_customers_by_sales(g).first()["total_orders"] == 1


def test_year_gap_growth_and_seasonality(spark):
    recs = [record(row_id="1", order_date="2021-01-05", ship_date="2021-01-06", sales="100"),
            record(row_id="2", order_date="2023-01-05", ship_date="2023-01-06", sales="150")]
    g = build_gold(silver_of(spark, recs))
    growth = [(r["year"], r["yoy_growth_pct"]) for r in reports.yoy_growth(g).collect()]
    assert growth == [(2021, None), (2023, Decimal("50.00"))]
    assert reports.seasonality(g).first()["avg_monthly_sales_across_years"] == Decimal("125.000000")


def test_empty_input_loss_share_is_one_row_of_nulls(spark):
    g = build_gold(silver_of(spark, [record(quantity="0")]))
    assert [tuple(r) for r in reports.loss_share(g).collect()] == [(None, None)]


def test_reports_are_sorted(spark):
    recs = [record(row_id=str(i), product_id=f"P-{i % 13}", customer_id=f"C-{i % 7}", sales=str(10 + i),
                   profit=str((i * 7) % 23 - 11)) for i in range(1, 60)]
    g = build_gold(silver_of(spark, recs))
    top = [r["total_profit"] for r in reports.top_profit_products(g).collect()]
    assert top == sorted(top, reverse=True) and len(top) == 10
    loss = [r["total_profit"] for r in reports.top_loss_products(g).collect()]
    assert loss == sorted(loss) and all(v < 0 for v in loss)
    quart = [r["lifetime_sales"] for r in reports.customer_value_quartiles(g).collect()]
    assert quart == sorted(quart, reverse=True)


def test_values_that_silver_cannot_store_reject_only_their_own_line(spark):
    from lakeward.plans import bronze as bronze_plan
    from lakeward.plans import silver as silver_plan
    from lakeward.plans.staging import typed_rows
    from tests.conftest import record, staged
    import datetime as dt
    rows = [record(), record(row_id="2", ship_date="1/4/2123"),
            record(row_id="3", sales="100", profit="9999999.9970"), record(row_id="4", sales="100", profit="9999999.9940")]
    bronze = bronze_plan.build_bronze(typed_rows(staged(spark, [("f1", "2023-01-09T03:00:00", rows)])), dt.datetime(2024, 1, 1))
    latest = silver_plan.latest_versions(bronze)
    assert sorted(r["row_id"] for r in silver_plan.refine(latest).collect()) == [1, 4]
    failed = {r["row_id"]: r["failed_rules"] for r in silver_plan.rejects(latest).collect()}
    assert {k: (v if isinstance(v, list) else v.split(",")) for k, v in failed.items()} == {
        2: ["ship_after_order"], 3: ["margin_fits"]}

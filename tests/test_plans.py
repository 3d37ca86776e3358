"""Plan shape: work stays in the JVM, global orders avoid one task, scans are pruned."""

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from lakeward import jobs
from lakeward.operators import versions
from lakeward.operators.ordinal import with_ordinal
from lakeward.operators.versions import latest_per_key, new_versions
from lakeward.plans import analyses, bronze, gold
from lakeward.plans.bronze import ARRIVAL, build_bronze, build_marked_bronze, compare_latest_versions, stored_versions
from lakeward.plans.silver import latest_versions, refine
from lakeward.plans.staging import typed_rows
from lakeward.plans.warehouse import warehouse_for
from lakeward.schemas import BUSINESS_COLUMNS, TEXT_COLUMNS
from lakeward.sources.feed import read_extract_records
from tests.conftest import data_dir, record, staged

SMALLEST = os.path.join(data_dir(), "sf0.001")


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_any_job(spark):
    names = ["type_staging_rows", "silver_rejects", "margin_by_subcategory", "customer_value_quartiles",
             "batch_load_summary", "silver_growth_by_file", "land_staging_files", "measure_corrections",
             "approx_line_sales_quantiles", "domain_value_profile", "yoy_growth_by_category"]
    for name in names:
        plan = executed(getattr(jobs, name)(spark, SMALLEST))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan, name


def test_ordinal_does_not_move_rows_into_one_partition(spark):
    df = spark.range(1000).select((F.col("id") * 7 % 1000).alias("k"))
    numbered = with_ordinal(df, ["k"], "n")
    rows_plan = executed(numbered.select("k", "n"))
    assert "SinglePartition" not in rows_plan.split("BroadcastExchange")[0]
    assert numbered.agg(F.min("n"), F.max("n"), F.count_distinct("n")).first() == (1, 1000, 1000)


def test_reports_aggregate_before_joining_dimensions(spark):
    plan = executed(jobs.margin_by_subcategory(spark, SMALLEST))
    join_at = plan.find("Join")
    assert join_at > 0 and "HashAggregate" in plan[join_at:]


def test_scans_read_only_needed_columns_and_push_filters(spark):
    df = read_extract_records(spark, SMALLEST).where(F.col("file_name") == "x").select("file_name", "row_id")
    plan = executed(df)
    assert "PushedFilters: [IsNotNull(file_name), EqualTo(file_name,x)]" in plan
    assert "ReadSchema: struct<file_name:string,row_id:string>" in plan
    w = warehouse_for(spark, SMALLEST)
    plan = executed(w.gold.fact.where(F.col("order_date_key") >= 20240101).select("sales"))
    assert "ReadSchema: struct<order_date_key:int,sales:decimal(18,4)>" in plan


def test_latest_comparison_shuffles_records_once(spark):
    files = [("f1", "2023-01-09T03:00:00", [record()]), ("f2", "2023-01-16T03:00:00", [record(sales="5")])]
    versions = compare_latest_versions(typed_rows(staged(spark, files)))
    assert executed(versions).count("Exchange ") == 1


def test_a_single_large_scan_is_spread_without_sorting_it(spark):
    plan = executed(read_extract_records(spark, SMALLEST))
    assert "hashpartitioning(file_name" in plan and "RoundRobin" not in plan


def test_versions_are_shuffled_before_they_are_sorted(spark):
    typed = typed_rows(staged(spark, [("f1", "2023-01-09T03:00:00", [record(), record(sales="5")])]))
    for rows in (stored_versions(typed), latest_versions(typed.withColumn("bronze_id", F.col("record_no")))):
        plan = executed(rows)
        below = plan[plan.index("Exchange "):]
        assert plan.count("Exchange ") == 1 and "Sort" not in below and "Aggregate" not in below


def test_marked_bronze_marks_the_last_version_of_each_line(spark):
    files = [("f1", "2023-01-09T03:00:00", [record(sales="120"), record(sales="100"), record(row_id="2")]),
             ("f2", "2023-01-16T03:00:00", [record(sales="7"), record(row_id="2")])]
    marked = build_marked_bronze(typed_rows(staged(spark, files)), dt.datetime(2024, 1, 1))
    got = marked.where("is_latest").select("bronze_id", "row_id", "sales")
    assert sorted(got.collect()) == sorted(latest_versions(marked).select("bronze_id", "row_id", "sales").collect())
    assert marked.count() == 4 and got.count() == 2


def test_versions_are_numbered_without_moving_whole_records(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(bronze, "with_ordinal", lambda df, *rest, **more: seen.append(df.columns) or with_ordinal(df, *rest, **more))
    files = [(f"f{n}", f"2023-01-{n:02}T03:00:00", [record(row_id=str(line), sales=str(sales)) for line in (2, 1) for sales in (n, 30 - n, 7)])
             for n in (20, 9, 12)]
    typed, at = typed_rows(staged(spark, files)), dt.datetime(2024, 1, 1)
    monkeypatch.setattr(versions, "TASK_RECORDS", 1)
    marked = build_marked_bronze(typed, at)
    assert seen == [["row_id", "received_at", "file_name"]]
    assert re.search(r"hashpartitioning\(row_id#\d+, 18\)", executed(marked))
    assert sorted(marked.drop("is_latest").collect()) == sorted(build_bronze(typed, at).collect())


def test_lines_are_shuffled_to_dimensions_without_names(spark):
    silver = refine(latest_versions(typed_rows(staged(spark, [("f1", "2023-01-09T03:00:00", [record()])])).withColumn("bronze_id", F.lit(1))))
    dims = [build(silver) for build in (gold.dim_customer, gold.dim_product, gold.dim_location)]
    held = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = gold.fact_sales(silver, *dims)
        exchanges = [line for line in executed(fact).splitlines() if "Exchange hash" in line]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", held)
    assert exchanges and not any("product_name" in line or "customer_name" in line for line in exchanges)
    assert fact.select("customer_key", "product_key", "location_key").first() == (1, 1, 1)


def test_sales_cube_does_not_repeat_every_order_in_every_level(spark):
    assert "Expand" not in executed(jobs.sales_cube(spark, SMALLEST))


def test_restatements_look_for_latest_versions_among_narrow_rows(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(analyses, "latest_per_key", lambda df, *rest: seen.append(df.columns) or latest_per_key(df, *rest))
    jobs.monthly_sales_restatements(spark, SMALLEST)
    assert seen == [["bronze_id", "at", "row_id", "line"]]


def test_batch_summary_shuffles_no_whole_versions(spark):
    exchanges = [line for line in executed(jobs.batch_load_summary(spark, SMALLEST)).splitlines() if "Exchange hash" in line]
    assert exchanges and not any("product_name" in line for line in exchanges)


def test_new_versions_are_compared_without_a_join_on_all_columns(spark):
    old, new = (typed_rows(staged(spark, [(name, at, rows)])) for name, at, rows in (
        ("f1", "2023-01-09T03:00:00", [record()]), ("f2", "2023-01-16T03:00:00", [record(), record(sales="5")])))
    found = new_versions(new, old, BUSINESS_COLUMNS, TEXT_COLUMNS, ARRIVAL)
    assert [int(r["sales"]) for r in found.collect()] == [5]
    assert "LeftAnti" not in executed(found)

"""Runnable jobs: each takes a Spark session and the folder of delivered tables.

The warehouse is built once per session and folder (``warehouse_for``); jobs over
its layers read the stored tables. Jobs that replay the feed or change how it is
loaded build what they need from the delivered tables themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.plans import analyses, daily, reports
from lakeward.plans import gold as gold_plan
from lakeward.plans import silver as silver_plan
from lakeward.plans.cycle import delivered_records
from lakeward.plans.staging import TYPED_FLAG, type_records
from lakeward.plans.tables import SalesTables
from lakeward.plans.warehouse import new_root, warehouse_for
from lakeward.schemas import BRONZE_COLUMNS, BUSINESS_COLUMNS
from lakeward.sources.csv_files import land_csv_lines
from lakeward.sources.feed import extract_files, read_csv_lines, read_extract_records, read_manifest


def type_staging_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse_for(spark, source_dir)
    return w.typed.select("file_name", "record_no", "received_at", *BUSINESS_COLUMNS)


def quarantine_untypable_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_for(spark, source_dir).quarantine


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_for(spark, source_dir).bronze.select(*BRONZE_COLUMNS)


def latest_row_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_for(spark, source_dir).latest


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_for(spark, source_dir).silver


def silver_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_plan.rejects(warehouse_for(spark, source_dir).latest)


def silver_constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_plan.check_constraints(warehouse_for(spark, source_dir).silver)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_for(spark, source_dir).gold.customer


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_for(spark, source_dir).gold.product


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_for(spark, source_dir).gold.location


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_for(spark, source_dir).gold.date


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_for(spark, source_dir).gold.fact


def fact_sales_natural_join(spark: SparkSession, source_dir: str) -> DataFrame:
    g = warehouse_for(spark, source_dir)
    return gold_plan.fact_sales_natural(g.silver, g.gold.customer, g.gold.product, g.gold.location)


def dimension_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold_plan.dimension_key_conflicts(warehouse_for(spark, source_dir).silver)


def ship_date_key_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    g = warehouse_for(spark, source_dir).gold
    return gold_plan.ship_date_key_orphans(g.fact, g.date)


def _report(name: str):
    build = getattr(reports, name)

    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return build(warehouse_for(spark, source_dir).gold)

    job.__name__ = name
    job.__doc__ = build.__doc__
    return job


margin_by_subcategory = _report("margin_by_subcategory")
top_loss_products = _report("top_loss_products")
margin_by_discount_band = _report("margin_by_discount_band")
top_profit_products = _report("top_profit_products")
profit_by_ship_mode = _report("profit_by_ship_mode")
profit_by_ship_mode_exact_mean = _report("profit_by_ship_mode_exact_mean")
top_customers_by_sales = _report("top_customers_by_sales")
segment_contribution = _report("segment_contribution")
repeat_vs_one_time = _report("repeat_vs_one_time")
order_value_by_segment = _report("order_value_by_segment")
customer_value_quartiles = _report("customer_value_quartiles")
monthly_trend = _report("monthly_trend")
yoy_growth = _report("yoy_growth")
seasonality = _report("seasonality")
ship_mode_by_year = _report("ship_mode_by_year")
category_by_year = _report("category_by_year")
sales_by_category = _report("sales_by_category")
monthly_sales = _report("monthly_sales")
top_customers_by_profit = _report("top_customers_by_profit")
loss_share = _report("loss_share")
sales_by_region_state = _report("sales_by_region_state")
order_summary = _report("order_summary")
customer_lifetime_summary = _report("customer_lifetime_summary")
product_profitability = _report("product_profitability")
daily_sales = _report("daily_sales")
weekday_sales = _report("weekday_sales")
quarterly_sales_by_category = _report("quarterly_sales_by_category")
discount_band_by_category = _report("discount_band_by_category")
loss_share_by_category = _report("loss_share_by_category")
yoy_growth_by_category = _report("yoy_growth_by_category")
shipping_delay_distribution = _report("shipping_delay_distribution")
approx_monthly_distinct_customers = _report("approx_monthly_distinct_customers")
approx_line_sales_quantiles = _report("approx_line_sales_quantiles")
approx_top_products_by_lines = _report("approx_top_products_by_lines")


# --- landing, typing and audit ---------------------------------------------------

def land_staging_files(spark: SparkSession, source_dir: str) -> DataFrame:
    from lakeward.sources.csv_files import land_csv_lines
    from lakeward.sources.feed import read_csv_lines
    staged, _ = land_csv_lines(read_csv_lines(spark, source_dir))
    return staged


def manifest_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    from lakeward.plans.audit import manifest_reconciliation as reconcile
    from lakeward.sources.feed import read_csv_lines, read_extract_records, read_manifest
    return reconcile(read_manifest(spark, source_dir), read_extract_records(spark, source_dir),
                     read_csv_lines(spark, source_dir))


def file_arrival_check(spark: SparkSession, source_dir: str) -> DataFrame:
    from lakeward.plans.audit import file_arrival_check as check
    from lakeward.sources.feed import read_manifest
    return check(read_manifest(spark, source_dir))


def domain_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    from lakeward.plans.audit import domain_value_profile as profile
    from lakeward.sources.feed import read_extract_records
    return profile(read_extract_records(spark, source_dir))


def quarantine_by_column(spark: SparkSession, source_dir: str) -> DataFrame:
    from lakeward.plans.audit import quarantine_by_column as by_column
    return by_column(warehouse_for(spark, source_dir).quarantine)


def rule_failure_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    from lakeward.plans.audit import rule_failure_summary as summary
    return summary(spark, silver_plan.rejects(warehouse_for(spark, source_dir).latest))


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    from lakeward.plans.audit import layer_reconciliation as reconcile
    w = warehouse_for(spark, source_dir)
    return reconcile(spark, w.staged, w.quarantine, w.bronze, w.silver, silver_plan.rejects(w.latest), w.gold.fact)


# --- bronze variants ---------------------------------------------------------------

def last_loaded_file(spark: SparkSession, source_dir: str) -> str:
    """The extract file loaded last (latest arrival, then name)."""
    from lakeward.sources.feed import extract_files, read_extract_records
    row = extract_files(read_extract_records(spark, source_dir)).orderBy(
        F.desc("received_at"), F.desc("file_name")).select("file_name").first()
    return row["file_name"]


def bronze_new_versions_for_batch(spark: SparkSession, source_dir: str, file_name: str | None = None) -> DataFrame:
    """New versions of one file (by default the file loaded last) against all earlier loads."""
    from lakeward.plans.bronze import new_versions_for_file
    w = warehouse_for(spark, source_dir)
    return new_versions_for_file(w.typed, file_name or last_loaded_file(spark, source_dir))


def batch_load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    from lakeward.plans.bronze import batch_load_summary as summary
    w = warehouse_for(spark, source_dir)
    return summary(w.typed_all, w.bronze)


def load_bronze_compare_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    from lakeward.plans.bronze import compare_latest_versions, number_versions
    w = warehouse_for(spark, source_dir)
    return number_versions(compare_latest_versions(w.typed), w.load_time).select(*BRONZE_COLUMNS)


def load_bronze_fail_fast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze as a fail-fast load leaves it: the files before the first untypable record."""
    from lakeward.plans.pipeline import LoadError, WarehouseLoader, WarehouseStore
    from lakeward.plans.warehouse import new_root
    from lakeward.sources.feed import read_extract_records
    store = WarehouseStore(spark, new_root(spark, "fail-fast"))
    loader = WarehouseLoader(store, on_error="fail")
    try:
        loader.load_bronze(read_extract_records(spark, source_dir))
    except LoadError:
        pass
    bronze = loader.bronze()
    if bronze is None:
        return spark.createDataFrame([], warehouse_for(spark, source_dir).bronze.select(*BRONZE_COLUMNS).schema)
    return bronze.select(*BRONZE_COLUMNS)


# --- history -----------------------------------------------------------------------

def row_version_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    from lakeward.plans.history import row_version_timeline as timeline
    return timeline(warehouse_for(spark, source_dir).bronze)


def midpoint_moment(spark: SparkSession, source_dir: str, fraction: tuple[int, int] = (1, 2)):
    """The moment ``fraction`` (numerator, denominator) of the way through the feed's arrival span.

    Computed on whole microseconds, rounding down.
    """
    import datetime as dt
    from lakeward.sources.feed import read_extract_records
    row = read_extract_records(spark, source_dir).agg(
        F.unix_micros(F.min("received_at")).alias("lo"), F.unix_micros(F.max("received_at")).alias("hi")).first()
    micros = row["lo"] + (row["hi"] - row["lo"]) * fraction[0] // fraction[1]
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def silver_as_of(spark: SparkSession, source_dir: str, moment=None) -> DataFrame:
    from lakeward.plans.history import silver_as_of as as_of
    return as_of(warehouse_for(spark, source_dir).bronze, moment or midpoint_moment(spark, source_dir))


def silver_change_feed(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    from lakeward.plans.history import silver_change_feed as change_feed
    start = start or midpoint_moment(spark, source_dir, (1, 2))
    end = end or midpoint_moment(spark, source_dir, (3, 4))
    return change_feed(warehouse_for(spark, source_dir).bronze, start, end)


def measure_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    from lakeward.plans.history import measure_corrections as corrections
    return corrections(warehouse_for(spark, source_dir).bronze)


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    from lakeward.plans.history import late_arrivals as late
    w = warehouse_for(spark, source_dir)
    return late(w.silver, w.bronze)


def silver_growth_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    from lakeward.plans.history import silver_growth_by_file as growth
    from lakeward.sources.feed import extract_files
    w = warehouse_for(spark, source_dir)
    return growth(w.bronze, extract_files(w.staged))


def materialize_gold_stable_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    from lakeward.plans.history import stable_customer_dimension
    return stable_customer_dimension(warehouse_for(spark, source_dir).bronze)


# --- silver variants and layout ------------------------------------------------------

def load_silver_ignore_case(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse_for(spark, source_dir)
    return silver_plan.refine(w.latest, w.load_time, ignore_case=True)


def cluster_silver_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    from lakeward.plans.layout import write_clustered_silver
    from lakeward.plans.warehouse import new_root
    w = warehouse_for(spark, source_dir)
    stored = write_clustered_silver(w.silver, new_root(spark, "clustered") + "/silver")
    return stored.select(*[c for c in w.silver.columns if c != "dwh_create_date"])


def silver_upsert_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver kept by merges: the first half of the feed, then the rest, each merged by row_id."""
    from lakeward.plans.merge import SilverMerger
    from lakeward.plans.pipeline import WarehouseLoader, WarehouseStore
    from lakeward.plans.warehouse import new_root
    from lakeward.sources.feed import read_extract_records
    store = WarehouseStore(spark, new_root(spark, "upsert"))
    loader, merger = WarehouseLoader(store), SilverMerger(store)
    records = read_extract_records(spark, source_dir)
    half = midpoint_moment(spark, source_dir)
    for part in (records.where(F.col("received_at") <= F.lit(half)), records):
        loader.load_bronze(part)
        merger.merge_pending()
    from lakeward.schemas import SILVER_SCHEMA
    silver = store.read("silver")
    return silver.select(*SILVER_SCHEMA.fieldNames()) if silver is not None else spark.createDataFrame([], SILVER_SCHEMA)


def run_load_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every delivered file (extracts and hand-made CSV files) and return the load log."""
    from lakeward.plans.cycle import run_load_cycle as cycle
    from lakeward.plans.warehouse import new_root
    return cycle(spark, source_dir, new_root(spark, "cycle"))


def load_timing_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seconds taken by the staging, bronze and silver loads, a bronze reload, gold and the reports."""
    from lakeward.plans.timing import load_timings
    from lakeward.plans.warehouse import new_root
    from lakeward.sources.feed import read_extract_records
    return load_timings(spark, read_extract_records(spark, source_dir), new_root(spark, "timing"))


# --- further jobs of the warehouse --------------------------------------------------

def csv_quarantine_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hand-made CSV records set aside for a wrong field count, with file, first line and count."""
    from lakeward.sources.csv_files import land_csv_lines
    from lakeward.sources.feed import read_csv_lines
    _, ragged = land_csv_lines(read_csv_lines(spark, source_dir))
    return ragged.select("file_name", "record_no", "field_count")


def customer_attribute_history(spark: SparkSession, source_dir: str) -> DataFrame:
    from lakeward.plans.audit import customer_attribute_history as attribute_history
    return attribute_history(warehouse_for(spark, source_dir).bronze)


def silver_quality_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    from lakeward.plans.audit import silver_quality_trend as trend
    w = warehouse_for(spark, source_dir)
    latest = w.latest.select("row_id", "bronze_id").join(w.bronze.select("bronze_id", "source_received_at"),
                                                         "bronze_id")
    return trend(latest, silver_plan.rejects(w.latest))


def stable_product_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    from lakeward.plans.history import stable_product_dimension
    return stable_product_dimension(warehouse_for(spark, source_dir).bronze)


def stable_location_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    from lakeward.plans.history import stable_location_dimension
    return stable_location_dimension(warehouse_for(spark, source_dir).bronze)


# --- tables that users query by name ---------------------------------------------------

def _installation(spark: SparkSession, label: str, **options: bool) -> SalesTables:
    """Empty named tables in a new folder, under schema names of their own."""
    root = new_root(spark, label)
    return SalesTables(spark, root, f"{label}_{root[-12:]}_", **options)


def publish_warehouse_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the extract files in two runs and list the seven published tables as users see them."""
    tables = _installation(spark, "named")
    records = read_extract_records(spark, source_dir)
    files = extract_files(records)
    half = F.col("received_at") <= F.lit(midpoint_moment(spark, source_dir))
    tables.load(records, files.where(half))
    tables.load(records, files)
    return tables.overview()


def fact_sales_stable_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact against stored dimensions that grow in two runs and keep every key."""
    tables = _installation(spark, "stable", stable_keys=True)
    records = read_extract_records(spark, source_dir)
    files = extract_files(records)
    half = F.col("received_at") <= F.lit(midpoint_moment(spark, source_dir))
    tables.load(records, files.where(half))
    tables.load(records, files)
    return spark.table(tables.name("gold", "fact_sales"))


def daily_load_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all delivered files by delivery day and report what every day changed."""
    load_time = dt.datetime.now(dt.timezone.utc)
    tables = _installation(spark, "daily")
    records, ragged, files = delivered_records(spark, source_dir, load_time)
    files = daily.with_days(files, load_time)
    daily.load_days(tables, records, files, load_time, days_at_once=200)
    return daily.day_report(files, tables.staged(), ragged, tables.versions())


# --- analyses ----------------------------------------------------------------------------

def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share orders, for bundles and recommendations."""
    return analyses.products_bought_together(warehouse_for(spark, source_dir).gold)


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales with all subtotals, as one table behind a dashboard."""
    return analyses.sales_cube(warehouse_for(spark, source_dir).gold)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each starting month buy again, month by month."""
    return analyses.customer_cohort_retention(warehouse_for(spark, source_dir).gold)


def monthly_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next year's sales per sub-category and month, beside last year's forecast and sales."""
    return analyses.monthly_sales_forecast(warehouse_for(spark, source_dir).gold)


def customer_value_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each customer will buy next year, beside last year's forecast and sales."""
    return analyses.customer_value_forecast(warehouse_for(spark, source_dir).gold)


def discount_breakeven(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to which discount each sub-category earns money."""
    return analyses.discount_breakeven(warehouse_for(spark, source_dir).gold)


def monthly_sales_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the reported figures of each month changed through late and corrected lines."""
    w = warehouse_for(spark, source_dir)
    return analyses.monthly_sales_restatements(w.typed_all, w.bronze)


def quarantine_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records set aside per delivered file, announced files without records included."""
    landed, ragged = land_csv_lines(read_csv_lines(spark, source_dir))
    typed = warehouse_for(spark, source_dir).typed_all.select("file_name", TYPED_FLAG)
    typed = typed.unionByName(type_records(landed).select("file_name", TYPED_FLAG))
    files = (typed.select("file_name").unionByName(read_csv_lines(spark, source_dir).select("file_name"))
             .unionByName(read_manifest(spark, source_dir).select("file_name")))
    return analyses.quarantine_by_file(files, typed, ragged)

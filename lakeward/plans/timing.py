"""Timing of the layer loads, an unchanged bronze reload and the nineteen standard reports."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakeward.plans import reports
from lakeward.plans.gold import Gold
from lakeward.plans.pipeline import WarehouseLoader, WarehouseStore

# The nineteen standard reports, in their customary order.
STANDARD_REPORTS = [
    "margin_by_subcategory", "top_loss_products", "margin_by_discount_band", "top_profit_products",
    "profit_by_ship_mode", "top_customers_by_sales", "segment_contribution", "repeat_vs_one_time",
    "order_value_by_segment", "customer_value_quartiles", "monthly_trend", "yoy_growth", "seasonality",
    "ship_mode_by_year", "category_by_year", "sales_by_category", "monthly_sales", "top_customers_by_profit",
    "loss_share",
]

TIMING_SCHEMA = "step string, seconds double, rows bigint"


def _timed(step: str, action: Callable[[], int], out: list) -> None:
    start = time.monotonic()
    rows = action()
    out.append((step, time.monotonic() - start, int(rows)))


def load_timings(spark: SparkSession, staged: DataFrame, root: str) -> DataFrame:
    """Load ``staged`` records into a new store at ``root``, timing each step; one row per step."""
    store = WarehouseStore(spark, root)
    loader = WarehouseLoader(store)
    out: list[tuple[str, float, int]] = []
    _timed("staging", lambda: store.replace("staging", staged).count(), out)
    landed = store.read("staging")
    _timed("bronze", lambda: loader.load_bronze(landed) and store.read("bronze").count(), out)
    _timed("bronze_reload", lambda: loader.load_bronze(landed, skip_loaded=False) and
           store.read("bronze").count(), out)
    _timed("silver", lambda: loader.refresh_silver().count(), out)
    published: dict[str, DataFrame] = {}
    _timed("gold", lambda: len(published.update(loader.publish_gold()) or published), out)
    gold = Gold(published["fact_sales"], published["dim_customer"], published["dim_product"],
                published["dim_location"], published["dim_date"])
    for name in STANDARD_REPORTS:
        _timed(name, lambda name=name: len(getattr(reports, name)(gold).collect()), out)
    return spark.createDataFrame(out, TIMING_SCHEMA)

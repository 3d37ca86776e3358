"""Business reports over the star schema.

Reports group by dimension attributes. Each one first aggregates the fact by the
surrogate key (and any fact columns it also groups by), so the fact is reduced
map-side before anything is shuffled or joined; only the per-key partial results
meet the dimension, and are then rolled up to the report's groups. Sums stay exact
decimals; ratios are computed on the exact sums and rounded once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.functions.arithmetic import int_mean, ratio
from lakeward.operators.analytic import band, period_growth, share_of_total, top_n
from lakeward.operators.ordinal import value_tiers
from lakeward.plans.gold import Gold

MONEY = "decimal(28,4)"

# Discount bands: label and inclusive upper bound; the first matches zero exactly.
DISCOUNT_BANDS = [
    ("0% (No Discount)", Decimal("0")),
    ("1-20%", Decimal("0.20")),
    ("21-40%", Decimal("0.40")),
    ("41-60%", Decimal("0.60")),
    ("61%+", None),
]


def _sum(c: str, alias: str | None = None) -> Column:
    return F.sum(c).alias(alias or c)


def _money(c: str, alias: str | None = None) -> Column:
    return F.col(c).cast(MONEY).alias(alias or c)


def _pct(num: str, den: str, alias: str, scale: int = 2, precision: int = 9, multiplier: int = 100) -> Column:
    return ratio(F.col(num), F.col(den), scale, multiplier).cast(f"decimal({precision},{scale})").alias(alias)


def discount_band(discount: Column) -> Column:
    return band(discount, DISCOUNT_BANDS)


def _partials(fact: DataFrame, keys: list[str], with_orders: bool = False) -> DataFrame:
    """Sums and counts of the fact per key columns (and order number when asked)."""
    group = [*keys, "order_number"] if with_orders else keys
    return fact.groupBy(*group).agg(
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit"), F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.count_if("is_loss_making").alias("loss_lines"),
        F.sum(F.when(F.col("is_loss_making"), F.col("profit"))).alias("loss"))


# --- product reports -------------------------------------------------------------

def margin_by_subcategory(g: Gold) -> DataFrame:
    """Sales, profit and margin percentage per category and sub-category, best margin first."""
    p = _partials(g.fact, ["product_key"]).join(g.product, "product_key")
    out = p.groupBy("category", "sub_category").agg(_sum("sales", "total_sales"), _sum("profit", "total_profit"))
    return out.select("category", "sub_category", _money("total_sales"), _money("total_profit"),
                      _pct("total_profit", "total_sales", "profit_margin_pct")).orderBy(F.desc("profit_margin_pct"))


def _product_totals(g: Gold) -> DataFrame:
    p = _partials(g.fact, ["product_key"]).join(g.product, "product_key")
    return p.groupBy("product_id", "product_name", "category").agg(
        _sum("profit", "total_profit"), _sum("sales", "total_sales"), _sum("lines", "orders_count"))


def top_loss_products(g: Gold, n: int = 10) -> DataFrame:
    """The ``n`` products (id, name, category) with the largest net loss."""
    t = _product_totals(g).where(F.col("total_profit") < 0)
    t = t.select("product_id", "product_name", "category", _money("total_profit"), _money("total_sales"),
                 F.col("orders_count").cast("long"))
    return top_n(t, n, [F.asc("total_profit"), "product_id", "product_name", "category"])


def top_profit_products(g: Gold, n: int = 10) -> DataFrame:
    """The ``n`` most profitable products (id, name, category)."""
    t = _product_totals(g).select("product_id", "product_name", "category", _money("total_profit"),
                                  _money("total_sales"))
    return top_n(t, n, [F.desc("total_profit"), "product_id", "product_name", "category"])


def margin_by_discount_band(g: Gold) -> DataFrame:
    """Lines, mean stored line margin and profit per discount band, best margin first."""
    out = g.fact.groupBy(discount_band(F.col("discount")).alias("discount_band")).agg(
        F.count(F.lit(1)).alias("line_items"), F.sum("profit_margin").alias("__pm"),
        F.count("profit_margin").alias("__n"), _sum("profit", "total_profit"))
    return out.select("discount_band", F.col("line_items").cast("long"),
                      _pct("__pm", "__n", "avg_profit_margin_pct"), _money("total_profit")).orderBy(
        F.desc("avg_profit_margin_pct"))


def discount_band_by_category(g: Gold) -> DataFrame:
    """Discount band figures split by product category."""
    banded = g.fact.withColumn("discount_band", discount_band(F.col("discount")))
    p = banded.groupBy("product_key", "discount_band").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
        F.sum("profit_margin").alias("pm"), F.count("profit_margin").alias("pm_n"))
    out = p.join(g.product, "product_key").groupBy("category", "discount_band").agg(
        _sum("lines", "line_items"), _sum("sales", "total_sales"), _sum("profit", "total_profit"),
        _sum("pm", "__pm"), _sum("pm_n", "__n"))
    return out.select("category", "discount_band", F.col("line_items").cast("long"), _money("total_sales"),
                      _money("total_profit"), _pct("__pm", "__n", "avg_profit_margin_pct"))


def product_profitability(g: Gold) -> DataFrame:
    """Lines, quantity, sales and profit of every product, flagging net losses."""
    p = _partials(g.fact, ["product_key"]).join(g.product, "product_key")
    out = p.groupBy("product_id", "category", "sub_category", "product_name").agg(
        _sum("lines"), _sum("quantity", "total_quantity"), _sum("sales", "total_sales"),
        _sum("profit", "total_profit"))
    return out.select("product_id", "category", "sub_category", "product_name", F.col("lines").cast("long"),
                      F.col("total_quantity").cast("long"), _money("total_sales"), _money("total_profit"),
                      (F.col("total_profit") < 0).alias("is_net_loss"))


def sales_by_category(g: Gold) -> DataFrame:
    """Sales and profit per category, highest sales first."""
    p = _partials(g.fact, ["product_key"]).join(g.product, "product_key")
    out = p.groupBy("category").agg(_sum("sales", "total_sales"), _sum("profit", "total_profit"))
    return out.select("category", _money("total_sales"), _money("total_profit")).orderBy(F.desc("total_sales"))


def loss_share_by_category(g: Gold) -> DataFrame:
    """Lines, loss-making lines, their share and the total loss per category."""
    p = _partials(g.fact, ["product_key"]).join(g.product, "product_key")
    out = p.groupBy("category").agg(_sum("lines", "line_items"), _sum("loss_lines"), _sum("loss", "__loss"))
    return out.select("category", F.col("line_items").cast("long"), F.col("loss_lines").cast("long"),
                      _pct("loss_lines", "line_items", "loss_ratio", scale=11, precision=38, multiplier=1),
                      F.coalesce(F.col("__loss"), F.lit(0)).cast(MONEY).alias("total_loss"))


# --- shipping reports ------------------------------------------------------------

def _ship_mode_totals(g: Gold) -> DataFrame:
    return g.fact.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("line_items"), _sum("sales", "total_sales"), _sum("profit", "total_profit"),
        F.sum("shipping_delay_days").alias("__delay"), F.count("shipping_delay_days").alias("__n"))


def profit_by_ship_mode(g: Gold) -> DataFrame:
    """Lines, sales, profit and the truncated integer mean delay per ship mode."""
    t = _ship_mode_totals(g)
    return t.select("ship_mode", F.col("line_items").cast("long"), _money("total_sales"), _money("total_profit"),
                    int_mean(F.col("__delay"), F.col("__n")).cast("decimal(9,2)").alias("avg_shipping_delay_days")
                    ).orderBy(F.desc("total_profit"))


def profit_by_ship_mode_exact_mean(g: Gold) -> DataFrame:
    """As ``profit_by_ship_mode`` with the exact mean delay rounded once."""
    t = _ship_mode_totals(g)
    return t.select("ship_mode", F.col("line_items").cast("long"), _money("total_sales"), _money("total_profit"),
                    _pct("__delay", "__n", "avg_shipping_delay_days", multiplier=1)).orderBy(F.desc("total_profit"))


def shipping_delay_distribution(g: Gold) -> DataFrame:
    """Lines and sales per ship mode and whole number of delay days."""
    out = g.fact.groupBy("ship_mode", "shipping_delay_days").agg(
        F.count(F.lit(1)).alias("line_items"), _sum("sales", "total_sales"))
    return out.select("ship_mode", "shipping_delay_days", F.col("line_items").cast("long"),
                      _money("total_sales")).orderBy("ship_mode", "shipping_delay_days")


# --- customer reports ------------------------------------------------------------

def _customer_orders(g: Gold) -> DataFrame:
    """Per (customer key, order): sums and counts, joined to the customer attributes."""
    return _partials(g.fact, ["customer_key"], with_orders=True).join(g.customer, "customer_key")


def top_customers_by_sales(g: Gold, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest sales, with profit and distinct orders."""
    # A customer key stands for exactly one (id, name, segment), so the key is the group.
    per_key = g.fact.groupBy("customer_key").agg(
        _sum("sales", "total_sales"), _sum("profit", "total_profit"),
        F.count_distinct("order_number").alias("total_orders"))
    t = per_key.join(g.customer, "customer_key")
    t = t.select("customer_id", "customer_name", "segment", _money("total_sales"), _money("total_profit"),
                 F.col("total_orders").cast("long"))
    return top_n(t, n, [F.desc("total_sales"), "customer_id", "customer_name", "segment"])


def segment_contribution(g: Gold) -> DataFrame:
    """Customers, sales, profit and share of all sales per segment."""
    p = _partials(g.fact, ["customer_key"]).join(g.customer, "customer_key")
    t = p.groupBy("segment").agg(F.count_distinct("customer_id").alias("customer_count"),
                                 _sum("sales", "total_sales"), _sum("profit", "total_profit"))
    t = share_of_total(t, "total_sales", "pct_of_total_sales")
    return t.select("segment", F.col("customer_count").cast("long"), _money("total_sales"), _money("total_profit"),
                    "pct_of_total_sales").orderBy(F.desc("total_sales"))


def repeat_vs_one_time(g: Gold) -> DataFrame:
    """Customer count and sales of one-time versus repeat customers (by customer id)."""
    per_customer = _customer_orders(g).groupBy("customer_id").agg(
        F.count_distinct("order_number").alias("__orders"), F.sum("sales").alias("__sales"))
    typed = per_customer.withColumn(
        "customer_type", F.when(F.col("__orders") == 1, F.lit("One-Time Customer")).otherwise(F.lit("Repeat Customer")))
    return typed.groupBy("customer_type").agg(F.count(F.lit(1)).cast("long").alias("customer_count"),
                                              F.sum("__sales").cast(MONEY).alias("total_sales"))


def order_value_by_segment(g: Gold) -> DataFrame:
    """Distinct orders, sales and average order value per segment."""
    t = _customer_orders(g).groupBy("segment").agg(
        F.count_distinct("order_number").alias("total_orders"), _sum("sales", "total_sales"))
    return t.select("segment", F.col("total_orders").cast("long"), _money("total_sales"),
                    _pct("total_sales", "total_orders", "avg_order_value", precision=18, multiplier=1)
                    ).orderBy(F.desc("avg_order_value"))


def customer_value_quartiles(g: Gold) -> DataFrame:
    """Every customer's lifetime sales and profit with a value quartile (1 is the top)."""
    p = _partials(g.fact, ["customer_key"]).join(g.customer, "customer_key")
    t = p.groupBy("customer_id", "customer_name", "segment").agg(
        _sum("sales", "lifetime_sales"), _sum("profit", "lifetime_profit"))
    t = t.select("customer_id", "customer_name", "segment", _money("lifetime_sales"), _money("lifetime_profit"))
    tiers = value_tiers(t, [F.desc("lifetime_sales"), "customer_id", "customer_name", "segment"],
                        "value_quartile", 4)
    return tiers.orderBy(F.desc("lifetime_sales"), "customer_id", "customer_name", "segment")


def top_customers_by_profit(g: Gold, n: int = 10) -> DataFrame:
    """The ``n`` customer names (per segment) with the highest profit."""
    p = _partials(g.fact, ["customer_key"]).join(g.customer, "customer_key")
    t = p.groupBy("customer_name", "segment").agg(_sum("profit", "total_profit"))
    t = t.select("customer_name", "segment", _money("total_profit"))
    return top_n(t, n, [F.desc("total_profit"), "customer_name", "segment"])


def customer_lifetime_summary(g: Gold) -> DataFrame:
    """Orders, lines, lifetime sales and profit, first and last order per customer id."""
    per_order = g.fact.groupBy("customer_key", "order_number").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
        F.min("order_date_key").alias("first"), F.max("order_date_key").alias("last"))
    t = per_order.join(g.customer, "customer_key").groupBy("customer_id").agg(
        F.count_distinct("order_number").alias("total_orders"), _sum("lines"), _sum("sales", "lifetime_sales"),
        _sum("profit", "lifetime_profit"), F.min("first").alias("first_order_date_key"),
        F.max("last").alias("last_order_date_key"))
    return t.select("customer_id", F.col("total_orders").cast("long"), F.col("lines").cast("long"),
                    _money("lifetime_sales"), _money("lifetime_profit"), "first_order_date_key",
                    "last_order_date_key")


# --- time reports ----------------------------------------------------------------

def _by_date(g: Gold, extra: list[str] | None = None) -> DataFrame:
    keys = ["order_date_key", *(extra or [])]
    return _partials(g.fact, keys).join(g.date, F.col("order_date_key") == F.col("date_key")).drop("order_date_key")


def monthly_trend(g: Gold) -> DataFrame:
    """Sales and profit per calendar month of the order date."""
    t = _by_date(g).groupBy("year", "month", "month_name").agg(_sum("sales", "total_sales"),
                                                               _sum("profit", "total_profit"))
    return t.select("year", "month", "month_name", _money("total_sales"), _money("total_profit")).orderBy(
        "year", "month")


def monthly_sales(g: Gold) -> DataFrame:
    """Sales per calendar month of the order date."""
    t = _by_date(g).groupBy("year", "month", "month_name").agg(_sum("sales", "total_sales"))
    return t.select("year", "month", "month_name", _money("total_sales")).orderBy("year", "month")


def yoy_growth(g: Gold) -> DataFrame:
    """Sales per year with the previous present year's sales and the growth percentage."""
    t = _by_date(g).groupBy("year").agg(_sum("sales", "total_sales")).select("year", _money("total_sales"))
    t = period_growth(t, "year", "total_sales", "prior_year_sales", "yoy_growth_pct")
    return t.select("year", "total_sales", "prior_year_sales", "yoy_growth_pct").orderBy("year")


def seasonality(g: Gold) -> DataFrame:
    """Mean of each calendar month's yearly sales totals over the years that have sales in it."""
    per_year = _by_date(g).groupBy("year", "month", "month_name").agg(_sum("sales", "__total"))
    t = per_year.groupBy("month", "month_name").agg(F.sum("__total").alias("__sum"), F.count(F.lit(1)).alias("__n"))
    return t.select("month", "month_name",
                    _pct("__sum", "__n", "avg_monthly_sales_across_years", scale=6, precision=38, multiplier=1)
                    ).orderBy("month")


def ship_mode_by_year(g: Gold) -> DataFrame:
    """Sales and lines per order year and ship mode."""
    t = _by_date(g, ["ship_mode"]).groupBy("year", "ship_mode").agg(
        _sum("sales", "total_sales"), _sum("lines", "line_items"))
    return t.select("year", "ship_mode", _money("total_sales"), F.col("line_items").cast("long")).orderBy(
        "year", F.desc("total_sales"))


def _by_date_product(g: Gold) -> DataFrame:
    return _by_date(g, ["product_key"]).join(g.product, "product_key")


def category_by_year(g: Gold) -> DataFrame:
    """Sales and profit per order year and category."""
    t = _by_date_product(g).groupBy("year", "category").agg(_sum("sales", "total_sales"),
                                                            _sum("profit", "total_profit"))
    return t.select("year", "category", _money("total_sales"), _money("total_profit")).orderBy(
        "year", F.desc("total_sales"))


def quarterly_sales_by_category(g: Gold) -> DataFrame:
    """Sales, profit and lines per order year, quarter and category."""
    t = _by_date_product(g).groupBy("year", "quarter", "category").agg(
        _sum("sales", "total_sales"), _sum("profit", "total_profit"), _sum("lines", "line_items"))
    return t.select("year", "quarter", "category", _money("total_sales"), _money("total_profit"),
                    F.col("line_items").cast("long")).orderBy("year", "quarter", F.desc("total_sales"))


def yoy_growth_by_category(g: Gold) -> DataFrame:
    """Yearly sales growth per category against its previous present year."""
    t = _by_date_product(g).groupBy("category", "year").agg(_sum("sales", "total_sales"))
    t = t.select("category", "year", _money("total_sales"))
    t = period_growth(t, "year", "total_sales", "prior_year_sales", "yoy_growth_pct", partition_by=["category"])
    return t.select("category", "year", "total_sales", "prior_year_sales", "yoy_growth_pct")


def daily_sales(g: Gold) -> DataFrame:
    """Lines, sales and profit per order date with its calendar attributes."""
    t = _by_date(g).select("date_key", "full_date", "day_name", "is_weekend", "lines", "sales", "profit")
    return t.select("date_key", "full_date", "day_name", "is_weekend", F.col("lines").cast("long"),
                    _money("sales", "total_sales"), _money("profit", "total_profit"))


def weekday_sales(g: Gold) -> DataFrame:
    """Lines, sales and profit per day of the week of the order date."""
    t = _by_date(g).groupBy("day_name", "is_weekend").agg(_sum("lines"), _sum("sales", "total_sales"),
                                                          _sum("profit", "total_profit"))
    return t.select("day_name", "is_weekend", F.col("lines").cast("long"), _money("total_sales"),
                    _money("total_profit"))


# --- whole-fact and order reports --------------------------------------------------

def loss_share(g: Gold) -> DataFrame:
    """One row: share of loss-making lines and the total loss."""
    t = g.fact.agg(F.count(F.lit(1)).alias("__n"), F.count_if("is_loss_making").alias("__loss_n"),
                   F.sum(F.when(F.col("is_loss_making"), F.col("profit")).otherwise(F.lit(0))).alias("__loss"))
    return t.select(_pct("__loss_n", "__n", "loss_ratio", scale=11, precision=38, multiplier=1),
                    F.when(F.col("__n") > 0, F.col("__loss")).cast(MONEY).alias("total_loss"))


def order_summary(g: Gold) -> DataFrame:
    """Lines, quantity, sales, profit, order date and loss lines per order."""
    t = g.fact.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("total_quantity"),
        _sum("sales", "total_sales"), _sum("profit", "total_profit"),
        F.min("order_date_key").alias("order_date_key"), F.count_if("is_loss_making").alias("loss_lines"))
    return t.select("order_number", F.col("lines").cast("long"), F.col("total_quantity").cast("long"),
                    _money("total_sales"), _money("total_profit"), "order_date_key",
                    F.col("loss_lines").cast("long"))


def sales_by_region_state(g: Gold) -> DataFrame:
    """Sales, profit, lines, distinct orders and margin per region and state."""
    p = _partials(g.fact, ["location_key"], with_orders=True).join(g.location, "location_key")
    t = p.groupBy("region", "state").agg(
        _sum("sales", "total_sales"), _sum("profit", "total_profit"), _sum("lines", "line_items"),
        F.count_distinct("order_number").alias("total_orders"))
    return t.select("region", "state", _money("total_sales"), _money("total_profit"),
                    F.col("line_items").cast("long"), F.col("total_orders").cast("long"),
                    _pct("total_profit", "total_sales", "profit_margin_pct")).orderBy(
        "region", F.desc("total_sales"))


# --- approximate reports -----------------------------------------------------------

def approx_monthly_distinct_customers(g: Gold, relative_error: float = 0.01) -> DataFrame:
    """Exact lines and an estimated distinct customer count per order month."""
    per_key = g.fact.groupBy("order_date_key", "customer_key").agg(F.count(F.lit(1)).alias("lines"))
    t = (per_key.join(g.date, F.col("order_date_key") == F.col("date_key")).join(g.customer, "customer_key")
         .groupBy("year", "month").agg(_sum("lines"), F.approx_count_distinct("customer_id", relative_error)
                                       .alias("approx_customers")))
    return t.select("year", "month", F.col("lines").cast("long"), F.col("approx_customers").cast("double"))


def approx_line_sales_quantiles(g: Gold, accuracy: int = 10000) -> DataFrame:
    """Exact lines and approximate median, 90th and 99th percentile line sales per sub-category."""
    lines = g.fact.select("product_key", "sales").join(g.product.select("product_key", "category", "sub_category"),
                                                       "product_key")
    q = F.percentile_approx("sales", [0.5, 0.9, 0.99], accuracy)
    t = lines.groupBy("category", "sub_category").agg(F.count(F.lit(1)).alias("lines"), q.alias("__q"))
    return t.select("category", "sub_category", F.col("lines").cast("long"),
                    *[F.col("__q")[i].cast("double").alias(n) for i, n in enumerate(["p50_sales", "p90_sales", "p99_sales"])])


def approx_top_products_by_lines(g: Gold, share: float = 0.0015) -> DataFrame:
    """Products on at least ``share`` of all lines, with their line counts.

    Counts per product are a map-side-combined aggregate, so they are exact at no
    extra cost; the cut-off lies between the must-list and must-not-list shares.
    """
    per_key = g.fact.groupBy("product_key").agg(F.count(F.lit(1)).alias("lines"))
    per_id = per_key.join(g.product.select("product_key", "product_id"), "product_key").groupBy("product_id").agg(
        F.sum("lines").alias("est_lines"))
    total = per_key.agg(F.sum("lines")).scalar()
    return per_id.where(F.col("est_lines") >= total * F.lit(share)).select(
        "product_id", F.col("est_lines").cast("double"))

"""Gold: the star schema over silver.

Dimensions hold each distinct attribute set with a dense key ordered by the
attributes. The fact joins each silver line to the dimension row equal in all of
that dimension's attributes, so it keeps one row per line even when an id has two
spellings; ``fact_sales_natural`` reproduces the natural-key join that repeats lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.calendar import date_key, day_name, is_weekend, month_name
from lakeward.operators.dimension import build_dimension, lookup_key
from lakeward.operators.versions import short_digest
from lakeward.schemas import DIM_CUSTOMER_ATTRS, DIM_LOCATION_ATTRS, DIM_PRODUCT_ATTRS, FACT_COLUMNS


def dim_customer(silver: DataFrame) -> DataFrame:
    return build_dimension(silver, DIM_CUSTOMER_ATTRS, "customer_key")


def dim_product(silver: DataFrame) -> DataFrame:
    return build_dimension(silver, DIM_PRODUCT_ATTRS, "product_key")


def dim_location(silver: DataFrame) -> DataFrame:
    return build_dimension(silver, DIM_LOCATION_ATTRS, "location_key")


def dim_date(silver: DataFrame) -> DataFrame:
    """One row per distinct order date with calendar attributes."""
    d = F.col("full_date")
    return (silver.select(F.col("order_date").alias("full_date")).where(d.isNotNull()).distinct()
            .select(date_key(d).cast("int").alias("date_key"), d,
                    F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
                    month_name(d).alias("month_name"), F.dayofmonth(d).alias("day"),
                    day_name(d).alias("day_name"), is_weekend(d).alias("is_weekend")))


def _fact_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("row_id").alias("sales_key"), F.col("order_id").alias("order_number"), "ship_mode",
        "customer_key", "product_key", "location_key",
        date_key(F.col("order_date")).cast("int").alias("order_date_key"),
        date_key(F.col("ship_date")).cast("int").alias("ship_date_key"),
        "sales", "quantity", "discount", "profit", "profit_margin", "shipping_delay_days", "is_loss_making")


def fact_sales(silver: DataFrame, customers: DataFrame, products: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per silver line with the three surrogate keys and integer date keys.

    Products and customers are found by their id and a short digest of their other
    attributes, so that lines are shuffled without names.
    """
    f = lookup_key(silver, locations, DIM_LOCATION_ATTRS, "location_key")
    sides = [(products, DIM_PRODUCT_ATTRS, "product_key"), (customers, DIM_CUSTOMER_ATTRS, "customer_key")]
    f = f.withColumns({f"__of_{key}": short_digest([F.col(c) for c in attrs[1:]]) for _, attrs, key in sides})
    for dim, attrs, key in sides:
        short = dim.select(key, attrs[0], short_digest([F.col(c) for c in attrs[1:]]).alias(f"__of_{key}"))
        f = lookup_key(f, short, [attrs[0], f"__of_{key}"], key)
    return _fact_columns(f).select(*FACT_COLUMNS)


def fact_sales_natural(silver: DataFrame, customers: DataFrame, products: DataFrame,
                       locations: DataFrame) -> DataFrame:
    """The fact joined on natural keys only: an id with several attribute sets repeats the line."""
    f = lookup_key(silver, customers, ["customer_id"], "customer_key", how="inner")
    f = lookup_key(f, products, ["product_id"], "product_key", how="inner")
    f = lookup_key(f, locations, ["country", "state", "city", "postal_code"], "location_key", how="inner")
    return _fact_columns(f).select(*FACT_COLUMNS)


@dataclass
class Gold:
    """The published star schema."""

    fact: DataFrame
    customer: DataFrame
    product: DataFrame
    location: DataFrame
    date: DataFrame


def build_gold(silver: DataFrame) -> Gold:
    customers, products, locations = dim_customer(silver), dim_product(silver), dim_location(silver)
    return Gold(fact_sales(silver, customers, products, locations), customers, products, locations,
                dim_date(silver))


def dimension_key_conflicts(silver: DataFrame) -> DataFrame:
    """Customer and product ids held with more than one attribute set."""
    def conflicts(dimension: str, key: str, attrs: list[str]) -> DataFrame:
        per_set = silver.groupBy(key, *attrs).agg(F.count(F.lit(1)).alias("__lines"))
        return (per_set.groupBy(key).agg(F.count(F.lit(1)).alias("variants"), F.sum("__lines").alias("lines"))
                .where(F.col("variants") > 1)
                .select(F.lit(dimension).alias("dimension"), F.col(key).alias("natural_key"),
                        F.col("variants").cast("long"), F.col("lines").cast("long")))
    return conflicts("customer", "customer_id", ["customer_name", "segment"]).unionByName(
        conflicts("product", "product_id", ["category", "sub_category", "product_name"]))


def ship_date_key_orphans(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact lines whose ship date key has no date dimension row."""
    return fact.join(dates.select(F.col("date_key").alias("ship_date_key")), "ship_date_key", "left_anti").select(
        "sales_key", "ship_date_key")

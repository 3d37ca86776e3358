"""Analyses over the star schema: baskets, cohorts, the sales cube, forecasts, restatements and discounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions.arithmetic import ratio
from lakeward.functions.calendar import utc_date
from lakeward.operators.ordinal import with_neighbor
from lakeward.operators.rules import all_pass
from lakeward.operators.versions import latest_per_key
from lakeward.plans import silver as silver_plan
from lakeward.plans.gold import Gold
from lakeward.plans.staging import TYPED_FLAG
from lakeward.schemas import BUSINESS_COLUMNS

#: Products of one order that a task pairs with the order's other products at a time.
BASKET = 1_000
#: What a year counts in a forecast, compared with the year after it.
YEAR_WEIGHT = 0.8
MONEY = "decimal(28,4)"


def _order_date(fact: DataFrame) -> Column:
    return F.to_date(fact["order_date_key"].cast("string"), "yyyyMMdd")


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def _first_day(month_number: Column) -> Column:
    return F.make_date((month_number / 12).cast("int"), (month_number % 12 + 1).cast("int"), F.lit(1))


def products_bought_together(gold: Gold) -> DataFrame:
    """One row per pair of products that share an order, with how much more often than by chance they do.

    A very large order is cut into groups of its products, so that its pairs are
    made by many tasks.
    """
    products = gold.product.select("product_key", "product_id")
    lines = gold.fact.join(products, "product_key").select("order_number", "product_id").distinct()
    groups = lines.groupBy("order_number").agg(F.ceil(F.count("*") / BASKET).cast("int").alias("groups"), F.count("*").alias("size"))
    several = lines.join(groups.where("size > 1"), "order_number")
    one = several.select("order_number", F.col("product_id").alias("product_a"),
                         F.pmod(F.xxhash64("product_id"), "groups").cast("int").alias("group"))
    other = several.select("order_number", F.col("product_id").alias("product_b"),
                           F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"))
    pairs = one.join(other, ["order_number", "group"]).where("product_a < product_b")
    together = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    orders = lines.groupBy("product_id").agg(F.count("*").alias("orders"))
    total = gold.fact.agg(F.count_distinct("order_number")).first()[0]
    for side in ("a", "b"):
        together = together.join(orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return together.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def _levels(held: Column, sides: list[str]) -> Column:
    """The places of an array of side values in all levels of a cube, each once; null stands for all values."""
    def level(number: int) -> Column:
        return F.transform(held, lambda h: F.struct(F.lit(number).alias("level"), *[
            F.when(F.lit(bool(number >> i & 1)), h[c]).alias(c) for i, c in enumerate(sides)]))

    levels = [level(number) for number in range(2 ** len(sides))]
    return F.array_distinct(F.flatten(F.array(*levels)))


def sales_cube(gold: Gold) -> DataFrame:
    """Sales with every subtotal over order year, region, category and segment; null stands for all values.

    The few combinations in which an order or a customer occurs are gathered
    first. Each then counts once wherever it belongs, so that no task holds the
    orders and customers of all sixteen levels at a time.
    """
    sides = ["order_year", "region", "category", "segment"]
    lines = (gold.fact.join(gold.location.select("location_key", "region"), "location_key")
             .join(gold.product.select("product_key", "category"), "product_key")
             .join(gold.customer.select("customer_key", "segment", "customer_id"), "customer_key")
             .select(F.struct((F.col("order_date_key") / 10_000).cast("int").alias("order_year"), *sides[1:]).alias("side"),
                     "order_number", "customer_id", "sales", "profit"))

    def distinct(member: str, name: str) -> DataFrame:
        held = lines.where(F.col(member).isNotNull()).select(member, "side").distinct()
        held = held.groupBy(member).agg(F.collect_set("side").alias("held"))
        return held.select(F.explode(_levels(F.col("held"), sides)).alias("of")).groupBy("of").agg(F.count("*").alias(name))

    cells = lines.groupBy("side").agg(F.count("*").alias("lines"), F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
    totals = cells.withColumn("at", F.explode(_levels(F.array("side"), sides))).groupBy("at").agg(
        F.sum("lines").alias("lines"), F.sum("sales").cast(MONEY).alias("total_sales"), F.sum("profit").cast(MONEY).alias("total_profit"))
    for member, name in (("order_number", "orders"), ("customer_id", "customers")):
        totals = totals.join(distinct(member, name), F.col("at").eqNullSafe(F.col("of")), "left").drop("of")
    return totals.select(*[F.col("at")[c].alias(c) for c in sides], "lines", F.coalesce("orders", F.lit(0)).alias("orders"),
                         F.coalesce("customers", F.lit(0)).alias("customers"), "total_sales", "total_profit")


def customer_cohort_retention(gold: Gold) -> DataFrame:
    """Per month of a first order and month since, the customers who bought again and their sales."""
    month = _month_number(_order_date(gold.fact))
    active = (gold.fact.withColumn("month", month).join(gold.customer.select("customer_key", "customer_id"), "customer_key")
              .groupBy("customer_id", "month").agg(F.sum("sales").alias("sales")))
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    last = active.agg(F.max("month")).first()[0]
    grid = first.groupBy("cohort").agg(F.count("*").alias("customers")).withColumn(
        "since", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("cohort"))))
    bought = active.join(first, "customer_id").groupBy("cohort", (F.col("month") - F.col("cohort")).alias("since")).agg(
        F.count("*").alias("active"), F.sum("sales").alias("sales"))
    found = grid.join(bought, ["cohort", "since"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
    return found.select(
        _first_day(F.col("cohort")).alias("cohort_month"), F.col("since").cast("int").alias("months_since"), "customers",
        F.col("active").alias("active_customers"),
        ratio(F.col("active"), F.col("customers"), 2, multiplier=100).cast("decimal(9,2)").alias("retention_pct"),
        F.coalesce("sales", F.lit(0)).cast(MONEY).alias("sales"))


def _yearly_mean(month: Column, last: int, first: int) -> tuple[Column, float]:
    """The weight of a month in a mean over the whole years up to ``last``, and the weights' sum.

    A month after ``last``, or before the first whole year, weighs nothing.
    Less than a year of data counts as one year.
    """
    years = max(1, (last - first + 1) // 12)
    back = ((F.lit(last) - month) / 12).cast("int")
    weight = F.when((month <= last) & (back < years), F.pow(F.lit(YEAR_WEIGHT), back)).otherwise(0.0)
    return weight, sum(YEAR_WEIGHT**year for year in range(years))


def monthly_sales_forecast(gold: Gold) -> DataFrame:
    """Sales per sub-category and month: the last twelve months as forecast from before them, and the next twelve.

    A sub-category's yearly level is the mean of its earlier years, recent ones
    weighing more. It is spread over the months by the share that each calendar
    month has in the sales of all sub-categories, which varies less than its own.
    """
    group = ["category", "sub_category"]
    sales = (gold.fact.withColumn("m", _month_number(_order_date(gold.fact)))
             .join(gold.product.select("product_key", *group), "product_key")
             .groupBy(*group, "m").agg(F.sum("sales").alias("sales")))
    first, last = sales.agg(F.min("m"), F.max("m")).first()
    first, last = first or 0, last or 0
    parts = []
    for until in (last - 12, last):
        weight, years = _yearly_mean(F.col("m"), until, first)
        known = sales.withColumn("w", weight * F.col("sales").cast("double")).where("w > 0")
        level = known.groupBy(*group).agg((F.sum("w") / years).alias("level"))
        share = known.groupBy(F.pmod(F.col("m"), F.lit(12)).alias("season")).agg(F.sum("w").alias("part"))
        share = share.withColumn("part", F.col("part") / F.sum("part").over(Window.partitionBy(F.lit(1))))  # at most twelve rows
        grid = sales.select(*group).distinct().withColumn("m", F.explode(F.sequence(F.lit(until + 1), F.lit(until + 12))))
        grid = grid.withColumn("season", F.pmod(F.col("m"), F.lit(12)))
        parts.append(grid.join(level, group, "left").join(share, "season", "left"))
    found = parts[0].unionByName(parts[1]).join(sales, [*group, "m"], "left")
    return found.select(
        *group, _first_day(F.col("m")).alias("month"),
        F.when(F.col("m") <= last, F.coalesce("sales", F.lit(0))).cast(MONEY).alias("actual_sales"),
        F.coalesce(F.col("level") * F.col("part"), F.lit(0.0)).alias("forecast_sales"))


def customer_value_forecast(gold: Gold) -> DataFrame:
    """Each customer's sales of the last year, as forecast from before it, and those forecast for the next.

    The forecast is the mean of the earlier years, recent ones weighing more.
    """
    sales = (gold.fact.withColumn("m", _month_number(_order_date(gold.fact)))
             .join(gold.customer.select("customer_key", "customer_id"), "customer_key")
             .groupBy("customer_id", "m").agg(F.sum("sales").alias("sales")))
    first, last = sales.agg(F.min("m"), F.max("m")).first()
    first, last = first or 0, last or 0
    (before, years), (whole, all_years) = (_yearly_mean(F.col("m"), until, first) for until in (last - 12, last))
    amount = F.col("sales").cast("double")
    return sales.groupBy("customer_id").agg(
        F.sum(F.when(F.col("m") > last - 12, F.col("sales")).otherwise(0)).cast(MONEY).alias("last_year_sales"),
        F.when(F.min("m") <= last - 12, F.sum(before * amount) / years).alias("backtest_sales"),
        (F.sum(whole * amount) / all_years).alias("forecast_sales"))


def monthly_sales_restatements(records: DataFrame, bronze: DataFrame) -> DataFrame:
    """How each order month stood in silver at the end of every month in which records arrived.

    Each version adds itself in the month it became its line's latest and takes
    back the version before it; the figures are the sums up to a month.
    """
    arrival = F.trunc(utc_date(F.col("received_at")), "month")
    months = [row[0] for row in records.select(arrival.alias("at")).distinct().orderBy("at").collect()]  # calendar months
    line = F.when(all_pass(silver_plan.silver_rules()), F.struct(F.trunc("order_date", "month").alias("month"), "sales", "profit"))
    versions = bronze.select("bronze_id", F.trunc(utc_date(F.col("source_received_at")), "month").alias("at"), "row_id", line.alias("line"))
    after = latest_per_key(versions, ["row_id", "at"], "bronze_id").drop("bronze_id")
    both = with_neighbor(after, ["row_id"], ["at"], ["line"], "before_")
    moves = None
    for side, sign in (("line", 1), ("before_line", -1)):
        part = both.where(F.col(side).isNotNull()).select(
            "at", F.col(side)["month"].alias("order_month"), F.lit(sign).alias("n"),
            (F.col(side)["sales"] * sign).alias("sales"), (F.col(side)["profit"] * sign).alias("profit"))
        moves = part if moves is None else moves.unionByName(part)
    sums = moves.groupBy("order_month", "at").agg(*[F.sum(c).alias(c) for c in ("n", "sales", "profit")])
    grid = sums.select("order_month").distinct().withColumn("at", F.explode(F.array(*[F.lit(m) for m in months]).cast("array<date>")))
    so_far = Window.partitionBy("order_month").orderBy("at")  # one row per calendar month
    stood = grid.join(sums, ["order_month", "at"], "left").select(
        "at", "order_month", *[F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c) for c in ("n", "sales", "profit")])
    whole = Window.partitionBy("order_month").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stood = stood.withColumn("final", F.last(F.when(F.col("n") > 0, F.col("sales"))).over(whole)).where("n > 0")
    return stood.select(
        F.col("at").alias("report_month"), "order_month", F.col("n").alias("lines"),
        F.col("sales").cast(MONEY).alias("total_sales"), F.col("profit").cast(MONEY).alias("total_profit"),
        ratio(F.col("sales").cast("decimal(24,4)"), F.col("final").cast("decimal(24,4)"), 2, multiplier=100)
        .cast("decimal(38,2)").alias("complete_pct"))


def discount_breakeven(gold: Gold) -> DataFrame:
    """Per sub-category, how the margin falls with the discount, and the discount at which it reaches zero.

    The slope comes from differences between lines of the same product, weighted by sales.
    """
    group = ["category", "sub_category"]
    lines = gold.fact.join(gold.product.select("product_key", "product_id", *group), "product_key")
    discount, sales, profit = (F.col(c).cast("double") for c in ("discount", "sales", "profit"))
    product = lines.groupBy(*group, "product_id").agg(
        F.count("*").alias("n"), F.sum(sales).alias("w"), F.sum(sales * discount).alias("wd"), F.sum(profit).alias("wm"),
        F.sum(sales * discount * discount).alias("wdd"), F.sum(profit * discount).alias("wdm"),
        (F.min("discount") < F.max("discount")).alias("varies"))
    both = F.when(F.col("varies"), F.col("wdm") - F.col("wd") * F.col("wm") / F.col("w"))
    spread = F.when(F.col("varies"), F.col("wdd") - F.col("wd") * F.col("wd") / F.col("w"))
    found = product.groupBy(*group).agg(
        F.sum("n").alias("lines"), (F.sum("wd") / F.sum("w")).alias("avg_discount"), (F.sum("wm") / F.sum("w")).alias("margin"),
        (F.sum(both) / F.sum(spread)).alias("margin_slope"))
    even = F.col("avg_discount") - F.col("margin") / F.when(F.col("margin_slope") != 0, F.col("margin_slope"))
    return found.withColumn("breakeven_discount", even)


def quarantine_by_file(files: DataFrame, typed: DataFrame, ragged: DataFrame) -> DataFrame:
    """Per delivered file the records set aside, and the columns that failed, in the order of the business columns.

    ``typed`` are typed records with their failed columns, ``ragged`` those with a wrong field count.
    """
    columns = F.array(*[F.lit(c) for c in BUSINESS_COLUMNS])
    failed = typed.groupBy("file_name").agg(
        F.count("*").alias("typed"), F.count_if(F.size(TYPED_FLAG) > 0).alias("untypable"),
        F.array_distinct(F.flatten(F.collect_set(TYPED_FLAG))).alias("failed"))
    wrong = ragged.groupBy("file_name").agg(F.count("*").alias("wrong_field_count"))
    found = files.select("file_name").distinct().join(failed, "file_name", "left").join(wrong, "file_name", "left")
    found = found.na.fill(0, ["typed", "untypable", "wrong_field_count"])
    return found.select(
        "file_name", (F.col("typed") + F.col("wrong_field_count")).alias("records"), "wrong_field_count", "untypable",
        F.array_intersect(columns, F.coalesce("failed", F.array().cast("array<string>"))).alias("failed_columns"))

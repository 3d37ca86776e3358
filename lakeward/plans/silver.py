"""Silver: one valid, trimmed and enriched row per order line.

The latest bronze version of each line is checked against the rules on its
untrimmed values; a failing latest version removes the line. Kept rows are
trimmed and enriched with margin, calendar parts, shipping delay and a loss flag.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.functions.arithmetic import ratio
from lakeward.functions.text import in_domain, trim_spaces
from lakeward.operators.rules import Rule, all_pass, count_violations, failed_rule_names, not_null
from lakeward.operators.versions import latest_per_key
from lakeward.schemas import BUSINESS_COLUMNS, DOMAINS, SILVER_COLUMNS, TEXT_COLUMNS

# Columns that must be present for a line to enter silver, in column order.
REQUIRED_COLUMNS = ["order_id", "order_date", "ship_date", "customer_id", "customer_name", "country",
                    "city", "state", "region", "product_id", "sub_category", "product_name", "profit"]
# Margins from here on round to 100000, which decimal(9,4) can't hold.
MARGIN_LIMIT = Decimal("99999.99995")
# The longest shipping delay in days that a smallint holds; a line with a longer one fails its ship date rule.
DELAY_LIMIT = 32767


def silver_rules(ignore_case: bool = False) -> list[Rule]:
    """The silver rules in reporting order; nulls fail."""
    rules = [not_null(c) for c in REQUIRED_COLUMNS]
    rules.append(Rule("ship_after_order", F.datediff("ship_date", "order_date").between(0, DELAY_LIMIT),
                      ("ship_date", "order_date")))
    for column, name in (("ship_mode", "ship_mode_domain"), ("segment", "segment_domain"),
                         ("category", "category_domain")):
        rules.append(Rule(name, in_domain(F.col(column), DOMAINS[column], ignore_case)))
    rules.append(Rule("quantity_positive", F.col("quantity") > 0))
    rules.append(Rule("sales_positive", F.col("sales") > 0))
    rules.append(Rule("discount_range", F.col("discount").between(0, 1)))
    rules.append(Rule("margin_fits", F.abs(F.col("profit")) < F.abs(F.col("sales")) * F.lit(MARGIN_LIMIT),
                      ("profit",)))
    return rules


# Rule names in reporting order (the order of ``silver_rules``).
RULE_NAMES = [*[f"not_null_{c}" for c in REQUIRED_COLUMNS], "ship_after_order", "ship_mode_domain",
              "segment_domain", "category_domain", "quantity_positive", "sales_positive", "discount_range",
              "margin_fits"]


def latest_versions(bronze: DataFrame, joined: bool = False) -> DataFrame:
    """The highest-``bronze_id`` row of every row_id, rules not applied; ``joined`` if it comes from a join on row_id."""
    return latest_per_key(bronze.select("bronze_id", *BUSINESS_COLUMNS), "row_id", "bronze_id", joined)


def enrich(df: DataFrame, load_time: dt.datetime | None) -> DataFrame:
    """Trim the text columns and add the derived silver columns."""
    trimmed = {c: trim_spaces(F.col(c)) for c in TEXT_COLUMNS}
    derived: dict[str, Column] = {
        "profit_margin": ratio(F.col("profit"), F.col("sales"), 4).cast("decimal(9,4)"),
        "order_year": F.year("order_date").cast("smallint"),
        "order_month": F.month("order_date").cast("tinyint"),
        "shipping_delay_days": F.datediff("ship_date", "order_date").cast("smallint"),
        "is_loss_making": F.col("profit") < 0,
        "dwh_create_date": (F.lit(load_time) if load_time else F.current_timestamp()).cast("timestamp"),
    }
    return df.withColumns(trimmed).withColumns(derived).select(*SILVER_COLUMNS)


def refine(latest: DataFrame, load_time: dt.datetime | None = None, ignore_case: bool = False) -> DataFrame:
    """Silver rows from latest versions: rules on untrimmed values, then trim and enrich."""
    kept = latest.where(all_pass(silver_rules(ignore_case)))
    return enrich(kept, load_time)


def rejects(latest: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Latest versions failing a rule, with every failed rule name."""
    rules = silver_rules(ignore_case)
    return latest.where(~all_pass(rules)).select(
        "row_id", "bronze_id", failed_rule_names(rules).alias("failed_rules"))


def constraint_checks() -> list[tuple[str, Column]]:
    """Silver table constraints other than key uniqueness: true marks a violation."""
    checks: list[tuple[str, Column]] = [
        (f"not_null_{c}", F.col(c).isNull()) for c in BUSINESS_COLUMNS if c != "postal_code"]
    checks += [
        ("check_ship_date", F.col("ship_date") < F.col("order_date")),
        ("check_ship_mode", ~F.col("ship_mode").isin(DOMAINS["ship_mode"])),
        ("check_segment", ~F.col("segment").isin(DOMAINS["segment"])),
        ("check_category", ~F.col("category").isin(DOMAINS["category"])),
        ("check_quantity", ~(F.col("quantity") > 0)),
        ("check_sales", ~(F.col("sales") > 0)),
        ("check_discount", ~F.col("discount").between(0, 1)),
    ]
    return checks


def check_constraints(candidate: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Violations per constraint of a candidate silver: 28 rows, all zero when it is valid.

    ``unique_row_id`` counts rows whose row_id is null or occurs more than once.
    With ``ignore_case`` the domain checks accept any letter case.
    """
    checks = constraint_checks()
    if ignore_case:
        checks = [(n, ~in_domain(F.col(n.removeprefix("check_")), DOMAINS[n.removeprefix("check_")], True))
                  if n in ("check_ship_mode", "check_segment", "check_category") else (n, c)
                  for n, c in checks]
    dup = (candidate.groupBy("row_id").agg(F.count(F.lit(1)).alias("__n"))
           .agg(F.coalesce(F.sum(F.when(F.col("row_id").isNull() | (F.col("__n") > 1), F.col("__n"))), F.lit(0))
                .cast("long").alias("violations"))
           .select(F.lit("unique_row_id").alias("constraint_name"), "violations"))
    return dup.unionByName(count_violations(candidate, checks))

"""The feed's history: version timelines, silver at a past moment, change feeds and replays.

Bronze keeps every stored version with the file whose load appended it, so any
past state of silver is the latest version per line among the files loaded by
then. Replays that report a figure after every file (silver size, dimension
members) are computed from the moments each version became or stopped being a
line's latest, so they need no loop over files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.functions.calendar import utc_date
from lakeward.functions.text import rtrim_spaces
from lakeward.operators.ordinal import running_totals, with_neighbor, with_ordinal
from lakeward.operators.rules import all_pass
from lakeward.plans import silver as silver_plan
from lakeward.plans.bronze import LOAD_ORDER
from lakeward.schemas import (BUSINESS_COLUMNS, DIM_CUSTOMER_ATTRS, DIM_LOCATION_ATTRS, DIM_PRODUCT_ATTRS,
                              SILVER_COLUMNS, TEXT_COLUMNS)

SILVER_STATE_COLUMNS = [c for c in SILVER_COLUMNS if c != "dwh_create_date"]


def row_version_timeline(bronze: DataFrame) -> DataFrame:
    """Validity interval of every stored version: from its file's arrival to the next version's.

    Neighbouring versions are found by position in the global (row_id, bronze_id)
    order, and version numbers from each line's first position, so a line with
    very many versions is still spread over many tasks.
    """
    versions = bronze.select("row_id", "bronze_id", "source_file", "source_received_at")
    numbered = with_ordinal(versions, ["row_id", "bronze_id"], "__pos")
    firsts = numbered.groupBy("row_id").agg(F.min("__pos").alias("__first"))
    nxt = numbered.select((F.col("__pos") - 1).alias("__pos"), F.col("row_id").alias("__next_row"),
                          F.col("source_received_at").alias("__next_at"))
    joined = numbered.join(firsts, "row_id").join(nxt, "__pos", "left")
    has_next = F.col("__next_row").eqNullSafe(F.col("row_id"))
    return joined.select(
        "row_id", "bronze_id", (F.col("__pos") - F.col("__first") + 1).cast("int").alias("version_no"),
        F.col("source_file").alias("file_name"), F.col("source_received_at").alias("valid_from"),
        F.when(has_next, F.col("__next_at")).alias("valid_to"), (~has_next).alias("is_current"))


def bronze_as_of(bronze: DataFrame, moment: dt.datetime) -> DataFrame:
    """Bronze as it stood when only files received at or before ``moment`` were loaded.

    A moment without a time zone is taken as UTC.
    """
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    micros = (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return bronze.where(F.unix_micros(F.col("source_received_at")) <= F.lit(micros))


def silver_as_of(bronze: DataFrame, moment: dt.datetime) -> DataFrame:
    """Silver rows (without load time) for the files received at or before ``moment``."""
    latest = silver_plan.latest_versions(bronze_as_of(bronze, moment))
    return silver_plan.refine(latest).select(*SILVER_STATE_COLUMNS)


def silver_change_feed(bronze: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Inserted, updated and deleted lines between silver at ``start`` and at ``end``."""
    cols = [c for c in SILVER_STATE_COLUMNS if c != "row_id"]
    old = silver_as_of(bronze, start).select("row_id", F.struct(*cols).alias("__old"))
    new = silver_as_of(bronze, end).select("row_id", F.struct(*cols).alias("__new"))
    both = old.join(new, "row_id", "full_outer")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"__old.{c}").eqNullSafe(F.col(f"__new.{c}")), F.lit(c)) for c in cols]))
    kind = (F.when(F.col("__old").isNull(), F.lit("insert")).when(F.col("__new").isNull(), F.lit("delete"))
            .otherwise(F.lit("update")))
    out = both.select("row_id", kind.alias("change_type"),
                      F.when(F.col("__old").isNotNull() & F.col("__new").isNotNull(), changed)
                      .otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    return out.where((F.col("change_type") != "update") | (F.size("changed_columns") > 0))


def _comparable(c: str, prefix: str = "") -> Column:
    col = F.col(f"{prefix}{c}")
    return rtrim_spaces(col) if c in TEXT_COLUMNS else col


def measure_corrections(bronze: DataFrame) -> DataFrame:
    """Each non-first version with the columns changed since the previous one and measure deltas.

    A change of quantity that an int can't hold is null.
    """
    versions = bronze.select("bronze_id", *BUSINESS_COLUMNS).withColumn("__v", F.struct("bronze_id", *BUSINESS_COLUMNS))
    prev = with_neighbor(versions, ["row_id"], ["bronze_id"], ["__v"], "__prev")
    prev = prev.withColumnRenamed("__prev__v", "__p").where(F.col("__p").isNotNull())
    changed = F.array_compact(F.array(*[
        F.when(~_comparable(c).eqNullSafe(_comparable(c, "__p.")), F.lit(c)) for c in BUSINESS_COLUMNS]))
    return prev.select(
        "row_id", "bronze_id", F.col("__p.bronze_id").alias("previous_bronze_id"), changed.alias("changed_columns"),
        (F.col("sales") - F.col("__p.sales")).cast("decimal(19,4)").alias("sales_change"),
        (F.col("quantity").cast("long") - F.col("__p.quantity")).try_cast("int").alias("quantity_change"),
        (F.col("profit") - F.col("__p.profit")).cast("decimal(19,4)").alias("profit_change"))


def late_arrivals(silver: DataFrame, bronze: DataFrame, threshold_days: int = 28) -> DataFrame:
    """Silver lines first delivered more than ``threshold_days`` after their order date."""
    first = bronze.groupBy("row_id").agg(F.min("source_received_at").alias("first_received_at"))
    joined = silver.select("row_id", "order_date").join(first, "row_id")
    lag_days = F.datediff(utc_date(F.col("first_received_at")), F.col("order_date"))
    return joined.select("row_id", "order_date", "first_received_at", lag_days.alias("lag_days")).where(
        F.col("lag_days") > threshold_days)


def versions_after_files(bronze: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Per line and appending file, the version that is the line's latest after that file's load.

    Adds ``valid``: the version passes every silver rule.
    """
    per_file = bronze.groupBy("row_id", "source_received_at", "source_file").agg(
        F.max(F.struct("bronze_id", *[c for c in BUSINESS_COLUMNS if c != "row_id"])).alias("__v"))
    per_file = per_file.select("row_id", "source_received_at", "source_file", "__v.*")
    return per_file.withColumn("valid", all_pass(silver_plan.silver_rules(ignore_case)))


def effective_versions(bronze: DataFrame, ignore_case: bool = False) -> DataFrame:
    """``versions_after_files`` with ``__prev_*`` values of the version that each one replaced.

    A replay can so add the new version and remove the old one.
    """
    return with_neighbor(versions_after_files(bronze, ignore_case), ["row_id"], ["source_received_at", "source_file"],
                         ["valid", "sales", "profit"], "__prev_")


def file_deltas(versions: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Per appending file, the change it makes to silver's row count, sales and profit.

    Each effective version adds itself if valid and removes the version it
    replaced if that one was valid.
    """
    eff = effective_versions(versions, ignore_case)
    zero = F.lit(0).cast("decimal(18,4)")
    was_valid = F.coalesce(F.col("__prev_valid"), F.lit(False))
    delta_rows = F.when(F.col("valid"), 1).otherwise(0) - F.when(was_valid, 1).otherwise(0)
    delta_sales = (F.when(F.col("valid"), F.col("sales")).otherwise(zero)
                   - F.when(was_valid, F.col("__prev_sales")).otherwise(zero))
    delta_profit = (F.when(F.col("valid"), F.col("profit")).otherwise(zero)
                    - F.when(was_valid, F.col("__prev_profit")).otherwise(zero))
    return eff.groupBy(F.col("source_file").alias("file_name")).agg(
        F.sum(delta_rows).cast("long").alias("d_rows"), F.sum(delta_sales).cast("decimal(28,4)").alias("d_sales"),
        F.sum(delta_profit).cast("decimal(28,4)").alias("d_profit"))


def accumulate(files: DataFrame, deltas: DataFrame, rows_before: int = 0,
               sales_before: object = None, profit_before: object = None) -> DataFrame:
    """Silver size and totals after each of ``files`` in load order, from per-file changes."""
    zero = F.lit(0).cast("decimal(28,4)")
    all_files = files.select("file_name", "received_at").join(deltas, "file_name", "left").select(
        "file_name", "received_at", F.coalesce("d_rows", F.lit(0).cast("long")).alias("d_rows"),
        F.coalesce("d_sales", zero).alias("d_sales"), F.coalesce("d_profit", zero).alias("d_profit"))
    run = running_totals(all_files, LOAD_ORDER, ["d_rows", "d_sales", "d_profit"])
    rows = F.col("d_rows_running") + F.lit(rows_before)
    sales = F.col("d_sales_running") + F.lit(sales_before or 0).cast("decimal(28,4)")
    profit = F.col("d_profit_running") + F.lit(profit_before or 0).cast("decimal(28,4)")
    return run.select("file_name", "received_at", rows.cast("long").alias("silver_rows"),
                      F.when(rows > 0, sales).cast("decimal(28,4)").alias("total_sales"),
                      F.when(rows > 0, profit).cast("decimal(28,4)").alias("total_profit"))


def silver_growth_by_file(bronze: DataFrame, files: DataFrame) -> DataFrame:
    """Silver row count and totals after each file's load, replaying the feed in load order.

    ``files`` lists every extract file with its ``received_at``; the per-file changes
    are accumulated with a distributed prefix sum.
    """
    return accumulate(files, file_deltas(bronze))


def new_members(bronze: DataFrame, attributes: list[str], key: str, stored: DataFrame | None = None,
                ignore_case: bool = False) -> DataFrame:
    """Members that the files of ``bronze`` bring to silver and ``stored`` lacks, with keys after its largest one.

    A member first appears with the first version that is valid and its line's
    latest after a file, trimmed as silver stores it. Members that one file
    brings are numbered by their attributes, so grouping files into loads
    differently changes no key.
    """
    valid = versions_after_files(bronze, ignore_case).where(F.col("valid"))
    attrs = [F.trim(F.col(a)).alias(a) if a in TEXT_COLUMNS else F.col(a) for a in attributes]
    firsts = (valid.select(*attrs, F.struct("source_received_at", "source_file").alias("__at"))
              .groupBy(*attributes).agg(F.min("__at").alias("__at")))
    firsts = firsts.select(*attributes, F.col("__at.source_received_at").alias("__received"),
                           F.col("__at.source_file").alias("first_file"))
    offset = 0
    if stored is not None:
        known = stored.select(*[F.col(a).alias(f"__s_{a}") for a in attributes])
        firsts = firsts.join(known, [firsts[a].eqNullSafe(known[f"__s_{a}"]) for a in attributes], "left_anti")
        offset = stored.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    numbered = with_ordinal(firsts, ["__received", "first_file", *attributes], "__k")
    return numbered.select((F.col("__k") + F.lit(offset)).alias(key), *attributes, "first_file")


def stable_dimension(bronze: DataFrame, attributes: list[str], key: str, stored: DataFrame | None = None,
                     ignore_case: bool = False) -> DataFrame:
    """A dimension whose keys never change: ``stored``, if given, and its new members (see ``new_members``)."""
    added = new_members(bronze, attributes, key, stored, ignore_case)
    return added if stored is None else stored.select(key, *attributes, "first_file").unionByName(added)


def stable_customer_dimension(bronze: DataFrame) -> DataFrame:
    return stable_dimension(bronze, DIM_CUSTOMER_ATTRS, "customer_key")


def stable_product_dimension(bronze: DataFrame) -> DataFrame:
    return stable_dimension(bronze, DIM_PRODUCT_ATTRS, "product_key")


def stable_location_dimension(bronze: DataFrame) -> DataFrame:
    return stable_dimension(bronze, DIM_LOCATION_ATTRS, "location_key")

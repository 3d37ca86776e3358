"""Bronze: the append-only history of distinct row versions.

A record's version is new when no record of an earlier-loaded file holds an equal
version (see ``lakeward.operators.versions``). That makes bronze the first delivery
of every version in load order (received_at, then file_name), which is computed in
one aggregation however many files there are, and gives the same rows whether
files are loaded one by one or all together. ``bronze_id`` numbers the versions
by load order, then by row_id and the other typed columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.operators.ordinal import with_ordinal
from lakeward.operators.versions import (
    deal_out,
    first_versions,
    new_versions,
    short_digest,
    tasks_for,
    version_digest,
    version_key,
)
from lakeward.schemas import BRONZE_COLUMNS, BUSINESS_COLUMNS, TEXT_COLUMNS

LOAD_ORDER = ["received_at", "file_name"]
ARRIVAL = [*LOAD_ORDER, "record_no"]
BRONZE_ORDER = [*LOAD_ORDER, *BUSINESS_COLUMNS]


def stored_versions(typed: DataFrame) -> DataFrame:
    """The first record of every distinct version across all files, in load order."""
    return first_versions(typed, BUSINESS_COLUMNS, TEXT_COLUMNS, ARRIVAL)


def _bronze_rows(versions: DataFrame, bronze_id: Column, load_time: dt.datetime, keep: Sequence[str] = ()) -> DataFrame:
    return versions.select(
        bronze_id.alias("bronze_id"),
        *BUSINESS_COLUMNS,
        F.lit(load_time).cast("timestamp").alias("bronze_load_date"),
        F.col("file_name").alias("source_file"),
        F.col("received_at").alias("source_received_at"),
        *keep,
    )


def number_versions(versions: DataFrame, load_time: dt.datetime, after: int = 0) -> DataFrame:
    """Give versions consecutive ids after ``after`` and stamp the load time.

    Keeps the appending file as ``source_file`` and ``source_received_at``.
    """
    numbered = with_ordinal(versions, BRONZE_ORDER, "__id", spread_by=len(LOAD_ORDER) + 1)
    return _bronze_rows(numbered, F.col("__id") + F.lit(after), load_time)


def build_bronze(typed: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Bronze over every typed record: first versions, numbered from 1."""
    return number_versions(stored_versions(typed), load_time)


def _ids_of_lines(typed: DataFrame, tasks: int | None) -> DataFrame:
    """Per line, the ascending ids of its versions, found without their values.

    Versions that a line gets from one file have neighbouring ids, so it does not
    matter here which of them is which.
    """
    version = short_digest(version_key(typed, BUSINESS_COLUMNS[1:], TEXT_COLUMNS))
    seen = deal_out(typed.select("row_id", version.alias("__version"), *LOAD_ORDER), "row_id", tasks)
    firsts = seen.groupBy("row_id", "__version").agg(F.min(F.struct(*LOAD_ORDER)).alias("__first"))
    numbered = with_ordinal(firsts.select("row_id", "__first.*"), [*LOAD_ORDER, "row_id"], "__id")
    return deal_out(numbered.select("row_id", "__id"), "row_id", tasks).groupBy("row_id").agg(
        F.sort_array(F.collect_list("__id")).alias("__ids"))


def build_marked_bronze(typed: DataFrame, load_time: dt.datetime) -> DataFrame:
    """``build_bronze`` with ``is_latest``, true for the version of each line that is stored last.

    Whole records are shuffled once, by line. Only their places in the load order
    are sorted across lines, and the ids come back to the lines: the n-th version
    of a line has the n-th of its ids.
    """
    tasks = tasks_for(typed)
    line = Window.partitionBy("row_id").orderBy(*BRONZE_ORDER)
    versions = first_versions(typed, BUSINESS_COLUMNS, TEXT_COLUMNS, ARRIVAL, tasks=tasks)
    placed = versions.withColumn("__nth", F.row_number().over(line)).join(_ids_of_lines(typed, tasks), "row_id")
    return _bronze_rows(placed.withColumn("is_latest", F.col("__nth") == F.size("__ids")),
                        F.col("__ids")[F.col("__nth") - 1], load_time, ["is_latest"])


def new_versions_for_file(typed: DataFrame, file_name: str) -> DataFrame:
    """Typed versions of one file that no earlier-loaded file holds.

    History is every typed record of files ahead of ``file_name`` in load order,
    narrowed first to the lines the file holds.
    """
    target = typed.where(F.col("file_name") == file_name)
    first = target.select("received_at").first()
    if first is None:
        return target.select(*BUSINESS_COLUMNS)
    earlier = typed.where(loaded_before(first["received_at"], file_name))
    return new_versions(target, earlier, BUSINESS_COLUMNS, TEXT_COLUMNS, ARRIVAL).select(*BUSINESS_COLUMNS)


def first_failure(staged_typed: DataFrame):
    """(received_at, file_name, record_no) of the first untypable record in load order, or None."""
    row = (staged_typed.where(F.size("__failed_columns") > 0)
           .agg(F.min(F.struct(*ARRIVAL)).alias("stop")).first())
    return None if row is None or row["stop"] is None else row["stop"]


def loaded_before(received_at: dt.datetime, file_name: str):
    """Rows of files ahead of (received_at, file_name) in load order."""
    at = F.lit(received_at).cast("timestamp")
    return (F.col("received_at") < at) | ((F.col("received_at") == at) & (F.col("file_name") < F.lit(file_name)))


def compare_latest_versions(typed: DataFrame) -> DataFrame:
    """Versions stored when records are compared with their line's latest stored version.

    A file's record is new when its line has no stored version yet or differs from
    the latest one stored before the file; equal records of one file give one row.
    The latest version after a file is its last version in bronze order (state 1),
    or the one before that if the last was the latest already (state 2).
    Against the file before it, a file of a line either sets state 1 whatever the
    state was, keeps the state, or swaps it. The state is so the parity of the
    swaps since the last file that set it. Records are shuffled once, by line;
    running windows over a line's records, in which small numbers stand for its
    versions, do the rest.
    """
    per_file = first_versions(typed, ["file_name", *BUSINESS_COLUMNS], TEXT_COLUMNS, ["received_at", "record_no"],
                              key="row_id")
    same = Window.partitionBy("row_id").orderBy(*version_key(per_file, BUSINESS_COLUMNS[1:], TEXT_COLUMNS))
    line = Window.partitionBy("row_id").orderBy(*LOAD_ORDER, *BUSINESS_COLUMNS[1:])
    before = line.rowsBetween(Window.unboundedPreceding, -1)
    so_far = line.rowsBetween(Window.unboundedPreceding, 0)
    file = F.struct(*LOAD_ORDER)
    rows = per_file.withColumn("__v", F.dense_rank().over(same))
    # A file's last record of a line stands for the file; the last two versions are the candidates.
    rows = rows.withColumns({
        "__ends": ~F.lead(file).over(line).eqNullSafe(file),
        "__m2": F.when(F.lag(file).over(line).eqNullSafe(file), F.lag("__v").over(line)),
    })
    rows = rows.withColumn("__p", F.last(F.when(F.col("__ends"), F.struct("__v", "__m2")), ignorenulls=True).over(before))
    two = F.col("__ends") & F.col("__m2").isNotNull()
    swaps = two & F.coalesce(F.col("__v") == F.col("__p.__v"), F.lit(False))
    keeps = two & F.coalesce(F.col("__v") == F.col("__p.__m2"), F.lit(False))
    rows = rows.withColumns({"__sets": F.col("__ends") & ~swaps & ~keeps, "__swaps": F.sum(swaps.cast("int")).over(so_far)})
    base = F.max(F.when(F.col("__sets"), F.col("__swaps"))).over(so_far)
    rows = rows.withColumn("__odd", (F.col("__swaps") - base) % 2 == 1)
    latest = F.when(F.col("__ends"), F.when(F.col("__odd"), F.col("__m2")).otherwise(F.col("__v")))
    rows = rows.withColumn("__latest", latest)
    rows = rows.withColumn("__prev", F.last("__latest", ignorenulls=True).over(before))
    new = rows.where(F.col("__prev").isNull() | (F.col("__v") != F.col("__prev")))
    return new.select(*LOAD_ORDER, "record_no", *BUSINESS_COLUMNS)


def batch_load_summary(typed_all: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per extract file: records split into quarantined, already stored, appended and in-file repeats.

    Records are first counted per (file, version), so copies collapse map-side;
    each version meets its first delivery in bronze through a join on its digest,
    which adaptive execution splits if one version is hot.
    """
    files = typed_all.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("records"),
        F.count_if(F.size("__failed_columns") > 0).alias("quarantined"))
    typed = typed_all.where(F.size("__failed_columns") == 0)
    per_version = (typed.select("file_name", version_digest(typed, BUSINESS_COLUMNS, TEXT_COLUMNS).alias("__v"))
                   .groupBy("file_name", "__v").agg(F.count(F.lit(1)).alias("__n")))
    firsts = bronze.select(F.col("source_file").alias("__first_file"),
                           version_digest(bronze, BUSINESS_COLUMNS, TEXT_COLUMNS).alias("__v"))
    joined = per_version.join(firsts, "__v")
    is_new = F.col("__first_file") == F.col("file_name")
    counts = joined.groupBy("file_name").agg(
        F.sum(F.when(~is_new, F.col("__n")).otherwise(0)).alias("already_stored"),
        F.count_if(is_new).alias("appended"),
        F.sum(F.when(is_new, F.col("__n") - 1).otherwise(0)).alias("in_file_repeats"))
    line_first = bronze.groupBy("row_id").agg(F.min(F.struct("source_received_at", "source_file")).alias("__f"))
    kinds = bronze.select("row_id", "source_file").join(line_first, "row_id")
    first_of_line = F.col("__f.source_file") == F.col("source_file")
    ids = kinds.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count_distinct(F.when(first_of_line, F.col("row_id"))).alias("new_row_ids"),
        F.count_distinct(F.when(~first_of_line, F.col("row_id"))).alias("changed_row_ids"))
    out = files.join(counts, "file_name", "left").join(ids, "file_name", "left")
    zero = F.lit(0).cast("long")
    return out.select("file_name", "received_at", F.col("records").cast("long"),
                      F.col("quarantined").cast("long"),
                      *[F.coalesce(F.col(c).cast("long"), zero).alias(c) for c in
                        ["already_stored", "appended", "in_file_repeats", "new_row_ids", "changed_row_ids"]])

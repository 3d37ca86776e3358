"""Stored warehouse layers with restartable, logged loads.

Parquet has no transactions, so every write goes to a new folder and becomes
visible only when a row is appended to the store's commit log:

* bronze is append-only: each load writes its new versions to a fresh folder
  and commits the folder together with the files it loaded, so a stopped run
  resumes after the last committed file and a retried load never stores twice;
* silver and gold are replaced whole: the new version is written, its
  constraints are checked, and only then is it committed, so a failed refresh
  leaves the previous version readable;
* the load log and quarantine are appended the same way.

Files are loaded in order of arrival (received_at, then file_name). A run may
take any number of pending files at once: bronze keeps the first delivery of each
version, which does not depend on how files are grouped into runs.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.operators.versions import first_versions, new_versions
from lakeward.plans import bronze as bronze_plan
from lakeward.plans import history
from lakeward.plans import silver as silver_plan
from lakeward.plans.gold import build_gold, dim_date, fact_sales
from lakeward.plans.staging import TYPED_FLAG, type_records
from lakeward.schemas import (
    BRONZE_LINEAGE_COLUMNS, BUSINESS_COLUMNS, DIM_CUSTOMER_ATTRS, DIM_LOCATION_ATTRS, DIM_PRODUCT_ATTRS,
    TEXT_COLUMNS,
)

LAYERS = ("staging", "bronze", "silver", "gold")

COMMIT_FIELDS = [
    T.StructField("table", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("files", T.ArrayType(T.StringType())),
    T.StructField("rows", T.LongType()), T.StructField("batch", T.StringType()),
    T.StructField("committed_at", T.TimestampType()), T.StructField("part", T.LongType()),
]
# Each commit is written to its own ``commit=<id>`` folder, so concurrent writers never
# share an output folder; the folder name comes back as the ``commit`` column.
COMMIT_SCHEMA = T.StructType([*COMMIT_FIELDS, T.StructField("commit", T.StringType())])
COMMIT_ROW_SCHEMA = T.StructType(COMMIT_FIELDS)

LOG_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("layer", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("seconds", T.DoubleType()), T.StructField("error", T.StringType()),
])


@dataclass
class Written:
    """A folder written for a table but not yet committed.

    ``kind`` is ``append``, ``replace`` (the whole table), ``base_part`` (one part of a
    whole-table version written in parts) or ``part`` (a new version of one part).
    """

    table: str
    kind: str
    path: str
    rows: int
    files: list[str]
    part: int | None = None


def log_rows(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in LOG_SCHEMA.fields])


class LoadError(RuntimeError):
    """A layer load failed; earlier data stays as it was."""


def _now() -> dt.datetime:
    """The current time as an aware UTC datetime (Spark converts it without the local zone)."""
    return dt.datetime.now(dt.timezone.utc)


class WarehouseStore:
    """Layer tables under one root folder, made visible through an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "lakeward"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._commit_path = f"{self.root}/_commits"
        self._cached_log: list | None = None

    # -- namespaces --------------------------------------------------------------

    def init_namespaces(self, reset: bool = False) -> list[str]:
        """Create the four layer namespaces (catalog databases) if absent; drop them first on ``reset``."""
        names = []
        for layer in LAYERS:
            name = f"{self.prefix}_{layer}"
            if reset:
                self.spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{self.root}/{layer}'")
            names.append(name)
        return names

    def define_table(self, table: str, schema: T.StructType, replace: bool = False) -> DataFrame:
        """Create ``table`` empty with a declared schema, unless it exists (or ``replace``)."""
        current = self.read(table)
        if current is not None and not replace:
            return current
        return self.replace(table, self.spark.createDataFrame([], schema))

    # -- commit log ---------------------------------------------------------------

    def ensure_commit_log(self) -> str:
        """Create the (empty) commit log if it does not exist yet; return its folder."""
        try:
            self.spark.read.schema(COMMIT_SCHEMA).parquet(self._commit_path).limit(0).collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            (self.spark.createDataFrame([], COMMIT_ROW_SCHEMA).coalesce(1).write
             .parquet(f"{self._commit_path}/commit=0-{uuid.uuid4().hex}"))
        return self._commit_path

    def commit_log(self) -> DataFrame:
        """The commit log as a table (empty before the first commit)."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self._commit_path)
        except Exception as exc:  # the log does not exist before the first commit
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], COMMIT_SCHEMA)
            raise

    def commits(self, table: str | None = None) -> list:
        """Commit rows without their file lists, oldest first: one per committed write.

        The rows are read once and kept until this store commits again or
        ``refresh`` is called; writers working at the same time use their own store
        objects and refresh at the start of each unit of work.
        """
        if self._cached_log is None:
            rows = self.commit_log().select("table", "kind", "path", "files", "rows", "batch", "committed_at",
                                            "part").collect()
            self._cached_log = sorted(rows, key=lambda r: (r["committed_at"], r["batch"] or ""))
        return [r for r in self._cached_log if table is None or r["table"] == table]

    def refresh(self) -> None:
        """Forget the cached commit log, to see commits made by other writers."""
        self._cached_log = None

    def _new_folder(self, table: str) -> str:
        return f"{self.root}/{table}/v-{_now():%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"

    def appended_paths(self, table: str) -> list[str]:
        return [r["path"] for r in self.commits(table) if r["kind"] == "append"]

    def current_path(self, table: str) -> str | None:
        replaced = [r["path"] for r in self.commits(table) if r["kind"] == "replace"]
        return replaced[-1] if replaced else None

    def current_parts(self, table: str) -> dict[int, str] | None:
        """Part number to folder of a table stored in parts, or None if its current version is whole.

        The latest whole-table version sets the parts; later part commits replace
        single parts (an empty path is a part with no rows).
        """
        parts: dict[int, str] | None = None
        base_batch = None
        for r in self.commits(table):
            if r["kind"] == "replace":
                parts, base_batch = None, None
            elif r["kind"] == "base_part":
                if r["batch"] != base_batch:
                    parts, base_batch = {}, r["batch"]
                parts[r["part"]] = r["path"]
            elif r["kind"] == "part" and parts is not None:
                parts[r["part"]] = r["path"]
        return parts

    def loaded_files(self, table: str = "bronze") -> DataFrame:
        """Names of the files whose load into ``table`` is committed.

        Each commit of ``table`` names the folder listing the files it loaded.
        """
        lists = [p for r in self.commits(table) for p in r["files"]]
        if not lists:
            return self.spark.createDataFrame([], "file_name string")
        return self.spark.read.schema("file_name string").parquet(*lists)

    # -- reads and writes ---------------------------------------------------------

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The committed content of ``table``, or None if it has never been written."""
        paths = self.appended_paths(table)
        parts = self.current_parts(table)
        if not paths and parts is not None:
            paths = [p for p in parts.values() if p]
            if not paths:
                return self.spark.createDataFrame([], schema) if schema is not None else None
        if not paths:
            current = self.current_path(table)
            paths = [current] if current else []
        if not paths:
            return None
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*paths)

    def write(self, table: str, df: DataFrame, kind: str = "append",
              files: DataFrame | None = None) -> Written:
        """Write ``df`` to a new folder of ``table`` without making it visible yet.

        ``files`` (a ``file_name`` column) is written beside it, so that the rows and
        the record of the files they came from are committed together.
        """
        path = self._new_folder(table)
        df.write.mode("errorifexists").parquet(path, compression="zstd")
        lists = []
        if files is not None:
            listing = self._new_folder(f"{table}_files")
            files.select("file_name").distinct().write.mode("errorifexists").parquet(listing, compression="zstd")
            lists.append(listing)
        return Written(table, kind, path, self.spark.read.parquet(path).count(), lists)

    def commit(self, *written: Written) -> None:
        """Make written folders visible with one commit-log file."""
        at, batch = _now(), uuid.uuid4().hex
        rows = [(w.table, w.kind, w.path, w.files, int(w.rows), batch, at, w.part) for w in written]
        folder = f"{self._commit_path}/commit={at:%Y%m%d%H%M%S%f}-{batch[:8]}"
        self.spark.createDataFrame(rows, COMMIT_ROW_SCHEMA).coalesce(1).write.parquet(folder)
        self._cached_log = None

    def append(self, table: str, df: DataFrame, files: DataFrame | None = None) -> DataFrame:
        """Write ``df`` as a new folder of ``table`` and commit it."""
        w = self.write(table, df, "append", files)
        self.commit(w)
        return self.spark.read.parquet(w.path)

    def replace(self, table: str, df: DataFrame,
                validate: Callable[[DataFrame], None] | None = None) -> DataFrame:
        """Write a new version of ``table``; commit it only if ``validate`` raises nothing."""
        w = self.write(table, df, "replace")
        stored = self.spark.read.parquet(w.path)
        if validate is not None:
            validate(stored)
        self.commit(w)
        return stored

    def write_parts(self, table: str, df: DataFrame, part: str, parts: list[int], kind: str) -> list[Written]:
        """Write ``df`` split by the integer column ``part`` into one folder per part.

        Every listed part gets a commit row, also when it has no rows any more.
        """
        path = self._new_folder(table)
        df.write.mode("errorifexists").partitionBy(part).parquet(path, compression="zstd")
        stored = self.spark.read.parquet(path)
        present = {r[part]: r["n"] for r in stored.groupBy(part).agg(F.count(F.lit(1)).alias("n")).collect()}
        return [Written(table, kind, f"{path}/{part}={k}" if k in present else "", present.get(k, 0), [], int(k))
                for k in sorted(set(parts) | set(present))]

    def scratch(self, name: str, df: DataFrame) -> DataFrame:
        """Write an intermediate result of one load to a new folder and read it back.

        Cuts the lineage so later steps of the load do not recompute it.
        """
        path = self._new_folder(f"_work/{name}")
        df.write.mode("errorifexists").parquet(path, compression="zstd")
        return self.spark.read.parquet(path)

    def log(self, rows: DataFrame) -> None:
        """Append load-log rows."""
        self.append("load_log", log_rows(rows))

    def load_log(self) -> DataFrame:
        df = self.read("load_log", LOG_SCHEMA)
        return df if df is not None else self.spark.createDataFrame([], LOG_SCHEMA)


def _per_file_log(files: DataFrame, counts: DataFrame | None, layer: str, seconds: float,
                  status: str = "ok", error: str | None = None) -> DataFrame:
    out = files.select("file_name")
    if counts is not None:
        out = out.join(counts, "file_name", "left")
    else:
        out = out.withColumn("rows", F.lit(None).cast("long"))
    return out.select("file_name", F.lit(layer).alias("layer"), F.lit(status).alias("status"),
                      F.coalesce(F.col("rows").cast("long"), F.lit(0).cast("long")).alias("rows"),
                      F.lit(float(seconds)).alias("seconds"), F.lit(error).cast("string").alias("error"))


class WarehouseLoader:
    """Loads staged records into bronze, refreshes silver and publishes gold, logging each layer.

    ``on_error`` is ``"quarantine"`` (untypable records go to the quarantine table)
    or ``"fail"`` (the first file holding one stops the load). ``compare`` is
    ``"history"`` (a version is new unless any earlier file held it) or ``"latest"``
    (new when it differs from the line's latest stored version).
    """

    def __init__(self, store: WarehouseStore, on_error: str = "quarantine", compare: str = "history",
                 ignore_case: bool = False, stable_keys: bool = False):
        self.store = store
        self.spark = store.spark
        self.on_error = on_error
        self.compare = compare
        self.ignore_case = ignore_case
        self.stable_keys = stable_keys

    # -- layer reads ----------------------------------------------------------------

    def bronze(self) -> DataFrame | None:
        return self.store.read("bronze")

    def silver(self) -> DataFrame | None:
        return self.store.read("silver")

    def pending(self, staged: DataFrame) -> DataFrame:
        """Records of files not yet committed to bronze."""
        return staged.join(self.store.loaded_files(), "file_name", "left_anti")

    # -- bronze ---------------------------------------------------------------------

    def _new_versions(self, typed: DataFrame, history_rows: DataFrame | None) -> DataFrame:
        if self.compare == "latest":
            if history_rows is not None:
                latest = silver_plan.latest_versions(history_rows)
                touched = latest.join(typed.select("row_id").distinct(), "row_id", "left_semi")
                baseline = touched.select(
                    F.lit(dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)).cast("timestamp").alias("received_at"),
                    F.lit("").alias("file_name"), F.lit(0).alias("record_no"), *BUSINESS_COLUMNS)
                combined = baseline.unionByName(typed.select("received_at", "file_name", "record_no",
                                                             *BUSINESS_COLUMNS))
                return bronze_plan.compare_latest_versions(combined).where(F.col("file_name") != "")
            return bronze_plan.compare_latest_versions(typed)
        if history_rows is None:
            return first_versions(typed, BUSINESS_COLUMNS, TEXT_COLUMNS, bronze_plan.ARRIVAL)
        return new_versions(typed, history_rows, BUSINESS_COLUMNS, TEXT_COLUMNS, bronze_plan.ARRIVAL)

    def load_bronze(self, staged: DataFrame, load_time: dt.datetime | None = None,
                    files: DataFrame | None = None, skip_loaded: bool = True,
                    beside: Sequence[Written] = ()) -> DataFrame:
        """Append the new versions of all pending files, in load order, and commit them.

        Returns per-file log rows for the staging and bronze layers. With
        ``on_error="fail"`` the files before the first untypable record are loaded
        and committed, the failure is logged, and ``LoadError`` names the file and record.
        ``files`` (file_name, received_at) lists the delivered files, including any
        that hold no records, so that every file gets its log rows. With
        ``skip_loaded=False`` files already loaded are compared again (a reload),
        which appends nothing for unchanged files. What ``beside`` holds becomes
        visible together with the new rows.
        """
        load_time = load_time or _now()
        start = time.monotonic()
        pending = self.pending(staged) if skip_loaded else staged
        typed_all = self.store.scratch("typed", type_records(pending))
        stop = None
        if self.on_error == "fail":
            stop = bronze_plan.first_failure(typed_all)
            if stop is not None:
                typed_all = typed_all.where(bronze_plan.loaded_before(stop["received_at"], stop["file_name"]))
        counts = typed_all.groupBy("file_name").agg(F.min("received_at").alias("received_at"),
                                                    F.count(F.lit(1)).alias("rows"))
        if files is None:
            files = counts
        else:
            if skip_loaded:
                files = files.join(self.store.loaded_files(), "file_name", "left_anti")
            if stop is not None:
                files = files.where(bronze_plan.loaded_before(stop["received_at"], stop["file_name"]))
            files = files.join(counts.select("file_name", "rows"), "file_name", "left")
        written = []
        quarantine = typed_all.where(F.size(TYPED_FLAG) > 0).select(
            "file_name", "record_no", F.col("__raw_row_id").alias("raw_row_id"),
            F.col(TYPED_FLAG).alias("failed_columns"))
        if self.on_error != "fail":
            written.append(self.store.write("quarantine", quarantine))
        typed = typed_all.where(F.size(TYPED_FLAG) == 0).drop(TYPED_FLAG, "__raw_row_id")
        history_rows = self.bronze()
        after = 0
        if history_rows is not None:
            after = history_rows.agg(F.coalesce(F.max("bronze_id"), F.lit(0))).first()[0]
        new = bronze_plan.number_versions(self._new_versions(typed, history_rows), load_time, after)
        bronze_written = self.store.write("bronze", new, files=files)
        stored = self.spark.read.parquet(bronze_written.path)
        seconds = time.monotonic() - start
        appended = stored.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("rows"))
        quarantined = quarantine.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
        log = (_per_file_log(files, files.select("file_name", "rows"), "staging", seconds)
               .unionByName(_per_file_log(files, appended, "bronze", seconds))
               .unionByName(_per_file_log(files, quarantined, "quarantine", seconds)))
        failure = None
        if stop is not None:
            message = (f"file {stop['file_name']} record {stop['record_no']} cannot be typed; "
                       "the load stopped before this file")
            failed = self.spark.createDataFrame([(stop["file_name"],)], "file_name string")
            log = log.unionByName(_per_file_log(failed, None, "bronze", 0.0, "failed", message))
            failure = LoadError(message)
        log_written = self.store.write("load_log", log_rows(log))
        self.store.commit(*written, bronze_written, log_written, *beside)
        if failure is not None:
            raise failure
        return self.spark.read.parquet(log_written.path)

    # -- silver and gold ------------------------------------------------------------

    def _check(self, candidate: DataFrame) -> None:
        bad = [r for r in silver_plan.check_constraints(candidate, self.ignore_case).collect() if r["violations"]]
        if bad:
            raise LoadError("silver constraints violated: " + ", ".join(
                f"{r['constraint_name']}={r['violations']}" for r in bad))

    def refresh_silver(self, load_time: dt.datetime | None = None, log: DataFrame | None = None) -> DataFrame:
        """Replace silver with the refined latest versions; the old silver stays on failure.

        The rejected latest versions, with their failed rules, and the load-log rows
        ``log`` are stored beside it and committed together with it.
        """
        bronze = self.bronze()
        if bronze is None:
            raise LoadError("bronze is empty")
        latest = self.store.scratch("latest", silver_plan.latest_versions(bronze))
        candidate = silver_plan.refine(latest, load_time or _now(), self.ignore_case)
        silver_written = self.store.write("silver", candidate, "replace")
        stored = self.spark.read.parquet(silver_written.path)
        self._check(stored)
        written = [self.store.write("silver_rejects", silver_plan.rejects(latest, self.ignore_case), "replace")]
        if log is not None:
            written.append(self.store.write("load_log", log_rows(log)))
        self.store.commit(silver_written, *written)
        return stored

    def publish_gold(self) -> dict[str, DataFrame]:
        """Store the dimensions and the fact for the current silver, all made visible by one commit.

        With ``stable_keys`` members keep their keys for good: they are numbered in
        the order in which the files first brought them, however the files were
        grouped into loads.
        """
        silver = self.silver()
        gold = build_gold(silver)
        dims = {"dim_customer": (gold.customer, DIM_CUSTOMER_ATTRS, "customer_key"),
                "dim_product": (gold.product, DIM_PRODUCT_ATTRS, "product_key"),
                "dim_location": (gold.location, DIM_LOCATION_ATTRS, "location_key")}
        written, stored = [], {}

        def write(name: str, df: DataFrame) -> None:
            written.append(self.store.write(name, df, "replace"))
            stored[name] = self.spark.read.parquet(written[-1].path)

        for name, (fresh, attrs, key) in dims.items():
            if self.stable_keys:
                fresh = history.stable_dimension(self.bronze(), attrs, key, self.store.read(name), self.ignore_case)
            write(name, fresh)
        write("dim_date", dim_date(silver))
        write("fact_sales", fact_sales(silver, stored["dim_customer"], stored["dim_product"], stored["dim_location"]))
        self.store.commit(*written)
        return stored

    # -- whole cycle ------------------------------------------------------------------

    def run(self, staged: DataFrame, load_time: dt.datetime | None = None, publish: bool = True,
            files: DataFrame | None = None, beside: Sequence[Written] = ()) -> DataFrame:
        """Load all pending files: bronze, then silver; log every file and layer.

        If a loaded file now holds more records, the run raises before it loads anything.
        A failing layer is logged as failed and raised after logging; data of the
        earlier layers stays committed. A rerun loads the files that bronze doesn't
        hold yet, and finishes those whose silver step failed. The pending records
        replace the staging table first; with ``publish`` gold is rebuilt for the
        new silver.
        """
        load_time = load_time or _now()
        if files is None:
            files = staged.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
        self._refuse_grown_files(staged)
        pending = self.store.replace("staging", self.pending(staged))
        new_files = self.store.scratch("new_files", files.join(self.store.loaded_files(), "file_name", "left_anti"))
        finished = self.store.load_log().where("layer = 'silver' and status = 'ok'").select("file_name").distinct()
        finished = self.store.scratch("finished_files", finished)
        open_files = self.store.scratch("open_files", files.join(finished, "file_name", "left_anti"))
        before = self.silver()
        rows_before = before.count() if before is not None else 0
        sums = before.agg(F.sum("sales"), F.sum("profit")).first() if before is not None else (None, None)
        with self._logging_failure(new_files, "bronze"):
            self.load_bronze(pending, load_time, new_files, beside=beside)
        with self._logging_failure(open_files, "silver") as start:
            growth = self._growth(open_files, finished, rows_before, sums[0], sums[1])
            growth = self.store.scratch("growth", growth.select("file_name", F.col("silver_rows").alias("rows")))
            self.refresh_silver(load_time, _per_file_log(open_files, growth, "silver", time.monotonic() - start))
        if publish:
            with self._logging_failure(open_files, "gold"):
                self.publish_gold()
        return self.store.load_log()

    def _refuse_grown_files(self, staged: DataFrame) -> None:
        """A file is loaded once, so records added under its name later would be lost without a word."""
        loaded = self.store.load_log().where("layer = 'staging' and status = 'ok'").groupBy("file_name").agg(F.max("rows").alias("rows"))
        now = staged.groupBy("file_name").agg(F.count(F.lit(1)).alias("now"))
        grown = now.join(loaded, "file_name").where("now > rows").agg(F.count(F.lit(1)), F.min("file_name")).first()
        if grown[0]:
            raise LoadError(f"{grown[0]} loaded files hold more records than when they were loaded, such as {grown[1]}")

    @contextmanager
    def _logging_failure(self, files: DataFrame, layer: str) -> Iterator[float]:
        """Log every file as failed in ``layer`` if the block raises; gives the time it started.

        A load that stops at an untypable record has logged that itself.
        """
        start = time.monotonic()
        try:
            yield start
        except Exception as exc:
            if not (layer == "bronze" and isinstance(exc, LoadError)):
                seconds = time.monotonic() - start
                self.store.log(_per_file_log(files, None, layer, seconds, "failed", str(exc)[:2000]))
            raise

    def _growth(self, files: DataFrame, finished: DataFrame, rows_before: int,
                sales_before, profit_before) -> DataFrame:
        """Silver size after each of ``files``, replaying only the lines they touched.

        ``finished`` names the files whose versions the current silver already reflects.
        """
        columns = ["bronze_id", *BUSINESS_COLUMNS, *BRONZE_LINEAGE_COLUMNS]
        bronze = self.bronze().select(*columns)
        done = finished.select(F.col("file_name").alias("source_file"))
        batch = bronze.join(done, "source_file", "left_anti").select(*columns)
        held = bronze.join(done, "source_file", "left_semi").join(
            batch.select("row_id").distinct(), "row_id", "left_semi")
        start = F.lit(dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)).cast("timestamp")
        baseline = silver_plan.latest_versions(held).withColumns({"source_file": F.lit(""), "source_received_at": start})
        versions = baseline.select(*columns).unionByName(batch)
        deltas = history.file_deltas(versions, self.ignore_case).where(F.col("file_name") != "")
        return history.accumulate(files, deltas, rows_before, sales_before, profit_before)

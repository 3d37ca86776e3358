"""Building and storing the warehouse layers from the delivered extract records.

``build_warehouse`` runs the whole chain once: typing and quarantine, bronze,
latest versions, silver and gold. Each layer is written as Parquet under a
folder of the session's shared checkpoint location and read back, which cuts
the lineage and lets every report read stored gold instead of recomputing it.
``warehouse_for`` keeps one built warehouse per session and source folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.plans import bronze as bronze_plan
from lakeward.plans import gold as gold_plan
from lakeward.plans import silver as silver_plan
from lakeward.plans.gold import Gold
from lakeward.plans.staging import TYPED_FLAG, type_records
from lakeward.schemas import BUSINESS_COLUMNS
from lakeward.session import ensure_checkpoint_dir
from lakeward.sources.feed import read_extract_records, table_path


@dataclass
class Warehouse:
    """Stored layers of one build."""

    root: str
    staged: DataFrame
    typed_all: DataFrame
    bronze: DataFrame
    latest: DataFrame
    silver: DataFrame
    gold: Gold
    load_time: dt.datetime

    @property
    def typed(self) -> DataFrame:
        return self.typed_all.where(F.size(TYPED_FLAG) == 0).drop(TYPED_FLAG, "__raw_row_id")

    @property
    def quarantine(self) -> DataFrame:
        return self.typed_all.where(F.size(TYPED_FLAG) > 0).select(
            "file_name", "record_no", F.col("__raw_row_id").alias("raw_row_id"),
            F.col(TYPED_FLAG).alias("failed_columns"))


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the stored table."""
    df.write.mode("errorifexists").parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def new_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for one build under the shared checkpoint location."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/lakeward/{label}-{uuid.uuid4().hex[:12]}"


def build_warehouse(spark: SparkSession, staged: DataFrame, root: str,
                    load_time: dt.datetime | None = None) -> Warehouse:
    """Run typing, bronze, silver and gold over ``staged`` records and store each layer."""
    load_time = load_time or dt.datetime.now(dt.timezone.utc)
    typed_all = store(type_records(staged), f"{root}/staging_typed")
    typed = typed_all.where(F.size(TYPED_FLAG) == 0).drop(TYPED_FLAG, "__raw_row_id")
    marked = store(bronze_plan.build_marked_bronze(typed, load_time), f"{root}/bronze")
    bronze = marked.drop("is_latest")
    latest = marked.where("is_latest").select("bronze_id", *BUSINESS_COLUMNS)
    silver = store(silver_plan.refine(latest, load_time), f"{root}/silver")
    # Stored dimensions have a known size, so that Spark broadcasts the small ones to the lines of the fact.
    customer = store(gold_plan.dim_customer(silver), f"{root}/gold/dim_customer")
    product = store(gold_plan.dim_product(silver), f"{root}/gold/dim_product")
    location = store(gold_plan.dim_location(silver), f"{root}/gold/dim_location")
    stored_gold = Gold(
        fact=store(gold_plan.fact_sales(silver, customer, product, location), f"{root}/gold/fact_sales"),
        customer=customer, product=product, location=location,
        date=store(gold_plan.dim_date(silver), f"{root}/gold/dim_date"),
    )
    return Warehouse(root, staged, typed_all, bronze, latest, silver, stored_gold, load_time)


_BUILT: dict[tuple[str, str], tuple[str, Warehouse]] = {}
_LOCK = threading.Lock()


def _state(spark: SparkSession, source_dir: str) -> str:
    """A digest of the extract files in a folder."""
    held = spark.read.parquet(table_path(source_dir, "order_extract")).inputFiles()
    return hashlib.sha1("\n".join([source_dir, *sorted(held)]).encode()).hexdigest()


def remember(spark: SparkSession, source_dir: str, built: Warehouse) -> None:
    """Let the session's jobs over ``source_dir`` read the layers of ``built``."""
    _BUILT[(spark.sparkContext.applicationId, source_dir)] = (_state(spark, source_dir), built)


def warehouse_for(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse built from ``source_dir`` in this session, built on first use and when files were added."""
    state, key = _state(spark, source_dir), (spark.sparkContext.applicationId, source_dir)
    with _LOCK:
        if key not in _BUILT or _BUILT[key][0] != state:
            root = new_root(spark, f"build-{state[:10]}")
            remember(spark, source_dir, build_warehouse(spark, read_extract_records(spark, source_dir), root))
        return _BUILT[key][1]

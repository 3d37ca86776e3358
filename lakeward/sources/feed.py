"""Readers of the delivered order-line feed tables.

Every reader selects only the columns it needs, so Parquet scans read no more.
Scans that yield fewer partitions than there are cores are spread first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.schemas import BUSINESS_COLUMNS
from lakeward.session import balance_scan


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_extract_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged extract records: file, record number, arrival time and 21 text fields."""
    df = spark.read.parquet(table_path(source_dir, "order_extract"))
    return balance_scan(df.select("file_name", "record_no", "received_at", *BUSINESS_COLUMNS), "file_name", "row_id")


def read_csv_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Physical lines of the hand-made CSV files."""
    return balance_scan(spark.read.parquet(table_path(source_dir, "raw_csv_lines")).select("file_name", "line_no", "line"),
                        "file_name", "line_no")


def read_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The announced files with their declared record counts."""
    return spark.read.parquet(table_path(source_dir, "extract_manifest")).select(
        "file_name", "extract_date", "feed_code", "file_format", "received_at", "declared_rows")


def extract_files(records: DataFrame) -> DataFrame:
    """One row per extract file with records, with its arrival time."""
    return records.groupBy("file_name").agg(F.min("received_at").alias("received_at"))

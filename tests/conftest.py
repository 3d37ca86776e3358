"""Shared fixtures: one local Spark session and helpers to build small feeds."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import DataFrame, SparkSession

from lakeward.schemas import BUSINESS_COLUMNS


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (SparkSession.builder.master("local[8]").appName("lakeward-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "6g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakeward-test-checkpoints-"))
    return session


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="lakeward-test-")


# An invented base record; every edge-case test changes some of its fields.
BASE = {
    "row_id": "1", "order_id": "O-1", "order_date": "2023-01-01", "ship_date": "2023-01-04",
    "ship_mode": "Standard Class", "customer_id": "C-1", "customer_name": "Ada Park", "segment": "Consumer",
    "country": "United States", "city": "Austin", "state": "Texas", "postal_code": "73301", "region": "Central",
    "product_id": "P-1", "category": "Furniture", "sub_category": "Chairs", "product_name": 'Chair, 18" seat',
    "sales": "100.00", "quantity": "2", "discount": "0.20", "profit": "25.00",
}


def record(**changes) -> dict:
    r = dict(BASE)
    r.update(changes)
    return r


def staged(spark: SparkSession, files: list[tuple[str, str, list[dict]]]) -> DataFrame:
    """Staged extract records from (file_name, received_at ISO text, records) triples."""
    import datetime as dt
    rows = []
    for file_name, received, recs in files:
        at = dt.datetime.fromisoformat(received)
        for i, r in enumerate(recs, start=2):
            rows.append((file_name, i, at, *[r.get(c) for c in BUSINESS_COLUMNS]))
    schema = ("file_name string, record_no int, received_at timestamp, "
              + ", ".join(f"{c} string" for c in BUSINESS_COLUMNS))
    return spark.createDataFrame(rows, schema)

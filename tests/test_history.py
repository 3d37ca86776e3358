"""Feed history and replays, checked against brute-force file-by-file simulations."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from lakeward.plans import bronze as bronze_plan
from lakeward.plans import history
from lakeward.plans import silver as silver_plan
from lakeward.plans.staging import typed_rows
from lakeward.schemas import BUSINESS_COLUMNS, TEXT_COLUMNS
from lakeward.sources.feed import extract_files, read_extract_records
from tests.conftest import data_dir, record, staged

LOAD = dt.datetime(2024, 1, 1)


def simulate_bronze(typed, compare_latest=False):
    """File-by-file bronze load in plain Python: the list of stored versions in id order."""
    files: dict[tuple, list] = {}
    for r in typed:
        files.setdefault((r["received_at"], r["file_name"]), []).append(r)
    seen, latest, stored = set(), {}, []

    def key(r):
        return tuple(r[c].rstrip(" ") if c in TEXT_COLUMNS and r[c] is not None else r[c] for c in BUSINESS_COLUMNS)

    def order(r):
        return tuple((v is not None, v) for v in (r[c] for c in BUSINESS_COLUMNS))

    for f in sorted(files):
        firsts = {}
        for r in sorted(files[f], key=lambda r: r["record_no"]):
            firsts.setdefault(key(r), r)
        if compare_latest:
            new = [r for k, r in firsts.items() if latest.get(r["row_id"]) != k]
        else:
            new = [r for k, r in firsts.items() if k not in seen]
        new.sort(key=order)
        for r in new:
            stored.append((f[1], tuple(r[c] for c in BUSINESS_COLUMNS)))
            latest[r["row_id"]] = key(r)
        seen.update(firsts)
    return stored


def bronze_list(df):
    return [(r["source_file"] if "source_file" in r else None, tuple(r[c] for c in BUSINESS_COLUMNS))
            for r in df.orderBy("bronze_id").collect()]


def test_bronze_equals_file_by_file_load_on_delivered_feed(spark):
    for folder in ("sf0.001", "../odd"):
        typed = typed_rows(read_extract_records(spark, os.path.join(data_dir(), "sf0.001", folder)
                                                if folder.startswith("..") else os.path.join(data_dir(), folder)))
        rows = typed.collect()
        got = bronze_plan.build_bronze(typed, LOAD)
        assert [r["bronze_id"] for r in got.orderBy("bronze_id").collect()] == list(range(1, got.count() + 1))
        assert bronze_list(got) == simulate_bronze(rows)


def test_compare_latest_equals_file_by_file_load(spark):
    typed = typed_rows(read_extract_records(spark, os.path.join(data_dir(), "sf0.001")))
    got = bronze_plan.number_versions(bronze_plan.compare_latest_versions(typed), LOAD)
    want = simulate_bronze(typed.collect(), compare_latest=True)
    assert [v for _, v in bronze_list(got.withColumnRenamed("source_file", "x"))] == [v for _, v in want]


T = ["2023-01-09T03:00:00", "2023-01-16T03:00:00", "2023-01-16T03:00:00", "2023-01-23T03:00:00",
     "2023-01-30T03:00:00"]


def small_feed(spark):
    # Made-up feed: corrections, a revert, an invalid latest version, a shared arrival time.
    files = [
        ("f1", T[0], [record(), record(row_id="2", customer_name="Bo Li"), record(row_id="3", quantity="0")]),
        ("f2", T[1], [record(sales="120"), record(row_id="4", customer_id="C-2", customer_name="Cy")]),
        ("f3", T[2], [record(row_id="3"), record(row_id="2", customer_name="Bo Li", segment="Corporate")]),
        ("f4", T[3], [record(), record(row_id="4", quantity="0")]),
        ("f5", T[4], [record(row_id="5", customer_id="C-3", customer_name="Di"), record(row_id="2", sales="7")]),
    ]
    s = staged(spark, files)
    return s, bronze_plan.build_bronze(typed_rows(s), LOAD)


def test_growth_by_file_equals_silver_after_each_file(spark):
    s, bronze = small_feed(spark)
    got = {r["file_name"]: (r["silver_rows"], r["total_sales"]) for r in
           history.silver_growth_by_file(bronze, extract_files(s)).collect()}
    order = ["f1", "f2", "f3", "f4", "f5"]
    for i, f in enumerate(order):
        part = bronze.where(F.col("source_file").isin(order[: i + 1]))
        silver = silver_plan.refine(silver_plan.latest_versions(part))
        rows = silver.count()
        total = silver.agg(F.sum("sales")).first()[0]
        assert got[f] == (rows, total)


def test_stable_keys_equal_per_load_numbering(spark):
    s, bronze = small_feed(spark)
    got = [(r["customer_key"], r["customer_id"], r["customer_name"], r["segment"], r["first_file"])
           for r in history.stable_customer_dimension(bronze).orderBy("customer_key").collect()]
    members, want = set(), []
    for f in ["f1", "f2", "f3", "f4", "f5"]:
        part = bronze.where(F.col("source_file") <= f)
        silver = silver_plan.refine(silver_plan.latest_versions(part))
        new = sorted({(r["customer_id"], r["customer_name"], r["segment"]) for r in silver.collect()} - members)
        for m in new:
            want.append((len(want) + 1, *m, f))
        members.update(new)
    assert got == want


def test_change_feed_turns_t1_into_t2(spark):
    _, bronze = small_feed(spark)
    t1, t2 = dt.datetime(2023, 1, 10), dt.datetime(2023, 1, 31)
    old = {r["row_id"]: r for r in history.silver_as_of(bronze, t1).collect()}
    new = {r["row_id"]: r for r in history.silver_as_of(bronze, t2).collect()}
    feed = {r["row_id"]: (r["change_type"], r["changed_columns"]) for r in
            history.silver_change_feed(bronze, t1, t2).collect()}
    applied = dict(old)
    for row_id, (kind, cols) in feed.items():
        if kind == "delete":
            del applied[row_id]
        else:
            applied[row_id] = new[row_id]
            if kind == "update":
                assert cols == [c for c in new[row_id].asDict() if c != "row_id" and old[row_id][c] != new[row_id][c]]
    assert applied == new
    assert feed[1] == ("update", ["sales", "profit_margin"]) and feed[3][0] == "insert" and feed[5][0] == "insert" and 4 not in feed


def test_timeline_and_corrections(spark):
    _, bronze = small_feed(spark)
    line1 = history.row_version_timeline(bronze).where("row_id = 1").orderBy("version_no").collect()
    assert [(r["version_no"], r["is_current"]) for r in line1] == [(1, False), (2, True)]
    assert line1[0]["valid_to"] == line1[1]["valid_from"]
    fix = history.measure_corrections(bronze).where("row_id = 2").orderBy("bronze_id").collect()
    assert [r["changed_columns"] for r in fix] == [["segment"], ["customer_name", "segment", "sales"]]
    assert fix[1]["sales_change"] == Decimal("-93.0000")

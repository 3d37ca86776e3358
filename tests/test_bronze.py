"""Bronze versioning edge cases on small invented feeds."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeward.plans import bronze as bronze_plan
from lakeward.plans import silver as silver_plan
from lakeward.plans.pipeline import LoadError, WarehouseLoader, WarehouseStore
from lakeward.plans.staging import quarantined_rows, typed_rows
from tests.conftest import record, staged

T1, T2, T3 = "2023-01-09T03:00:00", "2023-01-16T03:00:00", "2023-01-23T03:00:00"


def bronze_of(spark, files):
    import datetime as dt
    return bronze_plan.build_bronze(typed_rows(staged(spark, files)), dt.datetime(2024, 1, 1))


def silver_sales(spark, bronze):
    return [r["sales"] for r in silver_plan.refine(silver_plan.latest_versions(bronze)).collect()]


def test_base_record_types_and_keeps_quoted_text(spark):
    b = bronze_of(spark, [("f1", T1, [record()])]).first()
    assert b["product_name"] == 'Chair, 18" seat' and b["sales"] == Decimal("100.0000") and b["bronze_id"] == 1


def test_reload_with_null_postal_code_adds_nothing(spark):
    r = record(postal_code=None)
    assert bronze_of(spark, [("f1", T1, [r]), ("f2", T2, [r])]).count() == 1


def test_duplicate_in_one_file_and_same_value_spelling(spark):
    files = [("f1", T1, [record(), record()]), ("f2", T2, [record(sales="100.0")])]
    assert bronze_of(spark, files).count() == 1


def test_trailing_spaces_are_the_same_version_but_leading_are_not(spark):
    files = [("f1", T1, [record(segment="Consumer ")]), ("f2", T2, [record(segment="Consumer")]),
             ("f3", T3, [record(segment=" Consumer")])]
    rows = bronze_of(spark, files).orderBy("bronze_id").collect()
    assert [r["segment"] for r in rows] == ["Consumer ", " Consumer"]


def test_correction_and_revert(spark):
    files = [("f1", T1, [record()]), ("f2", T2, [record(sales="120")]), ("f3", T3, [record()])]
    b = bronze_of(spark, files)
    assert b.count() == 2 and silver_sales(spark, b) == [Decimal("120.0000")]
    latest = bronze_plan.number_versions(
        bronze_plan.compare_latest_versions(typed_rows(staged(spark, files))), __import__("datetime").datetime(2024, 1, 1))
    assert latest.count() == 3 and silver_sales(spark, latest) == [Decimal("100.0000")]


def test_missing_row_stays_in_silver(spark):
    files = [("f1", T1, [record(), record(row_id="2")]), ("f2", T2, [record(row_id="2", sales="5")])]
    assert sorted(silver_sales(spark, bronze_of(spark, files))) == [Decimal("5.0000"), Decimal("100.0000")]


def test_same_batch_versions_latest_is_last_in_bronze_order(spark):
    b = bronze_of(spark, [("f1", T1, [record(sales="120"), record(sales="100")])])
    assert [r["sales"] for r in b.orderBy("bronze_id").collect()] == [Decimal("100.0000"), Decimal("120.0000")]
    assert silver_sales(spark, b) == [Decimal("120.0000")]


@pytest.mark.parametrize("changes,column", [
    ({"quantity": "two"}, "quantity"), ({"order_date": "2/30/2023"}, "order_date"), ({"row_id": None}, "row_id"),
    ({"order_id": "O" * 21}, "order_id"), ({"row_id": "9999999999"}, "row_id"), ({"sales": "1,234.00"}, "sales"),
])
def test_bad_types_are_quarantined(spark, changes, column):
    s = staged(spark, [("f1", T1, [record(**changes)])])
    assert typed_rows(s).count() == 0
    q = quarantined_rows(s).first()
    assert q["failed_columns"] == [column]


def test_every_failing_column_is_named_in_order(spark):
    s = staged(spark, [("f1", T1, [record(quantity="0x", sales="N/A", order_date="2022")])])
    assert quarantined_rows(s).first()["failed_columns"] == ["order_date", "sales", "quantity"]


def test_batches_give_the_same_bronze_as_one_load(spark, scratch):
    files = [("f1", T1, [record(), record(row_id="2")]), ("f2", T2, [record(sales="120"), record(row_id="3")]),
             ("f3", T3, [record(), record(row_id="2", quantity="0")])]
    whole = bronze_of(spark, files).select("bronze_id", "row_id", "sales", "quantity").collect()
    store = WarehouseStore(spark, scratch + "/wh")
    loader = WarehouseLoader(store)
    all_records = staged(spark, files)
    for cutoff in (T1, T3):
        loader.load_bronze(all_records.where(F.col("received_at") <= F.lit(cutoff).cast("timestamp")))
    loader.load_bronze(all_records)  # a rerun of everything appends nothing
    stepwise = store.read("bronze").select("bronze_id", "row_id", "sales", "quantity").collect()
    assert sorted(stepwise) == sorted(whole)


def test_fail_fast_stops_before_the_bad_file(spark, scratch):
    files = [("f1", T1, [record()]), ("f2", T2, [record(row_id="2"), record(row_id="3", quantity="two")]),
             ("f3", T3, [record(row_id="4")])]
    store = WarehouseStore(spark, scratch + "/wh")
    loader = WarehouseLoader(store, on_error="fail")
    with pytest.raises(LoadError, match="file f2 record 3"):
        loader.load_bronze(staged(spark, files))
    assert [r["row_id"] for r in store.read("bronze").collect()] == [1]
    log = store.load_log().where(F.col("status") == "failed").collect()
    assert [(r["file_name"], r["layer"]) for r in log] == [("f2", "bronze")]


def test_new_versions_for_file_against_earlier_loads(spark):
    files = [("f1", T1, [record()]), ("f2", T2, [record(), record(sales="120"), record(row_id="2")])]
    new = bronze_plan.new_versions_for_file(typed_rows(staged(spark, files)), "f2")
    assert sorted((r["row_id"], r["sales"]) for r in new.collect()) == [(1, Decimal("120.0000")), (2, Decimal("100.0000"))]


def test_batch_load_summary_splits_every_record(spark):
    files = [("f1", T1, [record(), record(row_id="2")]),
             ("f2", T2, [record(), record(sales="120"), record(sales="120"), record(row_id="x"), record(row_id="3")])]
    s = staged(spark, files)
    from lakeward.plans.staging import type_records
    typed_all = type_records(s)
    b = bronze_plan.build_bronze(typed_rows(s), __import__("datetime").datetime(2024, 1, 1))
    got = {r["file_name"]: r.asDict() for r in bronze_plan.batch_load_summary(typed_all, b).collect()}
    f2 = got["f2"]
    assert (f2["records"], f2["quarantined"], f2["already_stored"], f2["appended"], f2["in_file_repeats"]) == (5, 1, 1, 2, 1)
    assert (f2["new_row_ids"], f2["changed_row_ids"]) == (1, 1)
    assert (got["f1"]["appended"], got["f1"]["new_row_ids"]) == (2, 2)


def test_latest_comparison_settles_over_many_files_with_two_versions_each(spark):
    import random
    random.seed(5)
    files = []
    for i in range(60):
        sales = ["100", "120"] if i < 30 else random.sample(["100", "110", "120"], random.choice([1, 2, 2]))
        files.append((f"f{i:02d}", f"2023-{1 + i // 28:02d}-{1 + i % 28:02d}T03:00:00", [record(sales=s) for s in sales]))
    latest, want = None, []
    for name, _, records in files:
        new = sorted({int(r["sales"]) for r in records} - {latest})
        want += [(name, s) for s in new]
        latest = new[-1] if new else latest
    got = bronze_plan.compare_latest_versions(typed_rows(staged(spark, files)))
    assert sorted((r["file_name"], int(r["sales"])) for r in got.collect()) == want

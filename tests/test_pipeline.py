"""Stored loads: the load cycle, resuming, reloading and the clustered layout."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lakeward import jobs
from lakeward.plans.layout import write_clustered_silver
from lakeward.plans.pipeline import WarehouseLoader, WarehouseStore
from lakeward.sources.feed import read_extract_records
from tests.conftest import data_dir

SMALLEST = os.path.join(data_dir(), "sf0.001")


def same_rows(a, b, drop=()):
    cols = [c for c in b.columns if c not in drop]
    return a.select(cols).exceptAll(b.select(cols)).isEmpty() and b.select(cols).exceptAll(a.select(cols)).isEmpty()


def test_rerun_resumes_after_committed_files_and_reload_adds_nothing(spark, scratch):
    staged = read_extract_records(spark, SMALLEST)
    store = WarehouseStore(spark, scratch + "/wh")
    loader = WarehouseLoader(store)
    early = staged.where(F.col("received_at") < F.lit("2022-07-01").cast("timestamp"))
    loader.load_bronze(early)
    first = store.read("bronze").count()
    loader.load_bronze(staged)         # resumes with the files not yet committed
    loader.load_bronze(staged)         # nothing pending
    loader.load_bronze(staged, skip_loaded=False)  # a reload of every file
    assert store.read("bronze").count() == jobs.load_bronze(spark, SMALLEST).count() > first
    assert same_rows(store.read("bronze"), jobs.load_bronze(spark, SMALLEST), drop=("bronze_load_date",))


def test_clustered_silver_reads_back_whole_and_prunes(spark, scratch):
    silver = jobs.load_silver(spark, SMALLEST)
    stored = write_clustered_silver(silver, scratch + "/clustered")
    assert same_rows(stored, silver)
    plan = stored.where(F.col("order_year") == 2023).where(F.col("customer_id") == "QV-0000001")._jdf \
        .queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan and "PushedFilters: [IsNotNull(customer_id)" in plan
    part = [d for d in os.listdir((scratch + "/clustered").removeprefix("file:")) if d.startswith("order_year=")]
    assert sorted(part) == sorted(f"order_year={y}" for y in
                                  [r[0] for r in silver.select("order_year").distinct().collect()])


def test_define_table_declares_an_empty_schema_once(spark, scratch):
    from lakeward.schemas import SILVER_SCHEMA
    store = WarehouseStore(spark, scratch + "/wh")
    created = store.define_table("silver", SILVER_SCHEMA)
    assert created.count() == 0 and created.schema.simpleString() == SILVER_SCHEMA.simpleString()
    store.define_table("silver", SILVER_SCHEMA)
    assert len(store.commits("silver")) == 1


def _weekly(spark, n, start=1):
    """Invented weekly files: each corrects line 1 and brings one new line."""
    from tests.conftest import record, staged
    return staged(spark, [(f"f{i}", f"2023-01-{i:02d}T03:00:00",
                           [record(sales=str(100 + i)), record(row_id=str(10 + i), customer_id=f"C-{9 - i}")])
                          for i in range(start, start + n)])


def test_second_run_loads_new_files_and_logs_each_layer_once(spark, scratch):
    store = WarehouseStore(spark, scratch + "/wh")
    loader = WarehouseLoader(store, stable_keys=True)
    loader.run(_weekly(spark, 1))
    first_keys = {r["customer_id"]: r["customer_key"] for r in store.read("dim_customer").collect()}
    log = loader.run(_weekly(spark, 3))
    ok = [(r["file_name"], r["layer"], r["rows"]) for r in log.where("status = 'ok'").collect()]
    assert sorted(x for x in ok if x[1] == "silver") == [("f1", "silver", 2), ("f2", "silver", 3), ("f3", "silver", 4)]
    assert len({x[:2] for x in ok}) == len(ok)
    assert store.read("silver").count() == 4
    keys = {r["customer_id"]: r["customer_key"] for r in store.read("dim_customer").collect()}
    assert first_keys.items() <= keys.items()
    whole = WarehouseStore(spark, scratch + "/whole")
    WarehouseLoader(whole, stable_keys=True).run(_weekly(spark, 3))
    assert keys == {r["customer_id"]: r["customer_key"] for r in whole.read("dim_customer").collect()}
    gold = {r["batch"] for t in ("dim_customer", "dim_product", "dim_location", "dim_date", "fact_sales")
            for r in store.commits(t)[-1:]}
    assert len(gold) == 1  # readers see all five tables change at once


def test_run_after_a_failed_silver_step_finishes_its_files(spark, scratch, monkeypatch):
    import pytest
    store = WarehouseStore(spark, scratch + "/wh")
    loader = WarehouseLoader(store)
    loader.run(_weekly(spark, 1), publish=False)

    def fails(_):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as m:
        m.setattr(loader, "_check", fails)
        with pytest.raises(RuntimeError):
            loader.run(_weekly(spark, 2), publish=False)
    assert store.read("silver").count() == 2
    log = loader.run(_weekly(spark, 3), publish=False)
    silver = {(r["file_name"], r["status"]): r["rows"] for r in log.where("layer = 'silver'").collect()}
    assert silver == {("f1", "ok"): 2, ("f2", "failed"): 0, ("f2", "ok"): 3, ("f3", "ok"): 4}


def test_loaded_file_that_grew_is_refused(spark, scratch):
    import pytest
    from lakeward.plans.pipeline import LoadError
    from tests.conftest import record, staged
    loader = WarehouseLoader(WarehouseStore(spark, scratch + "/wh"))
    loader.run(_weekly(spark, 1), publish=False)
    grown = staged(spark, [("f1", "2023-01-01T03:00:00", [record(row_id=str(i)) for i in range(1, 4)])])
    with pytest.raises(LoadError, match="f1"):
        loader.run(grown, publish=False)
    assert loader.silver().count() == 2


def test_stable_keys_and_growth_follow_case_blind_rules(spark, scratch):
    from tests.conftest import record, staged
    store = WarehouseStore(spark, scratch + "/wh")
    loader = WarehouseLoader(store, ignore_case=True, stable_keys=True)
    log = loader.run(staged(spark, [("f1", "2023-01-01T03:00:00", [record(), record(row_id="2", segment="consumer")])]))
    assert [r["rows"] for r in log.where("layer = 'silver'").collect()] == [2]
    assert store.read("fact_sales").where("customer_key is null").count() == 0

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeward.operators.ordinal import running_totals, value_tiers, with_ordinal


def test_ordinal_is_dense_and_follows_order_under_any_partitioning(spark):
    df = spark.createDataFrame([(i % 7, f"k{i:03d}") for i in range(200)], "a int, b string")
    expected = sorted((a, b) for a, b in [(i % 7, f"k{i:03d}") for i in range(200)])
    for parts in (1, 3, 16):
        got = with_ordinal(df, ["a", "b"], "n", num_partitions=parts).orderBy("n").collect()
        assert [r["n"] for r in got] == list(range(1, 201))
        assert [(r["a"], r["b"]) for r in got] == expected


def test_ordinal_nulls_first(spark):
    df = spark.createDataFrame([(2,), (None,), (1,)], "a int")
    got = with_ordinal(df, ["a"], "n").orderBy("n").collect()
    assert [r["a"] for r in got] == [None, 1, 2]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=5), min_size=0, max_size=23))
def test_tiers_equal_ntile(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    order = [F.desc("v"), F.asc("id")]
    got = {r["id"]: r["t"] for r in value_tiers(df, order, "t", 4, num_partitions=3).collect()}
    want = {r["id"]: r["t"] for r in df.select("id", F.ntile(4).over(Window.orderBy(*order)).alias("t")).collect()}
    assert got == want


def test_six_equal_customers_quartiles(spark):
    df = spark.createDataFrame([(f"C-{i}", 100) for i in range(1, 7)], "id string, v int")
    got = value_tiers(df, [F.desc("v"), "id"], "q", 4).orderBy("id").collect()
    assert [r["q"] for r in got] == [1, 1, 2, 2, 3, 4]


def test_running_totals_match_cumulative_sum(spark):
    rows = [(i, (i * 37) % 11 - 5) for i in range(100)]
    df = spark.createDataFrame(rows, "k int, v long")
    got = {r["k"]: r["v_running"] for r in running_totals(df, ["k"], ["v"], num_partitions=7).collect()}
    acc, want = 0, {}
    for k, v in rows:
        acc += v
        want[k] = acc
    assert got == want

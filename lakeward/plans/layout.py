"""Silver laid out for selective reads.

Rows are partitioned by order year (partition pruning), range-partitioned and
sorted on order date within each year so row-group statistics skip dates that
cannot match, and Parquet bloom filters on row_id, customer_id and product_id let
point lookups skip row groups that do not hold the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOOM_COLUMNS = ("row_id", "customer_id", "product_id")


def write_clustered(df: DataFrame, path: str, partition_by: list[str], sort_by: list[str],
                    bloom_columns: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` partitioned, range-clustered and sorted, with bloom filters; return it read back."""
    writer = (df.repartitionByRange(*[F.col(c) for c in [*partition_by, *sort_by]])
              .sortWithinPartitions(*partition_by, *sort_by)
              .write.mode("errorifexists").partitionBy(*partition_by))
    for c in bloom_columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_clustered_silver(silver: DataFrame, path: str) -> DataFrame:
    """Silver partitioned by order year, clustered by order date, with id bloom filters."""
    stored = write_clustered(silver, path, ["order_year"], ["order_date", "customer_id", "product_id", "row_id"],
                             BLOOM_COLUMNS)
    # Partition values come back as plain integers; restore silver's column type and order.
    return stored.withColumn("order_year", F.col("order_year").cast("smallint")).select(*silver.columns)

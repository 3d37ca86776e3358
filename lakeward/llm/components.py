"""Connected components of a graph by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.frames import stored


def _nearest(links: DataFrame, wanted: str = "true") -> DataFrame:
    """The ``wanted`` links (u, v), each with the smallest of u and all its neighbours."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    # Another key than the grouping's: the join then shuffles anew, and Spark can split a node with many links.
    least = least.select(F.xxhash64("u").alias("h"), F.col("u").alias("w"), F.least("u", "m").alias("m"))
    links = links.filter(wanted).withColumn("h", F.xxhash64("u"))
    return links.join(least, (links["h"] == least["h"]) & (links["u"] == least["w"])).select("u", "v", "m")


def _two_links(links: DataFrame, one: tuple[str, str], other: tuple[str, str]) -> DataFrame:
    """Two links (u, v) for each row, from the columns named; a union would compute the rows twice."""
    pairs = [F.struct(F.col(a).alias("u"), F.col(b).alias("v")) for a, b in (one, other)]
    return links.select(F.inline(F.array(*pairs)))


def _components(links: DataFrame) -> DataFrame:
    """Every node of links (u, v) with the smallest and the largest v it is linked to, its own number if it is a v."""
    return _two_links(links, ("u", "v"), ("v", "v")).groupBy("u").agg(F.min("v").alias("component"), F.max("v").alias("other"))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node: columns node and component, its smallest node.

    ``links`` has two columns of node numbers (long). Large stars tie a node's
    larger neighbours to its smallest one, small stars the smaller ones. The
    rounds needed grow with the logarithm of the number of nodes; each is
    stored in the shared checkpoint folder. They end as soon as every node has
    one component, which links that all lead to smallest nodes have from the start.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u != v")
    while _components(links).agg(F.count_if(F.col("component") < F.col("other"))).first()[0]:
        both = _two_links(links.distinct(), ("u", "v"), ("v", "u"))
        large = _nearest(both, "v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _two_links(_nearest(large), ("v", "m"), ("u", "m"))
        links = stored(small.filter("u != v").distinct())
    return _components(links).select(F.col("u").alias("node"), "component")

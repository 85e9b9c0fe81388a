"""Connected components of a graph whose nodes are 64-bit integers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from formcast.operators.reuse import checkpoint_rows
from formcast.operators.skew import salted_join


def build_spanning_stars(edges: np.ndarray) -> np.ndarray:
    """Reduce the edges to a spanning forest of (node, minimum node of its component) pairs."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    return np.column_stack([nodes, nodes[parent]])[nodes != nodes[parent]]


def _with_min_smaller_neighbour(edges_df: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``least``, the minimum of the smaller neighbours of each edge's ``endpoint_col`` node."""
    min_neighbour_df = edges_df.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("least")
    )
    return salted_join(
        edges_df.withColumn("node", col(endpoint_col)),
        min_neighbour_df,
        ["node"],
        "left",
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in either column of ``edges_df`` to ``root``, its component's minimum node.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a
    star. The edge count never grows, a chain converges in a logarithmic number of iterations, and
    a node's neighbours are only aggregated to their minimum, never collected. Self-loops are
    ignored.
    """
    high = col("high")
    low = col("low")
    min_neighbour = col("least")
    oriented_df = edges_df.select(
        greatest(*edges_df.columns), least(*edges_df.columns)
    ).toDF("high", "low")
    stars_df = checkpoint_rows(
        oriented_df.filter(high != low).withColumn("moved", lit(True))
    )
    while stars_df.filter("moved").count():
        large_star_df = _with_min_smaller_neighbour(stars_df, "low").select(
            high,
            coalesce(min_neighbour, low).alias("low"),
            min_neighbour.isNotNull().alias("moved"),
        )
        small_star_df = _with_min_smaller_neighbour(large_star_df, "high").select(
            when(low == min_neighbour, high).otherwise(low).alias("high"),
            min_neighbour.alias("low"),
            (col("moved") | (low != min_neighbour)).alias("moved"),
        )
        stars_df = checkpoint_rows(
            small_star_df.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
    return (
        stars_df.select(high, low)
        .union(stars_df.select(low, low).distinct())
        .toDF("node", "root")
    )

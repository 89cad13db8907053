"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, when

from mirante.llm.workspace import SaveFn


def connected_components(input_edges: DataFrame, save: SaveFn) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable over the ``left``/``right`` edges.

    The smallest node of each component is omitted from the result. Each step is an aggregation and a many-to-one
    join, so there is no limit on node degree.
    """
    edges = input_edges.select(
        greatest("left", "right").alias("high"), least("left", "right").alias("low")
    )
    edges = edges.where("high <> low")
    while True:
        endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
        nodes = endpoints.groupBy("node").agg(
            F.min("low").alias("component"), F.max("low").alias("other")
        )
        nodes = save(nodes.where("component < node"))
        # The graph has converged to stars once no node with a smaller neighbour has any other neighbour.
        if nodes.where("component <> other").isEmpty():
            return nodes.drop("other")
        labelled_edges = edges.join(nodes, col("low") == col("node"), "left")
        edges = save(
            labelled_edges.select(
                "high", coalesce("component", "low").alias("low")
            ).distinct()
        )

        min_neighbours = save(edges.groupBy("high").agg(F.min("low").alias("lowest")))
        new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
        edges = save(
            edges.join(min_neighbours, "high").select(
                new_high.alias("high"), col("lowest").alias("low")
            )
        )

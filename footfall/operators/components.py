"""Connected components of an undirected graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from footfall.operators.joins import join_lookup
from footfall.runtime import materialize, resolve_output_folder
from footfall.sinks.folder import Folder
from footfall.sinks.partitions import write_new_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of `edges` (two id columns) to its `root`, the minimum id in its component.

    Root nodes have no output row. Uses the alternating large-star and small-star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the number of edges
    never grows, long chains converge in few iterations, and a node's neighbours are only ever
    aggregated to their minimum.
    """
    # Write each iteration to a table. A checkpoint would inherit the size estimate of the
    # self-joins, which is squared repeatedly until the number is so large that planning stalls.
    temp_folder = Folder(
        edges.sparkSession,
        resolve_output_folder(edges.sparkSession, None, "components"),
    )
    edges = _ordered(edges)
    for iteration in count():
        edges = write_new_table(edges, f"{temp_folder.path}/{iteration}")
        if iteration:
            temp_folder.remove(str(iteration - 1))
        if _is_forest_of_stars(edges):
            return edges.toDF("node", "root")
        edges = _small_star(materialize(_large_star(edges)))


def _ordered(edges: DataFrame) -> DataFrame:
    """Normalize edges to (`high`, `low`) order, dropping self-loops and duplicates."""
    id_columns = edges.columns
    pairs = edges.select(
        greatest(*id_columns).alias("high"), least(*id_columns).alias("low")
    )
    return pairs.filter(col("high") != col("low")).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_lookup(edges, min_neighbours, "low", "left")
    return _ordered(joined.select("high", coalesce("lowest", "low").alias("low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum id among them."""
    joined = join_lookup(edges, _get_min_neighbours(edges), "high")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _ordered(joined.select(new_high.alias("high"), "lowest"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), F.count("*").alias("degree")
    )
    return degrees.filter((col("side") == 0) & (col("degree") > 1)).isEmpty()

"""Product co-occurrence and centrality, derived from clicks within sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sqrt, stack

from footfall.operators.cooccurrence import MIN_SHARED_BASKETS, get_top_neighbours
from footfall.operators.joins import join_lookup
from footfall.operators.markov import page_rank
from footfall.operators.timeline import with_lagged_values
from footfall.runtime import materialize
from footfall.sessions.summary import is_hot_session, session_actions
from footfall.sources.actions import filter_not_null

NUM_NEIGHBOURS = 5


def find_coclicked_products(
    actions: DataFrame, top_n: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Find each product's `top_n` co-clicked products by shared sessions, with cosine similarity."""
    basket_items = materialize(
        filter_not_null(actions, "session_id", "click_product_id")
        .select(
            col("session_id").alias("basket"), col("click_product_id").alias("item")
        )
        .distinct()
    )
    session_counts = materialize(
        basket_items.groupBy("item")
        .agg(count("*").alias("sessions"))
        .filter(col("sessions") >= MIN_SHARED_BASKETS)
    )
    neighbours = get_top_neighbours(
        join_lookup(basket_items, session_counts, "item", "semi"), top_n
    )
    neighbours_with_counts = join_lookup(
        neighbours.join(session_counts, "item"),
        session_counts.toDF("neighbour", "neighbour_sessions"),
        "neighbour",
        costly_facts=True,
    )
    norm = sqrt(col("sessions").cast("double") * col("neighbour_sessions"))
    return neighbours_with_counts.select(
        col("item").alias("product_id"),
        col("neighbour").alias("neighbor_id"),
        col("rank").alias("neighbor_rank"),
        col("shared").alias("shared_sessions"),
        (col("shared") / norm).alias("cosine"),
    )


def compute_click_centrality(actions: DataFrame) -> DataFrame:
    """Compute product PageRank over the transitions between consecutively clicked products."""
    order_cols = ["action_second", "click_product_id"]
    clicks = (
        session_actions(actions, "click_product_id")
        .select("session_id", *order_cols)
        .distinct()
    )
    clicks = clicks.withColumn("moves", lit(1))
    partition_cols = ["session_id"]
    is_hot = is_hot_session(actions)
    transitions = materialize(
        with_lagged_values(
            clicks,
            partition_cols,
            order_cols,
            "click_product_id",
            "moves",
            collapse_runs=True,
            busy=is_hot,
        )
        .groupBy(
            col("previous_1").alias("source"), col("click_product_id").alias("target")
        )
        .agg(F.sum("moves").alias("moves"))
    )
    endpoints = stack(lit(2), "source", "moves", "target", lit(0).cast("long"))
    nodes = (
        filter_not_null(transitions.select(endpoints.alias("node", "moves")), "node")
        .groupBy("node")
        .agg(F.sum("moves").alias("out_moves"))
    )
    return page_rank(nodes, filter_not_null(transitions, "source")).withColumnRenamed(
        "node", "product_id"
    )

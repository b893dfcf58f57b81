"""Detection of accounts that are likely controlled by the same person."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from footfall.operators.components import connected_components
from footfall.operators.joins import join_lookup
from footfall.operators.sets import find_similar_sets
from footfall.runtime import materialize
from footfall.sources.actions import filter_not_null


def group_linked_accounts(actions: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Group accounts by shared sessions; return each user's group, its size and blacklisted count.

    Each user in a session gets an edge to the session's lowest user ID. This yields the same
    connected components as adding an edge for every pair of users.
    """
    session_users = materialize(
        filter_not_null(actions, "user_id").select("session_id", "user_id").distinct()
    )
    shared_sessions = materialize(
        filter_not_null(session_users, "session_id")
        .groupBy("session_id")
        .agg(F.min("user_id").alias("lowest_user"), count("*").alias("users"))
        .filter(col("users") > 1)
    )
    edges = join_lookup(session_users, shared_sessions, "session_id").select(
        "user_id", "lowest_user"
    )
    components = connected_components(edges).toDF("user_id", "root")
    blacklisted_users = blacklist.groupBy("user_id").agg(lit(True).alias("is_listed"))

    members = materialize(
        session_users.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .join(blacklisted_users, "user_id", "left")
        .select("user_id", coalesce("root", "user_id").alias("group_id"), "is_listed")
    )
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("group_size"), count("is_listed").alias("listed_users")
    )
    return join_lookup(members, materialize(group_stats), "group_id").select(
        "user_id", "group_id", "group_size", "listed_users"
    )


def find_similar_users(
    actions: DataFrame, threshold: Fraction = Fraction(1, 2), min_products: int = 5
) -> DataFrame:
    """Find all user pairs whose clicked products have Jaccard similarity of at least `threshold`."""
    clicked_products = filter_not_null(actions, "user_id", "click_product_id").select(
        col("user_id").alias("owner"), col("click_product_id").alias("element")
    )
    pairs = find_similar_sets(
        materialize(clicked_products.distinct()), threshold, min_products
    )
    return pairs.toDF("user_id", "other_user_id", "shared_products", "jaccard")

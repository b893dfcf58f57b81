"""Product recommendations based on each user's category affinity.

A user is modelled as choosing a scope (the `shelf` column), then a product within it in proportion
to the product's distinct users. A scope is either a category, weighted by the number of products
the user clicked in it, or the global scope, which has a small fixed weight. This needs only
aggregations and equi-joins, and avoids a cross join of users and products.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    explode,
    least,
    lit,
    mode,
    sequence,
    when,
)

from footfall.operators.joins import join_lookup
from footfall.operators.ranking import add_row_numbers, get_top_n_per_group
from footfall.runtime import materialize
from footfall.sources.actions import filter_not_null, get_timed_actions

NUM_RECOMMENDATIONS = 10
GLOBAL_SCOPE = "all"
GLOBAL_SCOPE_WEIGHT = 2.0

_USER_PRODUCT_KEY = ["user_id", "product_id"]
_RANKS_PER_ROW = 1000


def get_user_product_clicks(actions: DataFrame) -> DataFrame:
    """Return the timestamped product clicks of logged-in users."""
    clicks = get_timed_actions(actions, "user_id", "click_product_id")
    return clicks.withColumnRenamed("click_product_id", "product_id")


class Recommender:
    """Recommends `count` unclicked products per user, trained on `get_user_product_clicks`."""

    def __init__(self, clicks: DataFrame, count: int = NUM_RECOMMENDATIONS):
        self._count = count
        self._history = materialize(
            clicks.groupBy(*_USER_PRODUCT_KEY).agg(
                F.min("click_category_id").alias("category_id")
            )
        )
        self._candidates = materialize(self._unclicked_leaders(self._shelves()))

    def _shelves(self) -> DataFrame:
        """Return each product's rank (`place`) and user `share` in its category and globally."""
        products = self._history.groupBy("product_id").agg(
            F.count("*").alias("users"),
            mode("category_id", True).cast("string").alias("shelf"),
        )
        scoped = products.withColumn(
            "shelf", explode(array("shelf", lit(GLOBAL_SCOPE)))
        )
        scoped = materialize(filter_not_null(scoped, "shelf"))
        totals = scoped.groupBy("shelf").agg(F.sum("users").alias("shelf_users"))
        order_by = [desc("users"), "product_id"]
        ranked = add_row_numbers(
            join_lookup(scoped, totals, "shelf"), ["shelf"], order_by, "place"
        )
        share = (col("users") / col("shelf_users")).alias("share")
        return materialize(ranked.select("shelf", "place", "product_id", share))

    def _unclicked_leaders(self, rankings: DataFrame) -> DataFrame:
        """Return the top unclicked products in each of a user's scopes, with their scores.

        If a user clicked n products in a scope, only its top n + `count` need to be considered.
        """
        weight = when(col("shelf") == GLOBAL_SCOPE, GLOBAL_SCOPE_WEIGHT).otherwise(
            col("count")
        )
        max_rank = col("count") + self._count
        block_end = least(col("block") + (_RANKS_PER_ROW - 1), max_rank)
        candidate_ranks = (
            join_lookup(
                self._history, rankings.select("product_id", "shelf"), "product_id"
            )
            .groupBy("user_id", "shelf")
            .count()
            .withColumn(
                "interest", weight / F.sum(weight).over(Window.partitionBy("user_id"))
            )
            .withColumn(
                "block", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW)))
            )
            .repartition("user_id", "block")
            .withColumn("place", explode(sequence("block", block_end)))
        )
        return (
            join_lookup(
                candidate_ranks, rankings, ["shelf", "place"], costly_facts=True
            )
            .join(self._history, _USER_PRODUCT_KEY, "anti")
            .select(
                *_USER_PRODUCT_KEY,
                "shelf",
                (col("interest") * col("share")).alias("score")
            )
        )

    def recommend(self) -> DataFrame:
        """Return each user's recommended products with their `product_rank` and `score`."""
        return self._best(
            self._candidates.groupBy(*_USER_PRODUCT_KEY).agg(
                F.sum("score").alias("score")
            )
        )

    def recommend_popular(self) -> DataFrame:
        """Return the popularity baseline: each user's unclicked products with the most users."""
        return self._best(self._candidates.filter(col("shelf") == GLOBAL_SCOPE))

    def _best(self, scored: DataFrame) -> DataFrame:
        order_by = [desc("score"), "product_id"]
        ranked = get_top_n_per_group(
            scored, ["user_id"], order_by, self._count, "product_rank"
        )
        return ranked.select("user_id", "product_rank", "product_id", "score")

    def hit_rate(
        self, recommendations: DataFrame, test_clicks: DataFrame
    ) -> float | None:
        """Return the fraction of known users with new-product clicks who click a recommendation."""
        new_clicks = (
            test_clicks.select(*_USER_PRODUCT_KEY)
            .distinct()
            .join(self._history, _USER_PRODUCT_KEY, "anti")
        )
        user_hits = (
            new_clicks.join(recommendations, _USER_PRODUCT_KEY, "left")
            .groupBy("user_id")
            .agg((F.count("product_rank") > 0).cast("double").alias("hit"))
            .join(self._history.select("user_id").distinct(), "user_id", "semi")
        )
        return user_hits.agg(avg("hit")).first()[0]

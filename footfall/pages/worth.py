"""Page value, measured as the probability that a visitor on the page eventually pays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from footfall.operators.joins import join_lookup
from footfall.operators.markov import compute_success_probabilities
from footfall.pages.steps import page_steps, with_previous_pages
from footfall.runtime import materialize
from footfall.sources.actions import filter_not_null


def compute_payment_probabilities(views: DataFrame) -> DataFrame:
    """Compute each page's view count and payment probability, up to each session's first payment.

    Page transitions are modelled as an absorbing Markov chain that ends in a payment or an exit.
    """
    sort_key = struct("action_second", "page_id")
    first_payments = materialize(
        filter_not_null(views, "pay_product_ids")
        .groupBy("session_id")
        .agg(F.min(sort_key).alias("paid_at"))
    )
    payment_views = first_payments.select("session_id", "paid_at.*")
    browsing_views = join_lookup(views, first_payments, "session_id", "left").filter(
        col("paid_at").isNull() | (sort_key < col("paid_at"))
    )
    transitions = materialize(
        with_previous_pages(
            page_steps(
                browsing_views.select(*payment_views.columns).unionByName(payment_views)
            )
        )
        .groupBy(col("previous_1").alias("source"), col("page_id").alias("target"))
        .agg(F.sum("views").alias("moves"))
    )

    visits = transitions.groupBy(col("target").alias("node")).agg(
        F.sum("moves").alias("visits")
    )
    successes = payment_views.groupBy(col("page_id").alias("node")).agg(
        count("*").alias("successes")
    )
    pages = visits.join(successes, "node", "left").fillna(0)
    return compute_success_probabilities(
        pages, filter_not_null(transitions, "source")
    ).select(
        col("node").alias("page_id"),
        col("visits").alias("view_count"),
        col("chance").alias("pay_probability"),
    )

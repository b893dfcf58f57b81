"""The click-order-payment funnel and unpaid order detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    timestamp_seconds,
    when,
)

from footfall.functions.numbers import rounded_ratio
from footfall.functions.text import id_list
from footfall.functions.times import DAY
from footfall.products.catalogue import get_product_labels
from footfall.sources.actions import (
    STAGE_COUNT_COLUMNS,
    filter_not_null,
    count_funnel_stages,
    get_timed_actions,
)

PAYMENT_WINDOW_SECONDS = DAY


def compute_product_funnel(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute clicks, orders, payments and payments per order for each product, even if delisted."""
    return (
        count_funnel_stages(actions, "product")
        .join(get_product_labels(products), "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "product_status",
            *STAGE_COUNT_COLUMNS,
            rounded_ratio(col("pay_count"), col("order_count")).alias("pay_rate"),
        )
    )


def find_unpaid_items(
    actions: DataFrame, window_seconds: int = PAYMENT_WINDOW_SECONDS
) -> DataFrame:
    """Find ordered products that the user did not pay for within `window_seconds`.

    Time is bucketed into periods of `window_seconds`. Only the last payment in an order's period
    and the first in the next need checking, so each order joins to one aggregated row instead of
    every payment. `still_open` flags items whose payment window extends past the end of the log.
    """
    timed_actions = get_timed_actions(actions, "user_id")
    action_second = col("action_second")
    join_keys = ["user_id", "product_id", "period"]

    def explode_product_ids(ids_col: str) -> DataFrame:
        return filter_not_null(timed_actions, ids_col).select(
            "user_id",
            "action_second",
            floor(action_second / window_seconds).alias("period"),
            explode(id_list(col(ids_col))).alias("product_id"),
        )

    payment_bounds = (
        explode_product_ids("pay_product_ids")
        .withColumn("ahead", explode(array(lit(0), lit(1))))
        .withColumn("period", col("period") - col("ahead"))
        .groupBy(*join_keys)
        .agg(
            F.max(when(col("ahead") == 0, action_second)).alias("last_in_period"),
            F.min(when(col("ahead") == 1, action_second)).alias("first_in_next"),
        )
    )
    is_paid = (col("last_in_period") >= action_second) | (
        col("first_in_next") <= action_second + window_seconds
    )
    log_end = timed_actions.agg(F.max(action_second)).scalar()
    return (
        explode_product_ids("order_product_ids")
        .distinct()
        .join(payment_bounds, join_keys, "left")
        .filter(~is_paid.eqNullSafe(True))
        .select(
            "user_id",
            timestamp_seconds(action_second).alias("order_time"),
            "product_id",
            (action_second + window_seconds > log_end).alias("still_open"),
        )
    )

"""Action log filters and aggregations shared by several jobs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, explode, lit, posexplode, when

from footfall.functions.text import id_list
from footfall.functions.times import parse_timestamp_seconds, is_valid_timestamp

STAGE_COUNT_COLUMNS = ("click_count", "order_count", "pay_count")


@dataclass(frozen=True)
class DateRange:
    """Inclusive bounds on `action_date`, compared as strings. `None` means unbounded."""

    start: str | None = None
    end: str | None = None

    def contains(self, date_col: Column) -> Column:
        """Return a range predicate that can be pushed down for partition pruning."""
        in_range = lit(True)
        if self.start is not None:
            in_range &= date_col >= self.start
        if self.end is not None:
            in_range &= date_col <= self.end
        return in_range


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, allows predicate pushdown."""
    for column in columns:
        df = df.filter(col(column).isNotNull())
    return df


def get_timed_actions(actions: DataFrame, *required_columns: str) -> DataFrame:
    """Keep actions with a valid timestamp and non-null `required_columns`; add `action_second`."""
    action_time = col("action_time")
    valid_actions = filter_not_null(actions, *required_columns).filter(
        is_valid_timestamp(action_time)
    )
    return valid_actions.withColumn(
        "action_second", parse_timestamp_seconds(action_time)
    )


def action_type_conditions() -> dict[str, Column]:
    """Return predicates for search, product click, order and payment. A row may match several."""
    return {
        "search": col("search_keyword") != "",
        "click": col("click_product_id").isNotNull(),
        "order": col("order_product_ids").isNotNull(),
        "pay": col("pay_product_ids").isNotNull(),
    }


def action_type_counts() -> list[Column]:
    """Return the `search_count`, `click_count`, `order_count` and `pay_count` aggregates."""
    return [
        count_if(condition).alias(f"{name}_count")
        for name, condition in action_type_conditions().items()
    ]


def get_distinct_payments(actions: DataFrame) -> DataFrame:
    """Return the distinct `(user_id, pay_second)` pairs of payment actions."""
    payments = get_timed_actions(actions, "user_id", "pay_product_ids")
    return payments.select(
        "user_id", col("action_second").alias("pay_second")
    ).distinct()


def count_funnel_stages(actions: DataFrame, entity: str, *keys: str) -> DataFrame:
    """Count clicks, orders and payments by `keys` and `entity` (`category` or `product`).

    The entity's three ID columns are unpivoted first, so a single scan and aggregation produce
    all three counts, including zeros.
    """
    clicked = col(f"click_{entity}_id")
    ordered = col(f"order_{entity}_ids")
    paid = col(f"pay_{entity}_ids")
    stages = array(
        when(clicked.isNotNull(), array(clicked)), id_list(ordered), id_list(paid)
    )
    return (
        actions.filter(clicked.isNotNull() | ordered.isNotNull() | paid.isNotNull())
        .select(*keys, posexplode(stages).alias("stage", "ids"))
        .select(*keys, "stage", explode("ids").alias(f"{entity}_id"))
        .groupBy(*keys, f"{entity}_id")
        .agg(
            *[
                count_if(col("stage") == i).alias(name)
                for i, name in enumerate(STAGE_COUNT_COLUMNS)
            ]
        )
    )

"""Build the daily traffic overview from catalog tables and publish it to the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from footfall.runtime import materialize
from footfall.sources.actions import DateRange, action_type_conditions
from footfall.sources.tables import read_catalog_table, cast_to_schema

_COUNT_COLUMNS = (
    "action_count",
    "session_count",
    "user_count",
    "registered_users",
    "search_count",
    "click_count",
    "order_count",
    "pay_count",
    "payer_count",
)


def build_daily_overview(
    actions: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Count actions by type and distinct sessions, users and payers per `action_date`.

    Only clicks on products in `products` are counted. Actions are pre-aggregated by user, session
    and product before any join or distinct count, so a bot is reduced to one row per day.
    """
    type_conditions = {
        action_type: condition
        for action_type, condition in action_type_conditions().items()
        if action_type != "click"
    }
    registered_users = users.select(
        "user_id", lit(1).alias("registered_users")
    ).distinct()
    has_user_id = col("user_id").isNotNull()
    user_counts = (
        actions.groupBy("action_date", "user_id")
        .agg(
            count("*").alias("action_count"),
            *[
                count_if(condition).alias(f"{action_type}_count")
                for action_type, condition in type_conditions.items()
            ],
        )
        .join(registered_users, "user_id", "left")
        .withColumn("user_count", has_user_id.cast("int"))
        .withColumn("payer_count", (has_user_id & (col("pay_count") > 0)).cast("int"))
    )
    session_counts = actions.groupBy("action_date").agg(
        count_distinct("session_id").alias("session_count")
    )
    click_counts = (
        actions.groupBy("action_date", col("click_product_id").alias("product_id"))
        .agg(count("*").alias("click_count"))
        .join(products, "product_id", "semi")
    )
    partial_counts = user_counts.unionByName(session_counts, True).unionByName(
        click_counts, True
    )
    totals = [coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS]
    return partial_counts.groupBy("action_date").agg(*totals)


def publish_overview(
    spark: SparkSession,
    target_table: str,
    actions: str = "user_visit_action",
    users: str = "user_info",
    products: str = "product_info",
    dates: DateRange = DateRange(),
    location: str | None = None,
) -> DataFrame:
    """Write the overview of the input tables for `dates` to `target_table` and return that table.

    Rows in the date range are replaced and all others are preserved. At one row per day the table
    is too small to partition, so it is fully overwritten. A new table is created at `location`,
    which defaults to the warehouse directory.
    """
    source_tables = {
        "user_visit_action": actions,
        "user_info": users,
        "product_info": products,
    }
    action_log, *lookups = (
        cast_to_schema(read_catalog_table(spark, table_name), schema_name)
        for schema_name, table_name in source_tables.items()
    )
    in_date_range = dates.contains(col("action_date"))
    overview = build_daily_overview(action_log.filter(in_date_range), *lookups)
    if spark.catalog.tableExists(target_table):
        unchanged_rows = spark.table(target_table).filter(
            ~in_date_range.eqNullSafe(True)
        )
        materialize(unchanged_rows.unionByName(overview)).write.insertInto(
            target_table, overwrite=True
        )
    else:
        overview.write.saveAsTable(
            target_table, "parquet", **({"path": location} if location else {})
        )
    return spark.table(target_table)

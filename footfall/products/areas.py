"""Product clicks by city and by sales area."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping,
    lit,
    when,
)

from footfall.functions.numbers import sum_if
from footfall.functions.text import collect_id_name_labels, register_sql_functions
from footfall.operators.joins import join_lookup
from footfall.operators.ranking import get_top_n_per_group
from footfall.products.catalogue import is_own_product, product_status
from footfall.sources.actions import filter_not_null
from footfall.sources.tasks import Task, filter_by_task_dates, per_task

TOP_PRODUCT_COUNT = 3

# Sales areas by business level. Unlisted areas default to OTHER_AREA_LEVEL.
AREA_LEVELS = {
    "A级": ("华北", "华东"),
    "B级": ("华南", "华中"),
    "C级": ("西北", "西南"),
}
OTHER_AREA_LEVEL = "D级"

CLICKS_BY_AREA_AND_STATUS_SQL = """
SELECT
    area,
    raw_status,
    sum(click_count) AS click_count,
    ordered_comma_list(collect_set(struct(city_id, city_label))) AS city_infos
FROM (SELECT *, concat_long_string(city_id, city_name, ':') AS city_label FROM {clicks})
JOIN (
    SELECT DISTINCT product_id, json_field(extend_info, 'product_status') AS raw_status
    FROM {products}
) USING (product_id)
GROUP BY area, raw_status
"""


def area_level(
    area: Column, levels: Mapping[str, Sequence[str]] = AREA_LEVELS
) -> Column:
    """Map a sales area to its business level."""
    level_cases = [when(area.isin(*areas), level) for level, areas in levels.items()]
    return coalesce(*level_cases, lit(OTHER_AREA_LEVEL))


def filter_product_clicks(actions: DataFrame) -> DataFrame:
    """Return product clicks with a non-null city, renaming `click_product_id` to `product_id`."""
    clicks = filter_not_null(actions, "click_product_id", "city_id")
    return clicks.withColumnRenamed("click_product_id", "product_id")


def count_clicks_by_city(
    actions: DataFrame, cities: DataFrame, *group_cols: str
) -> DataFrame:
    """Count clicks per known city and product, adding the city's name and area.

    Aggregating first avoids skew: later joins see a popular product once per city, not per click.
    """
    counts = (
        filter_product_clicks(actions)
        .groupBy(*group_cols, "city_id", "product_id")
        .agg(count("*").alias("click_count"))
    )
    city_clicks = join_lookup(counts, cities, "city_id", costly_facts=True)
    return city_clicks.select(
        *group_cols, "city_id", "product_id", "city_name", "area", "click_count"
    )


def aggregate_clicks_by_area(city_clicks: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate `count_clicks_by_city` output by area and product, listing the source cities."""
    return city_clicks.groupBy(*group_cols, "area", "product_id").agg(
        F.sum("click_count").alias("click_count"),
        collect_id_name_labels("city_id", "city_name").alias("city_infos"),
    )


def get_top_products_per_area(
    actions: DataFrame,
    cities: DataFrame,
    products: DataFrame,
    tasks: Sequence[Task],
    top_n: int = TOP_PRODUCT_COUNT,
) -> DataFrame:
    """Return the most clicked catalogue products per task and area, breaking ties by lowest id.

    City lists are built and JSON is parsed only for the top products.
    """
    city_clicks = per_task(
        count_clicks_by_city(filter_by_task_dates(actions, tasks), cities, "date_zone"),
        tasks,
    )
    totals = (
        city_clicks.groupBy("product_id", "task_id", "area")
        .agg(F.sum("click_count").alias("click_count"))
        .join(products, "product_id", "semi")
    )
    order_cols = [desc("click_count"), "product_id"]
    top_products = get_top_n_per_group(
        totals, ["area", "task_id"], order_cols, top_n, "place"
    ).select("task_id", "product_id", col("area").alias("won_in"))
    top_product_clicks = city_clicks.join(
        broadcast(top_products), ["task_id", "product_id"]
    ).filter(col("area").eqNullSafe(col("won_in")))
    enriched = products.join(
        broadcast(aggregate_clicks_by_area(top_product_clicks, "task_id")), "product_id"
    )
    return enriched.select(
        "task_id",
        "area",
        area_level(col("area")).alias("area_level"),
        "product_id",
        "city_infos",
        "click_count",
        "product_name",
        product_status(),
    ).distinct()


def compute_click_rollup(
    actions: DataFrame, cities: DataFrame, products: DataFrame
) -> DataFrame:
    """Roll up clicks, distinct users/products and first-party clicks by city, area and overall."""
    product_ownership = products.select(
        "product_id", is_own_product().alias("is_own")
    ).distinct()
    clicks_with_area = join_lookup(
        filter_product_clicks(actions), cities.select("city_id", "area"), "city_id"
    )
    # Pre-aggregate each user and product to one row per city before grouping sets expand the rows.
    member_counts = (
        join_lookup(clicks_with_area, product_ownership, "product_id")
        .unpivot(
            ["area", "city_id", "is_own"], ["user_id", "product_id"], "kind", "member"
        )
        .groupBy("area", "city_id", "kind", "member")
        .agg(count("*").alias("clicks"), count_if("is_own").alias("own_clicks"))
    )
    rollup_levels = [["area", "city_id"], ["area"], []]
    grain = (
        when(grouping("area") == 1, "total")
        .when(grouping("city_id") == 1, "area")
        .otherwise("city")
    )
    counts_by_level = member_counts.groupingSets(
        [[*level, "kind", "member"] for level in rollup_levels],
        "area",
        "city_id",
        "kind",
        "member",
    ).agg(
        grain.alias("grain"),
        F.sum("clicks").alias("clicks"),
        F.sum("own_clicks").alias("own_clicks"),
    )
    is_product = col("kind") == "product_id"
    return counts_by_level.groupBy("grain", "area", "city_id").agg(
        sum_if(is_product, "clicks").alias("click_count"),
        count_if(~is_product & col("member").isNotNull()).alias("user_count"),
        count_if(is_product).alias("product_count"),
        sum_if(is_product, "own_clicks").alias("self_clicks"),
    )


def count_clicks_by_status(
    actions: DataFrame, cities: DataFrame, products: DataFrame
) -> DataFrame:
    """Count clicks per area and raw `product_status` using Spark SQL and the SQL helpers."""
    spark = actions.sparkSession
    register_sql_functions(spark)
    clicks = count_clicks_by_city(actions, cities)
    return spark.sql(CLICKS_BY_AREA_AND_STATUS_SQL, clicks=clicks, products=products)

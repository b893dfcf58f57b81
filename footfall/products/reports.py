"""Entry points for product reports that read a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from footfall.products import areas, orders, related
from footfall.sources.tables import Source, Warehouse
from footfall.sources.tasks import get_valid_tasks


def area_product_clicks(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count clicks per product and sales area, listing the source cities."""
    warehouse = Warehouse(spark, data_dir)
    return areas.aggregate_clicks_by_area(
        areas.count_clicks_by_city(warehouse.actions, warehouse.cities)
    )


def area_top3_product(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the three most clicked products per sales area for each product task."""
    warehouse = Warehouse(spark, data_dir)
    tasks = get_valid_tasks(warehouse.tasks, "product")
    return areas.get_top_products_per_area(
        warehouse.actions, warehouse.cities, warehouse.products, tasks
    )


def area_city_click_rollup(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Roll up product clicks, distinct users and first-party clicks by city, area and overall."""
    warehouse = Warehouse(spark, data_dir)
    return areas.compute_click_rollup(
        warehouse.actions, warehouse.cities, warehouse.products
    )


def sql_helper_report(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count clicks by area and raw product status using the library's SQL functions."""
    warehouse = Warehouse(spark, data_dir)
    return areas.count_clicks_by_status(
        warehouse.actions, warehouse.cities, warehouse.products
    )


def product_funnel_counts(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count clicks, orders and payments per product, with its name, seller type and payment rate."""
    warehouse = Warehouse(spark, data_dir)
    return orders.compute_product_funnel(warehouse.actions, warehouse.products)


def unpaid_orders(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return ordered products that were not paid for within 24 hours."""
    return orders.find_unpaid_items(Warehouse(spark, data_dir).actions)


def product_coclick_neighbors(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the five products most often clicked in the same sessions as each product."""
    return related.find_coclicked_products(Warehouse(spark, data_dir).actions)


def product_click_rank(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each product's PageRank in the click transition graph."""
    return related.compute_click_centrality(Warehouse(spark, data_dir).actions)

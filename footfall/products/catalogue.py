"""Product catalogue helpers. The catalogue export may contain duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from footfall.functions.text import json_field


def is_own_product() -> Column:
    """Return whether `extend_info` marks a first-party product; false for malformed JSON."""
    return json_field("extend_info", "product_status").eqNullSafe("0")


def product_status() -> Column:
    """Return the product's seller type: `Self` or `Third Party`."""
    return (
        when(is_own_product(), "Self").otherwise("Third Party").alias("product_status")
    )


def get_product_labels(products: DataFrame) -> DataFrame:
    """Return deduplicated products with their name and seller type."""
    return products.select("product_id", "product_name", product_status()).distinct()

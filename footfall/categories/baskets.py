"""Market basket analysis of categories that are ordered together."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, size

from footfall.functions.text import comma_list, id_list
from footfall.operators.joins import shuffle_partitions
from footfall.runtime import create_literal_table, materialize
from footfall.sources.actions import filter_not_null

_SCHEMA = "category_ids string, set_size int, basket_count bigint, support double"


def find_frequent_itemsets(
    actions: DataFrame, min_support: Fraction = Fraction(2, 1000), min_baskets: int = 5
) -> DataFrame:
    """Find the category itemsets in orders that meet both `min_baskets` and `min_support`."""
    categories = array_distinct(id_list(col("order_category_ids")))
    baskets = materialize(
        filter_not_null(actions, "order_category_ids")
        .select(categories.alias("items"))
        .filter(size("items") > 0)
    )
    total = baskets.count()
    min_count = max(min_baskets, math.ceil(min_support * total))
    if min_count > total:
        return create_literal_table(actions.sparkSession, [], _SCHEMA)

    # FPGrowth rounds minSupport * total up to a count; subtracting 0.5 avoids floating-point error.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / total,
        numPartitions=shuffle_partitions(actions.sparkSession),
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        comma_list(col("items")).alias("category_ids"),
        size("items").alias("set_size"),
        col("freq").alias("basket_count"),
        (col("freq") / total).alias("support"),
    )

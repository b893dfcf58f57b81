"""Top-N item neighbours by basket co-occurrence. Results are exact for baskets of any size.

Pairs are enumerated only within small baskets, where the number of pairs per item is bounded.
Large baskets, such as a crawler's, are counted without enumerating their item pairs:

- Items in exactly the same large baskets form an equivalence class. Their large-basket counts are
  identical, so only the lowest few ids of a class can be neighbours through large baskets alone.
- Such neighbours are searched for only if a class is in enough large baskets to compete with its
  small-basket results. The search is quadratic in the classes per basket, but shuffles no pairs.
- The large baskets shared by each candidate pair are then counted with a lookup join.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from footfall.functions.numbers import sum_if
from footfall.operators.joins import join_lookup, shuffle_partitions
from footfall.operators.ranking import get_top_n_per_group
from footfall.operators.sets import count_shared_elements, set_fingerprint
from footfall.runtime import materialize

SMALL_BASKET_THRESHOLD = 256
MIN_SHARED_BASKETS = 2
BLOCK_CLASSES = 2000


def get_top_neighbours(
    basket_items: DataFrame, top_n: int, small_basket: int = SMALL_BASKET_THRESHOLD
) -> DataFrame:
    """Return the `top_n` `neighbour`s of each `item` that share at least two baskets with it.

    `basket_items` holds distinct `(basket, item)` rows and is read several times. The result has
    the `shared` basket count and a `rank`; ties are broken by the lower neighbour id.
    """
    basket_sizes = materialize(
        basket_items.groupBy("basket").agg(count("*").alias("size"))
    )
    large_baskets = materialize(
        basket_sizes.filter(
            col("size") > _choose_basket_size_threshold(basket_sizes, small_basket)
        )
    )
    if large_baskets.isEmpty():
        pairs = _count_small_basket_pairs(basket_items)
    else:
        pairs = _add_large_baskets(
            _count_small_basket_pairs(
                join_lookup(basket_items, large_baskets, "basket", "anti")
            ),
            materialize(join_lookup(basket_items, large_baskets, "basket")),
            top_n,
        )
    frequent_pairs = pairs.filter(col("shared") >= MIN_SHARED_BASKETS)
    return get_top_n_per_group(
        frequent_pairs, ["item"], [desc("shared"), "neighbour"], top_n, "rank"
    )


def _choose_basket_size_threshold(basket_sizes: DataFrame, small_basket: int) -> int:
    """Return the maximum basket size for pair enumeration: `small_basket` or a multiple of it.

    The threshold is raised only if input rows still average at most `small_basket` pairs each.
    A higher threshold leaves fewer large baskets, and therefore fewer equivalence classes.
    """
    size = col("size")
    limits = [small_basket * factor for factor in (16, 8, 4, 2)]
    max_pairs = F.sum(size) * small_basket
    feasible_limits = [
        when(sum_if(size <= limit, size * size) <= max_pairs, limit) for limit in limits
    ]
    return basket_sizes.agg(coalesce(*feasible_limits, lit(small_basket))).first()[0]


def _count_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Count shared baskets once per unordered item pair, then emit the pair in both directions."""
    subsequent_items = F.slice("items", col("place") + 2, F.size("items"))
    pair_counts = (
        basket_items.groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items", posexplode("items").alias("place", "low"))
        .select("low", explode(subsequent_items).alias("high"))
        .groupBy("low", "high")
        .agg(count("*").alias("shared"))
    )
    symmetric_pairs = stack(lit(2), "low", "high", "high", "low").alias(
        "item", "neighbour"
    )
    return pair_counts.select(symmetric_pairs, "shared")


def _add_large_baskets(
    pairs: DataFrame, basket_items: DataFrame, top_n: int
) -> DataFrame:
    """Add large-basket counts to `pairs`, plus pairs that could rank on large baskets alone."""
    classes = materialize(
        basket_items.groupBy("item").agg(
            set_fingerprint("basket").alias("set"), count("*").alias("size")
        )
    )
    memberships = materialize(
        join_lookup(basket_items, classes.select("item", "set"), "item")
        .select("set", col("basket").alias("element"), "size")
        .distinct()
    )
    pairs = materialize(pairs)
    candidate_classes = _find_candidate_classes(pairs, classes, top_n)
    candidate_pairs = materialize(
        pairs.unionByName(
            _get_large_basket_candidates(classes, memberships, candidate_classes, top_n)
        )
        .groupBy("item", "neighbour")
        .agg(F.sum("shared").alias("shared"))
    )

    neighbour_classes = classes.toDF("neighbour", "other_set", "other_size")
    enriched_pairs = join_lookup(candidate_pairs, classes, "item", "left")
    enriched_pairs = materialize(
        join_lookup(enriched_pairs, neighbour_classes, "neighbour", "left")
    )
    class_pairs = (
        enriched_pairs.select("set", "size", "other_set", "other_size")
        .dropna()
        .distinct()
    )
    overlaps = count_shared_elements(class_pairs, memberships)
    overlaps = materialize(
        overlaps.select("set", "other_set", col("shared").alias("more"))
    )
    return join_lookup(enriched_pairs, overlaps, ["set", "other_set"], "left").select(
        "item", "neighbour", (col("shared") + coalesce("more", lit(0))).alias("shared")
    )


def _find_candidate_classes(
    pairs: DataFrame, classes: DataFrame, top_n: int
) -> DataFrame:
    """Return classes with an item whose Nth small-basket neighbour large baskets could displace."""
    top_pairs = get_top_n_per_group(pairs, ["item"], [desc("shared")], top_n, "place")
    thresholds = classes.join(top_pairs.filter(col("place") == top_n), "item", "left")
    is_candidate = col("size") >= greatest("shared", lit(MIN_SHARED_BASKETS))
    return materialize(thresholds.filter(is_candidate).select("set").distinct())


def _get_large_basket_candidates(
    classes: DataFrame, memberships: DataFrame, candidate_classes: DataFrame, top_n: int
) -> DataFrame:
    """Return the top neighbours of candidate items by large baskets alone, with `shared` set to 0."""
    # Keep one extra item per class, because self-pairs are filtered out later.
    lowest_ids = get_top_n_per_group(classes, ["set"], ["item"], top_n + 1, "place")
    lowest_ids = materialize(lowest_ids.filter(col("size") >= MIN_SHARED_BASKETS))
    class_metadata = (
        memberships.groupBy("set")
        .agg(F.max(struct("size", "element"))["element"].alias("largest"))
        .join(
            lowest_ids.filter("place = 1").select("set", col("item").alias("leader")),
            "set",
        )
    )
    class_baskets = materialize(
        join_lookup(memberships.drop("size"), class_metadata, "set")
    )
    nearest_classes = _find_nearest_classes(
        join_lookup(class_baskets, candidate_classes, "set", "semi"),
        class_baskets,
        top_n + 1,
    )

    class_items = lowest_ids.join(class_metadata, "set").select(
        col("leader").alias("other"), "item"
    )
    neighbours = join_lookup(
        materialize(nearest_classes), class_items, "other"
    ).withColumnRenamed("item", "neighbour")
    top_neighbours = get_top_n_per_group(
        neighbours, ["leader"], [desc("shared"), "neighbour"], top_n + 1, "place"
    )
    top_neighbours = materialize(
        top_neighbours.join(class_metadata, "leader").select("set", "neighbour")
    )
    return (
        join_lookup(classes, top_neighbours, "set")
        .filter(col("item") != col("neighbour"))
        .select("item", "neighbour", lit(0).alias("shared"))
    )


def _find_nearest_classes(
    query_baskets: DataFrame, class_baskets: DataFrame, top_n: int
) -> DataFrame:
    """For each query class (`leader`), return the `other` classes with most `shared` large baskets.

    Classes are hashed into blocks, and each tile pairs two blocks on the baskets they have in
    common. A tile's pairs are generated, counted and pruned to the top N within one task to avoid
    shuffling them. A basket that is the largest of both classes is skipped during pair generation
    and added to the count afterwards.
    """
    num_blocks = (
        math.ceil(class_baskets.filter("element = largest").count() / BLOCK_CLASSES)
        or 1
    )
    block_id = pmod(xxhash64("leader"), lit(num_blocks))
    tile_keys = ["row", "column"]

    def replicate_to_tiles(
        df: DataFrame, axis: str, other_df: DataFrame, other_axis: str
    ) -> DataFrame:
        target_blocks = other_df.select(
            "element", block_id.alias(other_axis)
        ).distinct()
        replicated = join_lookup(
            df.withColumn(axis, block_id), target_blocks, "element", spread_by="leader"
        )
        entry = struct("leader", xxhash64("largest").alias("largest")).alias("entry")
        is_largest = (col("element") == col("largest")).alias("is_largest")
        return replicated.select(
            *tile_keys, "element", entry, is_largest, lit(axis == "row").alias("asks")
        )

    def collect_entries(condition: str) -> Column:
        return collect_list(when(expr(condition), col("entry")))

    pair_groups = array(
        array(collect_entries("asks and not is_largest"), collect_entries("not asks")),
        array(
            collect_entries("asks and is_largest"),
            collect_entries("not asks and not is_largest"),
        ),
    )
    has_same_largest = (col("a.largest") == col("b.largest")).cast("int")
    pair_counts = (
        replicate_to_tiles(query_baskets, "row", class_baskets, "column")
        .union(replicate_to_tiles(class_baskets, "column", query_baskets, "row"))
        .repartition(shuffle_partitions(class_baskets.sparkSession), *tile_keys)
        .groupBy(*tile_keys, "element")
        .agg(pair_groups.alias("meetings"))
        .select(*tile_keys, explode("meetings").alias("sides"))
        .select(
            *tile_keys,
            explode(get("sides", 0)).alias("a"),
            get("sides", 1).alias("others")
        )
        .select(*tile_keys, "a", explode("others").alias("b"))
        .groupBy(
            *tile_keys, col("a.leader").alias("leader"), col("b.leader").alias("other")
        )
        .agg((count("*") + F.max(has_same_largest)).alias("shared"))
        .filter(col("shared") >= MIN_SHARED_BASKETS)
    )
    order_by = [desc("shared"), "other"]
    return get_top_n_per_group(
        pair_counts.drop(*tile_keys), ["leader"], order_by, top_n, "place"
    )

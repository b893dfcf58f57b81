"""Set similarity operators. Sets are stored as one row per element, so none must fit in a task."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from footfall.operators.joins import join_in_tiles, join_lookup
from footfall.operators.ranking import add_row_numbers
from footfall.runtime import materialize


def set_fingerprint(element_col: str) -> Column:
    """Aggregate a group of distinct elements into an order-independent 128-bit fingerprint."""
    hashes = [
        bit_xor(xxhash64(lit(salt), element_col)).alias(salt)
        for salt in ("high", "low")
    ]
    return struct(*hashes)


def count_shared_elements(pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """Add the intersection size, `shared`, to distinct pairs of sets, dropping disjoint pairs.

    `pairs` has `set`, `size`, `other_set` and `other_size`; `elements` has `set` and `element`.
    The elements of the smaller set are looked up in the larger.
    """
    is_smaller = col("size") <= col("other_size")
    ordered_pairs = pairs.withColumns(
        {
            "smaller": when(is_smaller, col("set")).otherwise(col("other_set")),
            "larger": when(is_smaller, col("other_set")).otherwise(col("set")),
        }
    )
    elements = elements.select("set", "element")
    return (
        join_in_tiles(
            materialize(ordered_pairs), elements.toDF("smaller", "element"), "smaller"
        )
        .join(elements.toDF("larger", "element"), ["larger", "element"], "semi")
        .groupBy(*pairs.columns)
        .agg(count("*").alias("shared"))
    )


def find_similar_sets(
    owner_elements: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs of owners whose sets have a Jaccard similarity of at least `threshold`.

    `owner_elements` has distinct `(owner, element)` rows and is scanned several times. The result
    has `owner` < `other_owner`, their intersection size `shared` and their `jaccard` similarity.
    Identical sets are deduplicated before comparison and represented by their minimum owner.
    """
    owners = materialize(
        owner_elements.groupBy("owner")
        .agg(set_fingerprint("element").alias("fingerprint"), count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    sets = materialize(
        owners.groupBy("fingerprint", "size").agg(F.min("owner").alias("set"))
    )
    set_owners = materialize(
        join_lookup(owners, sets, ["fingerprint", "size"]).drop("fingerprint")
    )
    elements = materialize(
        join_lookup(
            owner_elements.withColumnRenamed("owner", "set"),
            sets.select("set", "size"),
            "set",
        )
    )

    overlap = col("shared")
    union_size = col("size") + col("other_size") - col("shared")
    similar_pairs = (
        count_shared_elements(_generate_candidate_pairs(elements, threshold), elements)
        .filter(overlap * threshold.denominator >= union_size * threshold.numerator)
        .select("set", "other_set", "shared", (overlap / union_size).alias("jaccard"))
    )
    identical_pairs = set_owners.filter(col("owner") != col("set")).select(
        "set", "set", "size", lit(1.0)
    )
    matches = materialize(
        similar_pairs.union(identical_pairs.toDF(*similar_pairs.columns).distinct())
    )

    set_owners = set_owners.select("set", "owner")
    matches_with_owner = materialize(join_in_tiles(matches, set_owners, "set"))
    return (
        join_in_tiles(
            matches_with_owner, set_owners.toDF("other_set", "other_owner"), "other_set"
        )
        .filter((col("set") != col("other_set")) | (col("owner") < col("other_owner")))
        .select(
            least("owner", "other_owner").alias("owner"),
            greatest("owner", "other_owner").alias("other_owner"),
            "shared",
            "jaccard",
        )
    )


def _generate_candidate_pairs(elements: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs of sets that may reach the threshold, with no false negatives.

    With elements sorted by ascending frequency, similar sets must have overlapping prefixes. This
    is the prefix and positional filtering of Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection" (2008). Frequent elements sort last, so they rarely produce a candidate.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    frequencies = materialize(
        elements.groupBy("element").agg(count("*").alias("frequency"))
    )
    ranked_elements = add_row_numbers(
        join_lookup(elements, frequencies, "element"),
        ["set"],
        ["frequency", "element"],
        "place",
    )
    size = col("size")
    other_size = col("other_size")
    remaining = col("left")
    prefixes = materialize(
        ranked_elements.filter(col("frequency") > 1)
        .select("element", "set", "size", (size - col("place") + 1).alias("left"))
        .filter(remaining * denominator >= size * numerator)
    )
    smaller_set_prefixes = prefixes.filter(
        remaining * (numerator + denominator) >= size * 2 * numerator
    )
    larger_set_prefixes = prefixes.toDF(
        "element", "other_set", "other_size", "other_left"
    )
    return (
        join_in_tiles(smaller_set_prefixes, larger_set_prefixes, "element")
        .filter(
            (size < other_size)
            | ((size == other_size) & (col("set") < col("other_set")))
        )
        .filter(
            least(remaining, "other_left") * (numerator + denominator)
            >= (size + other_size) * numerator
        )
        .select("set", "size", "other_set", "other_size")
        .distinct()
    )

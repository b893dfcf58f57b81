"""Point-in-time ad statistics that account for manual blacklist additions and removals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    struct,
    unix_seconds,
    when,
)

from footfall.ads.counts import INTERVAL_SECONDS, arrival_interval
from footfall.functions.numbers import sum_if
from footfall.functions.times import date_key, floor_to_multiple
from footfall.operators.joins import join_lookup
from footfall.operators.timeline import join_as_of
from footfall.runtime import materialize

ADDED, REMOVED = "added", "removed"


def compute_stats_with_blacklist_edits(
    clicks: DataFrame, blacklist: DataFrame, edits: DataFrame
) -> DataFrame:
    """Count daily clicks per ad, applying the blacklist as of each click's arrival time.

    `blacklist` is the initial state. `click_count` counts the allowed clicks. Of those,
    `restored_clicks` come from initially blacklisted users who had since been removed.
    `barred_clicks` are excluded only because of later additions. Each day and ad gets a row even
    if all of its clicks are excluded.

    The ad job reads the blacklist every five seconds, so an edit takes effect at the next interval.
    The latest edit takes precedence, with ties going to the higher `edit_id`. Edits whose kind is
    not exactly `added` or `removed` are ignored.
    """
    valid_edits = _parse_blacklist_edits(edits)
    counts = materialize(_preaggregate_clicks(clicks, blacklist, valid_edits))
    is_edited = col("user_id").isNotNull()
    joined = join_as_of(
        counts.filter(is_edited), valid_edits, ["user_id"], "second", "edit"
    )
    joined = joined.unionByName(counts.filter(~is_edited), allowMissingColumns=True)

    was_blacklisted = col("was_listed")
    is_blacklisted = coalesce("edit.lists", was_blacklisted)
    return joined.groupBy(date_key(col("click_day")).alias("date_key"), "ad_id").agg(
        sum_if(~is_blacklisted, "count").alias("click_count"),
        sum_if(was_blacklisted & ~is_blacklisted, "count").alias("restored_clicks"),
        sum_if(is_blacklisted & ~was_blacklisted, "count").alias("barred_clicks"),
    )


def _parse_blacklist_edits(edits: DataFrame) -> DataFrame:
    """Return valid edits as `edit` structs that sort in edit order, with the effective `second`."""
    kind = col("edit_kind")
    interval_start = floor_to_multiple(unix_seconds("edited_at"), INTERVAL_SECONDS)
    return edits.filter(kind.isin(ADDED, REMOVED)).select(
        "user_id",
        (interval_start + INTERVAL_SECONDS).alias("second"),
        struct("edited_at", "edit_id", (kind == ADDED).alias("lists")).alias("edit"),
    )


def _preaggregate_clicks(
    clicks: DataFrame, blacklist: DataFrame, edits: DataFrame
) -> DataFrame:
    """Count clicks by day, ad and the user's initial blacklist status (`was_listed`).

    Only clicks from users with edits keep a `user_id` and an arrival `second`. All others are
    aggregated before the shuffle and skip the as-of join.
    """
    entries = blacklist.select("user_id", lit(True).alias("is_initial")).union(
        edits.select("user_id", lit(False))
    )
    user_flags = entries.groupBy("user_id").agg(
        bool_or("is_initial").alias("was_listed"),
        bool_or(~col("is_initial")).alias("is_edited"),
    )
    joined = join_lookup(
        clicks, materialize(user_flags), "user_id", "left", spread_by="message_id"
    )
    return joined.groupBy(
        "click_day",
        "ad_id",
        coalesce("was_listed", lit(False)).alias("was_listed"),
        when(col("is_edited"), col("user_id")).alias("user_id"),
        when(col("is_edited"), arrival_interval()).alias("second"),
    ).count()

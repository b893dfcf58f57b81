"""Parsing of ad-click messages: `epoch_milliseconds province city user_id ad_id`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, split, timestamp_millis, when

from footfall.functions.numbers import integer_divide
from footfall.functions.times import epoch_to_date

CLICK_FIELDS = ("click_time", "province", "city", "user_id", "ad_id")
CLICK_SCHEMA = (
    "click_time timestamp, province string, city string, user_id bigint, ad_id bigint"
)

_WELL_FORMED_PATTERN = r"\A[0-9]{1,13} [^ ]+ [^ ]+ [0-9]{1,18} [0-9]{1,18}(?: |\z)"


def is_well_formed() -> Column:
    """Check that `log_line` starts with the five expected fields, separated by single spaces."""
    return col("log_line").isNotNull() & col("log_line").rlike(_WELL_FORMED_PATTERN)


def extract_user_id() -> Column:
    """Extract the user ID from `log_line`, or null if the line is malformed."""
    return when(is_well_formed(), get(split("log_line", " ", 5), 3).try_cast("long"))


def parse_clicks(messages: DataFrame) -> DataFrame:
    """Parse well-formed messages into typed clicks. Supports batch and streaming DataFrames.

    Replaces `log_line` with `province`, `city`, `user_id`, `ad_id` and four representations of
    the click time: `click_time`, `click_millis`, `click_second` and the UTC date `click_day`.
    """
    return _with_click_columns(messages.filter(is_well_formed()), col("log_line")).drop(
        "log_line"
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse all messages in one pass, flagging well-formed ones with `is_click`.

    Clicks get the same columns as in `parse_clicks`; malformed messages keep their `log_line`.
    """
    is_click = col("is_click")
    line = col("log_line")
    flagged_df = messages.withColumn("is_click", is_well_formed())
    parsed_df = _with_click_columns(flagged_df, when(is_click, line))
    return parsed_df.withColumn("log_line", when(~is_click, line))


def _with_click_columns(messages: DataFrame, line: Column) -> DataFrame:
    fields = col("fields")
    millis = fields[0].try_cast("long")
    seconds = integer_divide(millis, lit(1000))
    columns = {
        "click_time": timestamp_millis(millis),
        "click_millis": millis,
        "click_second": seconds,
        "click_day": epoch_to_date(seconds),
        "province": get(fields, 1),
        "city": get(fields, 2),
        "user_id": get(fields, 3).try_cast("long"),
        "ad_id": get(fields, 4).try_cast("long"),
    }
    return (
        messages.withColumn("fields", split(line, " ", 6))
        .withColumns(columns)
        .drop("fields")
    )


def get_malformed_messages(messages: DataFrame) -> DataFrame:
    """Return the raw messages that `parse_clicks` filters out."""
    return messages.filter(~is_well_formed())

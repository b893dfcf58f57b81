"""Tests for column expressions and SQL functions."""

from datetime import date

from pyspark.sql.functions import col, lit

from footfall.functions import numbers, text, times
from tests.comparison import assert_rows, to_normalized_rows
from tests.shop_data import BAD_TIMES


def evaluate(frame, cases: dict, data_type: str, expression) -> None:
    df = frame([(value,) for value in cases], f"v {data_type}")
    assert dict(to_normalized_rows(df.select("v", expression(col("v"))))) == cases


def test_parse_clock_requires_strict_timestamp_format(frame):
    cases = {
        "1970-01-01 0:00:01": 1,
        "1969-12-31 23:59:59": -1,
        "2024-02-29 09:00:00": 1709197200,
        "2024-03-10 2:30:00": 1710037800,
        **dict.fromkeys(BAD_TIMES),
    }
    evaluate(frame, cases, "string", times.parse_clock)


def test_parse_day_accepts_only_dashed_or_compact_iso_dates(frame):
    cases = {
        "2024-02-29": date(2024, 2, 29),
        "20240229": date(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29", "2024-0229", "2024-2-29", "2024", "2024-02-29 ", "", None]
        ),
    }
    evaluate(frame, cases, "string", times.parse_day)


def test_time_labels_are_in_utc(frame):
    evaluate(
        frame,
        {1710037800: "2024-03-10_02", -1: "1969-12-31_23"},
        "bigint",
        times.date_hour,
    )
    evaluate(
        frame,
        {1710037859: "202403100230", 0: "197001010000"},
        "bigint",
        times.minute_key,
    )


def test_is_before_returns_false_for_null_timestamp(frame):
    cases = {1: True, 2: False, None: False}
    evaluate(frame, cases, "bigint", lambda value: times.is_before(value, lit(2)))


def test_iso_to_epoch_seconds_applies_utc_offset():
    assert times.iso_to_epoch_seconds("1970-01-02") == 86400
    assert times.iso_to_epoch_seconds("1970-01-01 08:00+08:00") == 0


def test_id_list_preserves_order_and_duplicates_and_skips_invalid_ids(frame):
    cases = {
        "11,1,1": (11, 1, 1),
        " 7 ,007,,null,-1,7.0,1 2,\t3,4\n,٣": (7, 7),
        "999999999999999999,1000000000000000000": (999999999999999999,),
        "": (),
        None: None,
    }
    evaluate(frame, cases, "string", text.id_list)


def test_rounded_ratio_rounds_exact_quotient_half_up(frame):
    pairs = frame(
        [(29, 200), (1, 8), (3, 2), (0, 0), (5, 0), (10**10, 1)], "a bigint, b bigint"
    )
    ratio = numbers.rounded_ratio(col("a"), col("b"))
    assert to_normalized_rows(pairs.select(ratio, numbers.format_rate(ratio))) == [
        (0.15, "0.15"),
        (0.13, "0.13"),
        (1.5, "1.5"),
        (0.0, "0.0"),
        (0.0, "0.0"),
        (1e10, "10000000000.0"),
    ]


def test_age_bands_round_down(frame):
    evaluate(
        frame, {-1: -10, 0: 0, 19: 10, 1990: 1990, None: None}, "int", numbers.age_band
    )


def test_json_field_extracts_only_from_well_formed_objects(frame):
    invalid = [
        '{"k": 0} x',
        "{'k': 0}",
        '{"k": 0',
        '[{"k": 0}]',
        '{"k": 0},{}',
        "",
        None,
    ]
    invalid += ['{"k":0},{}] junk', '{"k": 01}', '{"k": 1.}', '{"k": 0, 1: 2}']
    cases = {
        '{"k": 0}': "0",
        '{"k": -0}': "-0",
        '{"k": 0.1234567890123456789}': "0.1234567890123456789",
        '{"a\\"": "1,", "k": [1E+2, "3,", {"b": -0.10}]}': '[1E+2,"3,",{"b":-0.10}]',
        '{"a": [' + '"x", 1, ' * 20_000 + '2], "k": "\\"7\\""}': '"7"',
        '\n{ "k" : "0" }': "0",
        '{"k": 0.0}': "0.0",
        '{"k": {"a": [1, 2]}}': '{"a":[1,2]}',
        **dict.fromkeys(['{"k": null}', '{"K": 0}', '{"a": {"k": 0}}', *invalid]),
    }
    evaluate(frame, cases, "string", lambda _: text.json_field("v", "k"))


def test_sql_functions_register_without_shadowing_builtins(spark):
    text.register_sql_functions(spark)
    text.register_sql_functions(spark)
    result = spark.sql("""
        SELECT
            ordered_comma_list(collect_list(struct(id, concat_long_string(id, name, '-')))),
            comma_list(collect_list(name)),
            json_field('{"a.b": 1}', 'a.b'),
            get_json_object('{"a": 2}', '$.a')
        FROM VALUES (11, 'x'), (1, 'x'), (1, 'x'), (2, NULL), (3, 'xx') AS t(id, name)
    """)
    assert_rows(result, [("1-x,2-null,3-xx,11-x", "x,xx", "1", "2")])

"""Tests for source tables, stored tasks, ad message parsing and load splitting."""

import pytest
from pyspark.sql.functions import col, lit

from footfall.sources.actions import DateRange
from footfall.sources.ad_log import CLICK_FIELDS, get_malformed_messages, parse_clicks
from footfall.sources.loads import split_into_loads
from footfall.sources.tables import SchemaMismatch, Warehouse
from footfall.sources.tasks import (
    Task,
    TaskError,
    find_task,
    filter_by_task_dates,
    per_task,
)
from tests.comparison import assert_rows, to_normalized_rows
from tests.shop_data import BAD_LINES, NOON, make_action, task


def test_task_parsing_uses_first_element_of_each_parameter(shop):
    task_row = {
        "task_id": 1,
        "task_type": "session",
        "task_param": '{"startAge": [20, 30], "sex": ["male,female", "x"], "cities": [], '
        '"keywords": [""], "categoryIds": ["1, 2,x"], "endDate": ["2024-03-01"], "other": [1]}',
    }
    assert find_task(shop(analysis_task=[task_row]).tasks, 1) == Task(
        1,
        "session",
        dates=DateRange(end="2024-03-01"),
        start_age=20,
        sexes=("male", "female"),
        category_ids=(1, 2),
    )


@pytest.mark.parametrize(
    ("task_id", "reason"),
    [
        (1, "is a product task, not a page task"),
        (2, "under two pages"),
        (3, "no task 3"),
    ],
)
def test_invalid_or_missing_task_raises_with_reason(shop, task_id, reason):
    tasks = shop(
        analysis_task=[task(1, "product"), task(2, "page", targetPageFlow="1")]
    ).tasks
    with pytest.raises(TaskError, match=reason):
        find_task(tasks, task_id, "page")


def test_each_task_gets_exactly_the_rows_in_its_date_range(frame):
    days = [None, "", "a", "b", "b\0", "ba", "c", "d", "é"]
    bounds = [
        (None, None),
        ("b", "b"),
        ("b", None),
        (None, "c"),
        ("ba", "d"),
        ("d", "a"),
    ]
    tasks = [
        Task(n, "product", dates=DateRange(*pair)) for n, pair in enumerate(bounds)
    ]
    expected = [
        (day, n)
        for day in days
        for n, (start, end) in enumerate(bounds)
        if (start is None or (day is not None and day >= start))
        and (end is None or (day is not None and day <= end))
    ]
    df = filter_by_task_dates(
        frame([(day,) for day in days], "action_date string"), tasks
    )
    assert_rows(per_task(df, tasks).select("action_date", "task_id"), expected)


def test_every_message_is_either_a_click_or_malformed(shop):
    lines = ["1709294400000 南_省 Port 007 01 more fields", *BAD_LINES]
    messages = shop(
        ad_click_log=[(n, NOON, line) for n, line in enumerate(lines)]
    ).ad_messages
    assert_rows(
        parse_clicks(messages).select(*CLICK_FIELDS), [(NOON, "南_省", "Port", 7, 1)]
    )
    assert_rows(
        get_malformed_messages(messages).select("log_line"),
        [(line,) for line in BAD_LINES],
    )


def test_each_row_belongs_to_exactly_one_load(frame):
    df = frame([(n,) for n in [1, 2, 3, 4, None]], "n bigint")
    loads = split_into_loads(df, col("n"), [2, 4])
    assert [[n for (n,) in to_normalized_rows(load)] for load in loads] == [
        [1],
        [2, 3],
        [4, None],
    ]


def test_schema_mismatch_raises(spark, shop, out):
    invalid_df = shop().actions.withColumn("page_id", lit("3")).drop("city_id")
    invalid_df.write.parquet(f"{out}/user_visit_action.parquet")
    with pytest.raises(
        SchemaMismatch, match="page_id should be bigint but is string.*missing"
    ):
        Warehouse(spark, out).read_checked("user_visit_action")


def test_date_partitioned_log_reads_same_as_unpartitioned(spark, shop, out):
    actions = shop(
        user_visit_action=[make_action("a", 0), make_action("a", 86400)]
    ).actions
    actions.write.partitionBy("action_date").parquet(f"{out}/user_visit_action.parquet")
    assert_rows(
        Warehouse(spark, out).read_checked("user_visit_action"),
        to_normalized_rows(actions),
    )


def test_table_override_is_cast_to_declared_schema(spark, frame, empty_dir):
    cities = frame(
        [("north", "7", "Port")], "area string, city_id string, city_name string"
    )
    assert_rows(
        Warehouse(spark, empty_dir, city_info=cities).cities, [(7, "Port", "north")]
    )

"""Tests that shuffle volume stays bounded regardless of the number of steps or analysis tasks."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import takewhile

import pytest
from pyspark.sql.functions import lit

from footfall.operators.markov import page_rank
from footfall.pages.conversion import compute_conversion_rates
from footfall.pages.funnels import compute_strict_funnel
from footfall.pages.sequences import mine_frequent_flows
from footfall.pages.steps import filter_page_views
from footfall.sessions.selection import select_sessions, get_selected_session_actions
from footfall.sources.actions import DateRange
from footfall.sources.tasks import Task
from tests.comparison import assert_rows, to_normalized_rows
from tests.shop_data import make_action


@contextmanager
def shuffle_reads(spark) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with each Spark task's shuffle read record count."""
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway
    first_stage_id = context.dagScheduler().nextStageId()
    reads = []
    yield reads
    context.listenerBus().waitUntilEmpty()
    store = context.statusStore()
    as_list = gateway.jvm.scala.jdk.javaapi.CollectionConverters.asJava
    stages = store.stageList(
        None, False, False, gateway.new_array(gateway.jvm.double, 0), None
    )
    for stage in takewhile(
        lambda stage: stage.stageId() >= first_stage_id, as_list(stages)
    ):
        if stage.shuffleReadRecords():
            for task in as_list(store.taskList(stage.stageId(), 0, stage.numTasks())):
                reads.append(
                    task.taskMetrics().get().shuffleReadMetrics().recordsRead()
                )


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_page_rank_iterations_do_not_reshuffle_edges(spark):
    num_nodes = 300
    pairs = (
        spark.range(num_nodes)
        .crossJoin(spark.range(num_nodes, numPartitions=1))
        .toDF("source", "target")
    )
    edges = pairs.withColumn("moves", lit(1))
    nodes = spark.range(num_nodes).toDF("node").withColumn("out_moves", lit(num_nodes))
    with shuffle_reads(spark) as reads:
        scores = [score for *_, score in to_normalized_rows(page_rank(nodes, edges))]
    assert scores == pytest.approx([1 / num_nodes] * num_nodes)
    assert num_nodes**2 <= sum(reads) < 3 * num_nodes**2


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_selected_actions_are_shuffled_once_across_tasks(spark, shop, frame):
    tasks = [Task(n, "session") for n in range(8)]
    rows = [make_action(f"s{s}", n, page_id=n) for s in range(20) for n in range(50)]
    selections = [
        (task.task_id, f"s{s}") for task in tasks for s in range(task.task_id, 15)
    ]
    actions = shop(user_visit_action=rows).actions
    with shuffle_reads(spark) as reads:
        actual = get_selected_session_actions(
            actions, frame(selections, "task_id bigint, session_id string"), tasks
        )
        assert_rows(
            actual.select("task_id", "session_id", "page_id"),
            [(*selection, n) for selection in selections for n in range(50)],
        )
    assert 0 < sum(reads) < 2 * len(rows)


def make_overlapping_tasks(task_type: str, **parameters) -> list[Task]:
    """Build eight tasks with distinct date ranges that each cover the entire log."""
    return [
        Task(n, task_type, dates=DateRange(f"200{n}-01-01"), **parameters)
        for n in range(8)
    ]


def test_sessions_are_aggregated_once_across_tasks(spark, shop):
    tasks = make_overlapping_tasks("session")
    rows = [make_action(f"s{n}", n, user_id=1) for n in range(300)]
    tables = shop(
        user_visit_action=rows, user_info=[(1, "u", "U", 30, "cook", "Port", "male")]
    )
    with shuffle_reads(spark) as reads:
        actual = to_normalized_rows(
            select_sessions(tables.actions, tables.users, tasks)
        )
    assert len(actual) == len(tasks) * len(rows)
    assert 0 < sum(reads) < 3 * len(rows)


def test_page_tasks_with_different_ranges_share_one_sort(spark, shop):
    tasks = make_overlapping_tasks("page", page_flow=(1, 2))
    rows = [make_action(f"s{s}", n, page_id=n) for s in range(200) for n in range(5)]
    actions = shop(user_visit_action=rows).actions
    with shuffle_reads(spark) as reads:
        rates = compute_conversion_rates(actions, tasks)
        assert_rows(rates, [(task.task_id, 1, "1_2", 200, 200, 1.0) for task in tasks])
    assert 0 < sum(reads) < 3 * len(rows)


def test_strict_funnel_reshuffles_only_views_matching_a_flow(spark, shop):
    tasks = make_overlapping_tasks("page", page_flow=(1, 2, 9, 4))[:2]
    rows = [make_action(f"s{s}", n, page_id=n) for s in range(100) for n in range(20)]
    actions = shop(user_visit_action=rows).actions
    steps = [(1, 1, 100, 100), (2, 2, 100, 100), (3, 9, 0, 0), (4, 4, 0, 0)]
    with shuffle_reads(spark) as reads:
        assert_rows(
            compute_strict_funnel(actions, tasks),
            [(t.task_id, *s) for t in tasks for s in steps],
        )
    assert 0 < sum(reads) < 3 * len(rows)


def test_flow_mining_avoids_partition_skew_on_hot_pages(spark, shop, setting):
    setting("spark.sql.shuffle.partitions", "8")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    num_sessions = 1000
    rows = [
        make_action(f"s{s}", n, page_id=n)
        for s in range(num_sessions)
        for n in range(3)
    ]
    views = filter_page_views(shop(user_visit_action=rows).actions)
    flows = [("0,1", 2), ("0,2", 2), ("1,2", 2), ("0,1,2", 3)]
    with shuffle_reads(spark) as reads:
        assert_rows(
            mine_frequent_flows(views), [(*flow, num_sessions) for flow in flows]
        )
    assert max(reads) < 0.6 * num_sessions

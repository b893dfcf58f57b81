"""Tests for task-driven jobs, the task queue and the CLI."""

import pytest

from footfall import cli
from footfall.plans import jobs
from footfall.plans.task_queue import TaskQueue
from footfall.sources.tasks import get_valid_tasks
from tests.comparison import assert_rows, to_normalized_rows
from tests.shop_data import make_action, at, task, make_page_views


@pytest.fixture
def tables(shop):
    click_fields = {"click_product_id": 5, "city_id": 1}
    return shop(
        user_visit_action=[
            make_action(
                "a",
                0,
                user_id=1,
                click_category_id=7,
                search_keyword="tea",
                **click_fields,
            ),
            make_action("a", 86400, user_id=1, click_category_id=8),
            make_action("b", 0, user_id=2, order_category_ids="9"),
            make_action("stranger", 0, user_id=3, click_category_id=7),
            *make_page_views("c", 1, 2),
        ],
        user_info=[{"user_id": 1, "city": "Port"}, {"user_id": 2, "city": "Hill"}],
        product_info=[(5, "kettle", '{"product_status": 0}')],
        city_info=[(1, "Port", "华东")],
        analysis_task=[
            task(1, "session", endDate="2024-03-01"),
            task(2, "session", cities="Port", categoryIds="8"),
            task(3, "page", targetPageFlow="1,2"),
            task(4, "product"),
            task(5, "page"),
        ],
    )


def test_session_job_writes_five_tables_idempotently(spark, tables, out):
    tasks = get_valid_tasks(tables.tasks, "session")
    outputs = jobs.run_session_tasks(tables, tasks, out)
    assert_rows(
        outputs["session_aggr_stat"].select("task_id", "session_count"),
        [(1, 2), (2, 1)],
    )
    assert_rows(
        outputs["top10_category"],
        [
            (1, 7, 1, 1, 0, 0),
            (1, 9, 2, 0, 1, 0),
            (2, 7, 1, 1, 0, 0),
            (2, 8, 2, 1, 0, 0),
        ],
    )
    assert_rows(
        outputs["top10_category_session"].select(
            "task_id", "category_id", "session_id"
        ),
        [(1, 7, "a"), (2, 7, "a"), (2, 8, "a")],
    )
    assert_rows(
        outputs["session_random_extract"].select(
            "task_id",
            "session_id",
            "start_time",
            "search_keywords",
            "click_category_ids",
        ),
        [
            (1, "a", at(0), "tea", "7"),
            (1, "b", at(0), "", ""),
            (2, "a", at(0), "tea", "7,8"),
        ],
    )
    assert_rows(
        outputs["session_detail"].select("task_id", "session_id"),
        [(1, "a"), (1, "b"), (2, "a"), (2, "a")],
    )

    before = {
        table: to_normalized_rows(spark.read.parquet(f"{out}/{table}"))
        for table in outputs
    }
    jobs.run_session_tasks(tables, tasks[:1], out)
    for table, rows in before.items():
        assert_rows(spark.read.parquet(f"{out}/{table}"), rows)


def test_queue_resumes_after_failure_and_skips_completed_tasks(
    tables, out, monkeypatch
):
    def write_then_fail(*args):
        jobs.run_product_tasks(*args)
        raise OSError("disk full")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="disk full"):
        patched.setitem(jobs.JOBS, "product", write_then_fail)
        TaskQueue(tables, out).run()

    queue = TaskQueue(tables, out)
    assert [task.task_id for task in queue.run()] == [4]
    assert queue.run() == []
    assert_rows(
        queue.summary().drop("task_type"),
        [
            (1, "done", 2, 1),
            (2, "done", 2, 2),
            (3, "done", 1, None),
            (4, "done", 1, 1),
            (5, "rejected", 0, None),
        ],
    )
    reasons = queue.ledger().select("task_id", "reason").dropna()
    assert_rows(reasons, [(5, "the page flow has under two pages")])


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000"])
def test_session_job_counts_duplicates_and_skips_invalid_rows(
    shop, setting, out, broadcast_bytes
):
    setting("spark.footfall.broadcastBytes", broadcast_bytes)
    # The malformed rows are synthetic test data.
    tables = shop(
        user_visit_action=[
            *[make_action("", 0, user_id=1, click_category_id=7)] * 2,
            make_action("", 1, order_category_ids="7,x,,7"),
            make_action("", 2, pay_category_ids="8", action_date=None),
            make_action("", 3, order_category_ids=""),
            make_action("", 4, click_category_id=9, action_time="2024-02-30 10:00:00"),
            make_action("", 5, click_category_id=9, action_time=None),
            make_action(None, 6, user_id=1, click_category_id=9),
            make_action("anonymous", 7, click_category_id=9),
            make_action("idle", 8, user_id=1),
        ],
        user_info=[{"user_id": 1}, {"user_id": 1}, {"user_id": None}],
        analysis_task=[task(1, "session"), task(2, "session", startDate="2024-03-01")],
    )
    outputs = jobs.run_session_tasks(
        tables, get_valid_tasks(tables.tasks, "session"), out
    )
    assert_rows(
        outputs["session_aggr_stat"].select("task_id", "session_count"),
        [(1, 2), (2, 2)],
    )
    assert_rows(
        outputs["top10_category"],
        [(1, 7, 1, 2, 2, 0), (1, 8, 2, 0, 0, 1), (2, 7, 1, 2, 2, 0)],
    )


def test_cli_lists_reports(capsys):
    assert cli.main(["list"]) == 0
    assert "category_counts" in capsys.readouterr().out


def test_cli_saves_report(spark, tables, out):
    assert (
        cli.main(
            ["report", "category_counts", "--data", tables.folder, "--save-as", out]
        )
        == 0
    )
    assert_rows(spark.read.parquet(out), [(7, 2, 0, 0), (8, 1, 0, 0), (9, 0, 1, 0)])


def test_cli_sets_report_parameters(spark, tables, out, capsys):
    command = [
        "report",
        "session_incremental_merge",
        "--data",
        tables.folder,
        "--save-as",
        out,
    ]
    assert cli.main([*command, "--set", "seed=1"]) == 1
    assert "has no parameter seed" in capsys.readouterr().err
    assert (
        cli.main([*command, "--set", "boundaries=2024-01-01,2024-02-01,2024-03-02"])
        == 0
    )
    loads = (
        spark.read.parquet(out)
        .filter("session_id = 'a'")
        .select("first_load", "last_load")
    )
    assert_rows(loads, [(3, 4)])


def test_cli_prints_error_for_invalid_task(tables, out, capsys):
    assert cli.main(["task", "5", "--data", tables.folder, "--output", out]) == 1
    assert "task 5 is not valid" in capsys.readouterr().err


def test_cli_runs_and_resumes_stream(spark, tables, out, capsys):
    command = ["stream", "visits", "--data", tables.folder, "--output", out, "--once"]
    assert cli.main(command) == 1
    assert "needs --actions" in capsys.readouterr().err
    for run in (1, 2):
        tables.actions.filter("session_id = 'c'").write.mode("append").parquet(
            f"{out}-inbox"
        )
        assert (
            cli.main(
                [*command, "--actions", f"{out}-inbox", "--save-as", f"{out}-{run}"]
            )
            == 0
        )
        assert_rows(
            spark.read.parquet(f"{out}-{run}"), [("c", at(0), at(1), 1, 2 * run)]
        )

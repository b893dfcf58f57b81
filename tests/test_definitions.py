"""Tests comparing each report with its reference SQL on sample, messy and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from footfall.catalog import get_reference_sql, reports
from tests.comparison import assert_matches_sql

REPORTS = reports()
EXACT_REPORTS = [name for name, report in REPORTS.items() if get_reference_sql(report)]
APPROXIMATE_REPORTS = [name for name in REPORTS if name not in EXACT_REPORTS]
PARALLELISM = 4


@pytest.fixture(scope="module")
def folders(sample_dir, messy_dir, empty_dir) -> dict[str, str]:
    return {"sample": sample_dir("sf0.001"), "messy": messy_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the reports for the selected tests concurrently.

    On small tables, a single report cannot saturate the available cores.
    """

    def run_report(name: str, dataset: str) -> pa.Table:
        return REPORTS[name](spark, folders[dataset]).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    cases = [(params["name"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(PARALLELISM)
    yield {case: pool.submit(run_report, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_REPORTS)
@pytest.mark.parametrize("tables", ["sample", "messy", "empty"])
def test_report_matches_reference_sql(results, folders, name, tables):
    assert_matches_sql(
        results[name, tables].result(),
        get_reference_sql(REPORTS[name]),
        folders[tables],
    )


@pytest.mark.parametrize("name", APPROXIMATE_REPORTS)
@pytest.mark.parametrize("tables", ["messy", "empty"])
def test_approximate_report_returns_rows_only_for_non_empty_input(
    results, name, tables
):
    assert (results[name, tables].result().num_rows > 0) == (tables == "messy")

"""Validate sketch estimates and iterative algorithms against exact results."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from footfall.ads import audience
from footfall.ads.reports import approx_ad_audience_overlap, approx_ad_reach
from footfall.catalog import with_shared_ctes
from footfall.categories.reports import approx_rolling_active_users
from footfall.pages.reports import page_pay_probability
from footfall.products.reports import product_click_rank
from footfall.sessions.reports import approx_heavy_keywords, approx_session_quantiles
from tests.comparison import to_normalized_rows, run_sql


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, sample_dir, messy_dir) -> str:
    return sample_dir("sf0.1") if request.param == "sample" else messy_dir


def query_exact_rows(query: str, data_dir: str) -> list[tuple]:
    return to_normalized_rows(run_sql(with_shared_ctes(query), data_dir))


def assert_close_counts(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that two keys and a count match exactly, and the remaining distinct counts within 5%."""
    estimates_by_key = {row[:3]: row[3:] for row in estimated}
    assert len(estimated) == len(exact) and set(estimates_by_key) == {
        row[:3] for row in exact
    }
    for row in exact:
        assert estimates_by_key[row[:3]] == pytest.approx(row[3:], rel=0.05, abs=2)


def test_ad_reach(spark, data_dir):
    exact = query_exact_rows(
        """SELECT ad_id, province, count(*), count(DISTINCT user_id) FROM allowed_clicks
        GROUP BY GROUPING SETS ((ad_id, province), (ad_id))""",
        data_dir,
    )
    assert_close_counts(to_normalized_rows(approx_ad_reach(spark, data_dir)), exact)


def test_rolling_active_users(spark, data_dir):
    exact = query_exact_rows(
        """WITH used AS (
            SELECT click_category_id AS id, ts::DATE AS seen, user_id FROM actions
            WHERE ts IS NOT NULL AND user_id IS NOT NULL
        )
        SELECT id, d, count(*) FILTER (seen = d), count(DISTINCT user_id) FILTER (seen = d),
            count(DISTINCT user_id)
        FROM (SELECT DISTINCT id, seen AS d FROM used) JOIN used USING (id)
        WHERE seen BETWEEN d - 6 AND d GROUP BY id, d""",
        data_dir,
    )
    assert_close_counts(
        to_normalized_rows(approx_rolling_active_users(spark, data_dir)), exact
    )


def test_audience_overlap(spark, data_dir):
    top_ads = query_exact_rows(
        """SELECT ad_id, list(DISTINCT user_id) FROM allowed_clicks
        GROUP BY ad_id ORDER BY count(*) DESC, ad_id LIMIT 20""",
        data_dir,
    )
    users = {ad: set(user_ids) for ad, user_ids in top_ads}
    estimated = sorted(to_normalized_rows(approx_ad_audience_overlap(spark, data_dir)))
    assert [row[:2] for row in estimated] == list(combinations(sorted(users), 2))
    for ad, other_ad, union_size, intersection_size in estimated:
        exact = len(users[ad] | users[other_ad]), len(users[ad] & users[other_ad])
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(2, 0.05 * exact[0])
        )


def test_audience_overlap_above_sketch_capacity(spark):
    ads = [
        spark.range(n * 200_000, n * 200_000 + 300_000).select("id", lit(n))
        for n in (0, 1)
    ]
    ((_, _, union_size, intersection_size),) = to_normalized_rows(
        audience.estimate_audience_overlap(
            ads[0].union(ads[1]).toDF("user_id", "ad_id")
        )
    )
    assert (union_size, intersection_size) == pytest.approx(
        (500_000, 100_000), abs=15_000
    )


def test_session_quantiles(spark, data_dir):
    lengths = query_exact_rows(
        """SELECT start_time::DATE, metric, list(n ORDER BY n)
        FROM sessions UNPIVOT (n FOR metric IN (visit_length, step_length)) GROUP BY ALL""",
        data_dir,
    )
    estimated = {
        row[:2]: row[2:]
        for row in to_normalized_rows(approx_session_quantiles(spark, data_dir))
    }
    assert len(estimated) == len(lengths)
    for day, metric, values in lengths:
        count, *quantiles = estimated[day, metric]
        assert count == len(values)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in values
            assert bisect_left(values, value) / count <= probability + 0.005
            assert bisect_right(values, value) / count >= probability - 0.005


def test_heavy_keywords(spark, data_dir):
    query = "SELECT search_keyword, count(*) FROM actions WHERE search_keyword <> '' GROUP BY ALL"
    exact = dict(query_exact_rows(query, data_dir))
    total = sum(exact.values())
    reported = to_normalized_rows(approx_heavy_keywords(spark, data_dir))
    assert {word for word, n in exact.items() if n >= 0.002 * total} <= {
        row[0] for row in reported
    }
    for word, estimate, search_count in reported:
        assert search_count == total and exact[word] >= 0.001 * total
        assert abs(estimate - exact[word]) <= 0.0005 * total


def test_product_click_rank(spark, data_dir):
    steps = query_exact_rows(
        """SELECT click_product_id,
            lead(click_product_id) OVER (PARTITION BY session_id ORDER BY ts, click_product_id)
        FROM session_actions WHERE click_product_id IS NOT NULL""",
        data_dir,
    )
    products = sorted({product for product, _ in steps})
    sources, targets = np.searchsorted(
        products, [s for s in steps if s[1] not in (None, s[0])]
    ).T
    size = len(products)
    out_degree = np.bincount(sources, minlength=size)
    expected = np.full(size, 1 / size)
    for _ in range(200):
        inflow = np.bincount(targets, expected[sources] / out_degree[sources], size)
        expected = 0.15 / size + 0.85 * (
            inflow + expected[out_degree == 0].sum() / size
        )

    ids, counts, scores = zip(
        *sorted(to_normalized_rows(product_click_rank(spark, data_dir)))
    )
    assert (list(ids), list(counts)) == (products, out_degree.tolist())
    np.testing.assert_allclose(scores, expected, rtol=1e-3)


def test_page_pay_probability(spark, data_dir):
    steps = query_exact_rows(
        """SELECT page_id, pays, lead(page_id) OVER w
        FROM (SELECT *, pay_product_ids IS NOT NULL AS pays FROM session_actions)
        WHERE page_id IS NOT NULL
        WINDOW w AS (PARTITION BY session_id ORDER BY ts, page_id, pays DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        QUALIFY count(*) FILTER (pays) OVER w = 0""",
        data_dir,
    )
    index = {page: n for n, page in enumerate(sorted({step[0] for step in steps}))}
    views = np.zeros(len(index))
    payments = np.zeros(len(index))
    transitions = np.zeros((len(index), len(index)))
    for page, is_payment, next_page in steps:
        views[index[page]] += 1
        payments[index[page]] += is_payment
        if not is_payment and next_page is not None:
            transitions[index[page], index[next_page]] += 1

    pages, counts, probabilities = zip(
        *sorted(to_normalized_rows(page_pay_probability(spark, data_dir)))
    )
    assert (list(pages), list(counts)) == (list(index), views.tolist())
    expected = np.linalg.solve(np.diag(views) - transitions, payments)
    np.testing.assert_allclose(probabilities, expected, rtol=1e-6)

"""Report tests on small inputs with hand-calculated expected results."""

import random
from collections import Counter
from datetime import date
from itertools import combinations

from pyspark.sql.functions import desc

from footfall.ads import abuse, audience, counts
from footfall.ads.loads import StatLoader, TopAdsLoader
from footfall.categories.ranking import get_overall_top_sessions
from footfall.pages.conversion import compute_conversion_rates, format_conversion_rates
from footfall.pages.funnels import compute_timed_funnel
from footfall.pages.sequences import mine_frequent_flows, compress_session_sequences
from footfall.pages.steps import filter_page_views
from footfall.products.areas import aggregate_clicks_by_area, count_clicks_by_city
from footfall.products.orders import find_unpaid_items
from footfall.quality.loading import compact_actions, load_actions
from footfall.sessions import lengths, sampling
from footfall.sessions.store import SessionStore
from footfall.sessions.summary import (
    session_actions,
    get_session_details,
    summarize_sessions,
)
from footfall.sources.actions import get_distinct_payments
from footfall.sources.ad_log import parse_clicks
from footfall.sources.tasks import Task
from tests.comparison import assert_rows, to_normalized_rows
from tests.shop_data import make_action, at, message, make_page_views

SESSION_START_SCHEMA = "session_id string, start_second bigint"


def test_session_summary_deduplicates_values_by_exact_match(shop):
    actions = [
        make_action("a", 0, user_id=9, click_category_id=11, search_keyword="teapot"),
        make_action("a", 5, user_id=1, click_category_id=1, search_keyword="tea"),
        make_action("a", 5, user_id=2, click_category_id=2, search_keyword="tea"),
        make_action("a", 9, search_keyword=""),
        make_action("b", 0),
    ]
    assert_rows(
        summarize_sessions(session_actions(shop(user_visit_action=actions).actions)),
        [
            ("a", 2, at(0), at(9), 9, 4, "tea,teapot", "1,2,11"),
            ("b", None, at(0), at(0), 0, 1, "", ""),
        ],
    )


def test_visit_length_bucket_boundaries(frame):
    bounds = [
        0,
        1,
        3,
        4,
        6,
        7,
        9,
        10,
        29,
        30,
        59,
        60,
        179,
        180,
        599,
        600,
        1799,
        1800,
        2**40,
    ]
    sessions = frame(
        [(n, 1) for n in bounds], "visit_length bigint, step_length bigint"
    )
    totals = (
        lengths.compute_length_crosstab(sessions)
        .filter("step_bucket = 'all'")
        .drop("step_bucket")
    )
    bucket_counts = [(label, 2) for label, _ in lengths.VISIT_BUCKETS]
    assert_rows(totals, [("none", 1), *bucket_counts, ("all", len(bounds))])


def test_sample_quota_is_capped_at_hourly_session_count(frame):
    sessions = frame(
        [(f"s{n}", 0 if n < 3 else 86400 + n % 2 * 3600) for n in range(203)],
        SESSION_START_SCHEMA,
    )
    hourly_counts = sampling.sample_within_budget(sessions).groupBy("date_hour").count()
    assert_rows(
        hourly_counts,
        [("1970-01-01_00", 3), ("1970-01-02_00", 25), ("1970-01-02_01", 25)],
    )


def test_sampling_is_deterministic_per_seed_and_unbiased(frame):
    sessions = frame([(f"{n:04}", 0) for n in range(4001)], SESSION_START_SCHEMA)

    def get_sample_weights(df, seed: int) -> dict[str, float]:
        return dict(
            to_normalized_rows(
                sampling.sample_proportionally(df, seed=seed).select(
                    "session_id", "weight"
                )
            )
        )

    weights = get_sample_weights(sessions, 1)
    assert weights == get_sample_weights(
        sessions.orderBy(desc("session_id")).repartition(3), 1
    )
    assert weights != get_sample_weights(sessions, 2)
    assert len(weights) == 401 and round(sum(weights.values())) == 4001
    assert 160 < sum(session < "2000" for session in weights) < 240


def test_top_session_in_two_categories_is_exported_once(shop):
    actions = [
        make_action("a", 0, click_category_id=1),
        make_action("a", 1, click_category_id=2),
    ]
    actions_df = session_actions(shop(user_visit_action=actions).actions)
    top_sessions = get_overall_top_sessions(actions_df)
    assert_rows(top_sessions, [(1, "a", 1, 1, 1), (2, "a", 2, 1, 1)])
    assert get_session_details(actions_df, top_sessions).count() == 2


def test_session_store_merge_is_idempotent(spark, shop, out):
    store = SessionStore(spark, out)
    first_load = shop(
        user_visit_action=[
            make_action("a", 10, click_category_id=1),
            make_action("b", 0),
        ]
    ).actions
    late_load = shop(
        user_visit_action=[make_action("a", 0, click_category_id=1)]
    ).actions
    for load_id, actions in [
        (1, first_load),
        (2, late_load),
        (2, late_load),
        (1, first_load),
    ]:
        store.merge(load_id, actions)
    expected = [
        ("a", at(0), at(10), 10, 2, 1, 1, 2),
        ("b", at(0), at(0), 0, 1, 0, 1, 1),
    ]
    assert_rows(store.sessions(), expected)


def test_conversion_counts_chained_transitions_and_is_zero_for_empty_steps(shop):
    actions = shop(
        user_visit_action=make_page_views("a", 1, 2, 3)
        + make_page_views("b", 1, 9)
        + make_page_views("c", 2, 3)
    ).actions
    tasks = [Task(1, "page", page_flow=(1, 2, 3)), Task(2, "page", page_flow=(7, 2, 3))]
    rates = format_conversion_rates(compute_conversion_rates(actions, tasks))
    assert_rows(rates, [(1, "1_2=0.5|2_3=2.0"), (2, "7_2=0.0|2_3=0.0")])


def test_timed_funnel_can_start_at_any_view_of_first_page(shop):
    views = {
        "in time": [(0, 1), (6000, 1), (7000, 9), (7800, 2)],
        "late": [(6000, 1), (7801, 2)],
    }
    actions = [
        make_action(s, second, page_id=page) for s in views for second, page in views[s]
    ]
    task = Task(1, "page", page_flow=(1, 2, 2))
    funnel = compute_timed_funnel(shop(user_visit_action=actions).actions, [task])
    assert_rows(funnel, [(1, 1, 1, 2), (1, 2, 2, 1), (1, 3, 2, 0)])


def test_session_compression_preserves_subsequences(shop):
    rng = random.Random(0)
    sessions = {
        f"s{n}": rng.choices(range(5), weights=[20, 8, 3, 1, 1], k=rng.randint(1, 30))
        for n in range(150)
    }
    actions = [
        row
        for session, pages in sessions.items()
        for row in make_page_views(session, *pages)
    ]
    views = filter_page_views(
        shop(
            user_visit_action=actions + make_page_views("robot", *[1, 2, 3] * 2000)
        ).actions
    )
    compressed = dict(to_normalized_rows(compress_session_sequences(views)))

    def get_subsequences(sequence) -> set[tuple]:
        return {
            subseq
            for length in (1, 2, 3, 4)
            for subseq in combinations(sequence, length)
        }

    assert all(
        get_subsequences(compressed[s]) == get_subsequences(pages)
        for s, pages in sessions.items()
    )
    assert len(compressed["robot"]) <= 12
    uncompressed_flows = mine_frequent_flows(views, short_session=10**4)
    assert_rows(
        mine_frequent_flows(views, short_session=5),
        to_normalized_rows(uncompressed_flows),
    )


def test_area_cities_are_sorted_by_id_and_deduplicated_by_exact_match(shop):
    tables = shop(
        user_visit_action=[
            {"click_product_id": 5, "city_id": n} for n in (11, 1, 1, 2, 99)
        ],
        city_info=[(1, "x", None), (11, "x", None), (2, None, None)],
    )
    clicks = aggregate_clicks_by_area(
        count_clicks_by_city(tables.actions, tables.cities)
    )
    assert_rows(clicks, [(None, 5, 4, "1:x,2:null,11:x")])


def test_payment_matches_order_within_inclusive_24_hour_window(shop):
    paid_at = {1: -1, 2: 0, 3: 86400, 4: 86401}
    actions = [make_action("a", 0, user_id=1, order_product_ids="1,2,3,4,4")]
    actions += [
        make_action("b", s, user_id=1, pay_product_ids=str(n))
        for n, s in paid_at.items()
    ]
    actions += [make_action("c", 2, user_id=2, order_product_ids="2")]
    unpaid = find_unpaid_items(shop(user_visit_action=actions).actions)
    assert_rows(
        unpaid, [(1, at(0), 1, False), (1, at(0), 4, False), (2, at(2), 2, True)]
    )


def test_reloading_a_day_overwrites_only_its_partition(shop, out):
    first_load = [
        make_action("a", 0),
        make_action(None, 0),
        make_action("b", 86400),
        make_action(None, 86400),
    ]
    load_actions(shop(user_visit_action=first_load).actions, out)
    corrected = [make_action("c", 0, order_product_ids="2,x,1,2")]
    stored, quarantined = load_actions(shop(user_visit_action=corrected).actions, out)
    actual = stored.select("session_id", "action_time", "order_product_ids")
    assert_rows(actual, [("c", at(0), (2, 1, 2)), ("b", at(86400), None)])
    assert_rows(
        quarantined.select("action_date", "verdict"), [("2024-03-02", "no_session")]
    )


def test_compaction_overwrites_table_and_is_idempotent(shop, out):
    old_rows = [make_action("old", 86400), make_action("old", 0, action_time="soon")]
    compact_actions(shop(user_visit_action=old_rows).actions, f"{out}/once")
    new_rows = [make_action("a", 0)] * 3 + [make_action("a", 0, action_date=None)]
    actions = shop(user_visit_action=new_rows).actions
    compacted = compact_actions(actions, f"{out}/once")
    assert_rows(
        compacted.select("session_id", "event_day"), [("a", date(2024, 3, 1))] * 2
    )
    assert_rows(
        compact_actions(compacted, f"{out}/twice"), to_normalized_rows(compacted)
    )


def test_top_ads_are_ranked_within_each_day(shop):
    messages = [message(n, n // 4 * 86400, user=1, ad=n % 4) for n in range(8)]
    clicks = parse_clicks(shop(ad_click_log=messages).ad_messages)
    top_ads = counts.top_ads(counts.count_daily_clicks(clicks, "province", "ad_id"))
    days = ("20240301", "20240302")
    assert_rows(
        top_ads, [(day, "North", ad, ad + 1, 1) for day in days for ad in range(3)]
    )


def test_ad_loaders_are_idempotent(spark, shop, out):
    first_load = [message(ad, 0, 1, ad) for ad in (1, 2, 3)] + [
        message(4, 0, 1, 1, place="South Bay")
    ]
    second_load = [message(n, 9, 1, ad) for n, ad in enumerate([4, 4, 1])]
    stat_loader = StatLoader(spark, out)
    top_ads_loader = TopAdsLoader(spark, out)
    for load_id, messages in [(1, first_load), (2, second_load), (2, second_load)]:
        for loader in (stat_loader, top_ads_loader):
            loader.apply(load_id, parse_clicks(shop(ad_click_log=messages).ad_messages))
    assert_rows(
        stat_loader.table.read().filter("ad_id = 1").drop("date_key", "city", "ad_id"),
        [("North", 2, 2, 1), ("South", 1, 1, None)],
    )
    assert_rows(
        top_ads_loader.table.read().select("province", "ad_id", "ad_rank", "last_load"),
        [
            ("North", 1, 1, 2),
            ("North", 4, 2, 2),
            ("North", 2, 3, 2),
            ("South", 1, 1, 1),
        ],
    )


def test_click_bursts_match_brute_force_sliding_window(shop):
    rng = random.Random(0)
    clicks = [
        (rng.randrange(40), rng.randrange(840, 980, 10) + rng.choice([0, 0.001]))
        for _ in range(600)
    ]
    expected = []
    for user, total in Counter(user for user, _ in clicks).items():
        times_ms = [
            round(seconds * 1000)
            for click_user, seconds in clicks
            if click_user == user
        ]
        peak_count, negated_end_ms = max(
            (sum(t - 60000 < u <= t for u in times_ms), -t) for t in times_ms
        )
        if peak_count >= 10:
            expected.append((user, 1, peak_count, at(-negated_end_ms / 1000), total))
    messages = [
        message(n, seconds, user, 1) for n, (user, seconds) in enumerate(clicks)
    ]
    assert expected
    assert_rows(
        abuse.detect_click_bursts(
            parse_clicks(shop(ad_click_log=messages).ad_messages)
        ),
        expected,
    )


def test_last_click_attribution_has_millisecond_precision(shop):
    click_events = [
        (1, 0, 10),
        (1, 0, 11),
        (1, 0.001, 12),
        (2, -86400, 13),
        (3, -86400.001, 14),
    ]
    tables = shop(
        ad_click_log=[
            message(n, s, user, ad) for n, (user, s, ad) in enumerate(click_events)
        ],
        user_visit_action=[
            make_action("a", 0, user_id=n, pay_product_ids="") for n in (1, 1, 2, 3)
        ],
    )
    clicks = parse_clicks(tables.ad_messages)
    attributed = audience.attribute_payments(
        clicks, get_distinct_payments(tables.actions)
    )
    expected = [(10, 0), (11, 1), (12, 0), (13, 1), (14, 0)]
    assert_rows(attributed.select("ad_id", "pay_count"), expected)

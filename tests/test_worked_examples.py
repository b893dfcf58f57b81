"""End-to-end report tests on small synthetic inputs with hand-calculated expected results."""

from datetime import date

import pytest

from footfall.catalog import reports
from tests.comparison import assert_rows
from tests.shop_data import make_action, at, message, task, make_page_views

DAY = 86400
FIRST, SECOND, THIRD, FOURTH = (date(2024, 3, day) for day in range(1, 5))
OWN_PRODUCT_JSON = '{"product_status": 0}'


@pytest.fixture
def run(spark, shop):
    return lambda name, **tables: reports()[name](spark, shop(**tables))


def user(user_id: int, age=None, sex=None, professional=None, city=None) -> tuple:
    return user_id, "login", "name", age, professional, city, sex


def clicks(*groups: tuple) -> list[tuple]:
    """Build ad click messages from (count, arrival_second, user_id, ad_id) tuples."""
    click_events = [group[1:] for group in groups for _ in range(group[0])]
    return [
        message(message_id, *click) for message_id, click in enumerate(click_events)
    ]


def test_filter_attrition_evaluates_each_filter_independently(run):
    users = [
        user(1, 20, "male", "cook", "Port"),
        user(2, 31, "male,female", "Cook", ""),
        user(3),
    ]
    actions = [
        make_action("a", 0, user_id=1, search_keyword="tea", click_category_id=1),
        make_action("b", 0, user_id=2, search_keyword="teapot", click_category_id=11),
        make_action("c", 0, user_id=3, search_keyword=""),
        make_action("d", 0, user_id=4, search_keyword="tea"),
    ]
    filters = {
        "professionals": "cook",
        "cities": "Port,",
        "keywords": "tea,",
        "categoryIds": "1",
    }
    tasks = [
        task(1, "session", startAge="99", sex=""),
        task(2, "session", startAge="20", endAge="30", sex="male", **filters),
        task(3, "session", sex="female,male"),
        task(4, "session", sex="male,female", startAge="31", endAge="31"),
        task(5, "session", startDate="2024-03-02"),
    ]
    tables = {
        "user_visit_action": actions,
        "user_info": users * 2,
        "analysis_task": tasks,
    }
    assert_rows(
        run("session_filter_attrition", **tables),
        [
            (1, 4, 3, 3, 3, 3, 3, 3, 3, 3, 3),
            (2, 4, 3, 1, 1, 1, 1, 1, 1, 1, 1),
            (3, 4, 3, 3, 3, 3, 1, 3, 3, 1, 0),
            (4, 4, 3, 1, 3, 3, 1, 3, 3, 0, 1),
            (5, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        ],
    )


def test_length_ratios_round_half_up_and_visit_buckets_exclude_zero_duration(run):
    times = [[0]] * 4 + [[0, 3], [0, 29], [0, 1, 1, 30], [0, 1800]]
    actions = [
        make_action(f"s{n}", t, user_id=1)
        for n, session in enumerate(times)
        for t in session
    ]
    tables = {"user_info": [user(1)], "analysis_task": [task(1, "session")]}
    visit_ratios = (0.13, 0, 0, 0.13, 0.13, 0, 0, 0, 0.13)
    step_ratios = (0.88, 0.13, 0, 0, 0, 0)
    actual = run("session_aggr_stat", user_visit_action=actions, **tables)
    assert_rows(actual, [(1, 8, *visit_ratios, *step_ratios)])


def test_selected_sessions_include_all_actions_in_date_range(run):
    actions = [
        make_action("a", 0, user_id=1, search_keyword="tea"),
        *[make_action("a", 1, page_id=3)] * 2,
    ]
    actions += [make_action("a", DAY, page_id=4), make_action("b", 0, user_id=1)]
    tasks = [task(1, "session", keywords="tea", endDate="2024-03-01")]
    tables = {
        "user_visit_action": actions,
        "user_info": [user(1)],
        "analysis_task": tasks,
    }
    actual = run("selected_session_actions", **tables).select("session_id", "page_id")
    assert_rows(actual, [("a", None), ("a", 3), ("a", 3)])


def test_purchase_funnel_requires_stages_in_order(run):
    search = {"search_keyword": "tea"}
    click = {"click_product_id": 1}
    order = {"order_product_ids": "2"}
    pay = {"pay_product_ids": "3"}
    sessions = {
        "at once": [search | click | order | pay],
        "click first": [click, search, order, pay],
        "pay first": [search, click, pay, order],
        "no search": [click, order, pay],
    }
    actions = [
        make_action(s, t, **row)
        for s, rows in sessions.items()
        for t, row in enumerate(rows)
    ]
    assert_rows(
        run("daily_purchase_funnel", user_visit_action=actions),
        [(FIRST, 4, 3, 2, 2, 1)],
    )


def test_click_attribution_uses_latest_search_and_breaks_ties_by_max_keyword(run):
    searches = [
        make_action("a", t, search_keyword=k)
        for t, k in [(1, "Tea"), (1, "tea"), (5, "pot")]
    ]
    click_events = [
        make_action("a", t, click_product_id=p)
        for t, p in [(0, 9), (1, 7), (4, 7), (5, 8)]
    ]
    assert_rows(
        run("keyword_click_attribution", user_visit_action=searches + click_events),
        [("Tea", 1, 0, 0), ("tea", 1, 2, 1), ("pot", 1, 1, 1)],
    )


def test_segment_categories_rank_by_clicks_then_orders(run):
    actions = [
        make_action(
            None, 0, user_id=1, click_category_id=5, order_category_ids="6,6,x"
        ),
        make_action("a", 0, user_id=1, click_category_id=6),
        make_action("b", 0, user_id=2, pay_category_ids="7"),
        make_action("c", 0, user_id=3, click_category_id=5),
    ]
    users = [user(1, -1, "male"), user(1, -1, "male"), user(2)]
    assert_rows(
        run("segment_top_categories", user_visit_action=actions, user_info=users),
        [
            ("male", -10, 6, 1, 1, 2, 0),
            ("male", -10, 5, 2, 1, 0, 0),
            (None, None, 7, 1, 0, 0, 1),
        ],
    )


def test_rank_change_compares_with_previous_calendar_day(run):
    click_events = [(0, 1), (0, 2), (DAY, 2), (DAY, 2), (3 * DAY, 2)]
    actions = [
        make_action("a", t, click_category_id=category) for t, category in click_events
    ]
    assert_rows(
        run("category_daily_rank_change", user_visit_action=actions),
        [(FIRST, 1, 1, 1, None, 0), (FIRST, 2, 2, 1, None, 0)]
        + [(SECOND, 2, 1, 2, 2, 1), (FOURTH, 2, 1, 1, None, 0)],
    )


def test_frequent_itemsets_require_min_support_of_five_baskets(run):
    baskets = ["10,9,9"] * 5 + ["9,3"] * 4 + ["7", "junk"]
    actions = [make_action("a", 0, order_category_ids=ids) for ids in baskets]
    assert_rows(
        run("frequent_category_sets", user_visit_action=actions),
        [("9", 1, 9, 0.9), ("10", 1, 5, 0.5), ("9,10", 2, 5, 0.5)],
    )


def test_strict_funnel_allows_overlaps_but_requires_consecutive_pages(run):
    actions = make_page_views("a", 1, 2, 1, 2, 1) + make_page_views("b", 1, 9, 2, 1)
    tasks = [task(1, "page", targetPageFlow="1,2,1,3")]
    assert_rows(
        run("page_strict_funnel", user_visit_action=actions, analysis_task=tasks),
        [(1, 1, 1, 5, 2), (1, 2, 2, 2, 1), (1, 3, 1, 2, 1), (1, 4, 3, 0, 0)],
    )


def test_page_transition_counts_and_probabilities(run):
    actions = [
        *make_page_views("a", 1, 1, 2, 1, 2),
        make_action("b", 0, page_id=2),
        make_action("b", 0, page_id=1),
    ]
    assert_rows(
        run("page_slice_counts", user_visit_action=actions),
        [
            (1, 1, "1_1", 1, 1, 0.25),
            (1, 2, "1_2", 3, 2, 0.75),
            (2, 1, "2_1", 1, 1, 1.0),
        ],
    )


def test_dwell_time_excludes_long_gaps_and_exit_views(run):
    views = [("a", 0, 1), ("a", 1800, 1), ("a", 1810, 2), ("a", 3611, 3), ("b", 0, 3)]
    actions = [make_action(session, t, page_id=page) for session, t, page in views]
    assert_rows(
        run("page_entry_exit_dwell", user_visit_action=actions),
        [(1, 2, 1, 0, 0, 905.0), (2, 1, 0, 0, 0, None), (3, 2, 1, 2, 1, None)],
    )


def test_top_paths_collapse_reloads_and_break_ties_lexicographically(run):
    actions = make_page_views("a", 2, 2, 3, 2, 3, 3, 2, 3) + make_page_views(
        "b", 10, 1, 2, 3
    )
    assert_rows(
        run("top_page_paths", user_visit_action=actions),
        [("2,3,2,3", 1, 2, 1), ("10,1,2,3", 2, 1, 1), ("3,2,3,2", 3, 1, 1)],
    )


def test_next_page_prediction_falls_back_to_first_order_model(run):
    holdout = {"c": (1, 2, 3), "d": (7, 2, 4), "e": (7, 8, 9)}
    actions = make_page_views("a", 1, 2, 4) + make_page_views("b", 1, 2, 3)
    actions += [
        make_action(s, 7 * DAY + t, page_id=p)
        for s in holdout
        for t, p in enumerate(holdout[s])
    ]
    assert_rows(
        run("next_page_model", user_visit_action=actions),
        [(1, 2, 3, 2, 1, 1), (7, 2, 3, 0, 1, 0), (7, 8, None, 0, 1, 0)],
    )


def test_rollup_counts_distinct_users_at_each_grain(run):
    click_events = [(1, 5, 1), (2, 6, 1), (3, 5, None), (4, 5, 1), (1, 7, 1)]
    assert_rows(
        run(
            "area_city_click_rollup",
            user_visit_action=[
                make_action("a", 0, city_id=c, click_product_id=p, user_id=u)
                for c, p, u in click_events
            ],
            city_info=[(1, "Port", "North"), (2, "Bay", "North"), (3, "Isle", None)],
            product_info=[
                (5, "tea", OWN_PRODUCT_JSON),
                (5, "tea", OWN_PRODUCT_JSON),
                (6, "pot", "{"),
            ],
        ),
        [("city", "North", 1, 1, 1, 1, 1), ("city", "North", 2, 1, 1, 1, 0)]
        + [("city", None, 3, 1, 0, 1, 1), ("area", None, None, 1, 0, 1, 1)]
        + [("area", "North", None, 2, 1, 2, 1), ("total", None, None, 3, 1, 2, 2)],
    )


def test_product_funnel_keeps_delisted_products(run):
    row = make_action(
        "a", 0, click_product_id=5, order_product_ids="5,5,5", pay_product_ids="5,5,6"
    )
    assert_rows(
        run(
            "product_funnel_counts",
            user_visit_action=[row],
            product_info=[(5, "t", OWN_PRODUCT_JSON)] * 2,
        ),
        [(5, "t", "Self", 1, 3, 2, 0.67), (6, None, None, 0, 0, 1, 0.0)],
    )


def test_visit_splits_only_when_inactivity_exceeds_30_minutes(run):
    actions = [
        make_action(s, t, user_id=1) for s, t in [("a", 0), ("b", 1800), (None, 3601)]
    ]
    assert_rows(
        run("user_visit_split", user_visit_action=actions),
        [(1, 1, at(0), at(1800), 2, 2), (1, 2, at(3601), at(3601), 1, 0)],
    )


def test_activity_profiles_include_inactive_users(run):
    actions = [
        make_action(
            "a",
            0,
            user_id=1,
            search_keyword="",
            click_category_id=4,
            click_product_id=1,
        ),
        make_action(
            None,
            DAY,
            user_id=1,
            search_keyword="tea",
            click_category_id=3,
            pay_product_ids="",
        ),
    ]
    tables = {"user_info": [user(1), user(2)] * 2, "ad_blacklist": [(2,), (2,)]}
    tables |= {"user_visit_action": actions, "ad_click_log": clicks((2, 0, 1, 7))}
    assert_rows(
        run("user_activity_profile", **tables),
        [
            (1, 1, 2, at(DAY), 1, 1, 0, 1, 3, 2, False),
            (2, 0, 0, None, 0, 0, 0, 0, None, 0, True),
        ],
    )


def test_retention_cohorts_group_by_first_active_day(run):
    user_events = [(1, 0), (1, 1), (2, 0), (1, 2 * DAY), (3, 2 * DAY)]
    actions = [make_action("a", t, user_id=user_id) for user_id, t in user_events]
    assert_rows(
        run("user_retention_cohorts", user_visit_action=actions),
        [(FIRST, 0, 2, 2, 1.0), (FIRST, 2, 1, 2, 0.5), (THIRD, 0, 1, 1, 1.0)],
    )


def test_lateness_is_measured_to_start_of_action_date(run):
    actions = [make_action("a", t, action_date="20240302") for t in (0, DAY, 2 * DAY)]
    actions += [make_action("a", 0, action_date="20240302", action_time="noon")]
    actions += [make_action("a", 0, action_date="2024-02-30")]
    assert_rows(
        run("action_lateness_audit", user_visit_action=actions),
        [
            ("20240302", SECOND, 4, 1, 1, 1, 1, 43200),
            ("2024-02-30", None, 1, 0, 0, 0, 1, None),
        ],
    )


def test_join_audit_distinguishes_null_from_unmatched_keys(run):
    actions = [
        make_action("a", 0, user_id=user_id, city_id=3) for user_id in (1, 2, 2, None)
    ]
    actual = run("join_loss_audit", user_visit_action=actions, user_info=[user(1)] * 2)
    assert_rows(
        actual.drop("action_date"),
        [("user", 1, 1, 2, 1), ("city", 0, 0, 4, 1), ("product", 4, 0, 0, 0)],
    )


def test_running_totals_start_from_carryover_counts(run):
    tables = {"ad_click_log": clicks((1, 9, 1, 7), (1, 0, 1, 7), (1, 0, 1, 8))}
    tables["ad_click_carryover"] = [("2024-03-01", 1, 7, 49)] * 2 + [
        ("20240301", 1, 8, 5)
    ]
    assert_rows(
        run("ad_count_lookup", **tables).drop("click_date", "user_id"),
        [(0, 7, 98, 100, True), (1, 7, 98, 99, False), (2, 8, 0, 1, False)],
    )
    assert_rows(
        run("ad_user_count_merge", **tables),
        [
            ("2024-03-01", 1, 7, 98, 2, 100, "updated"),
            ("2024-03-01", 1, 8, 0, 1, 1, "inserted"),
        ]
        + [("20240301", 1, 8, 5, 0, 5, "unchanged")],
    )


def test_restatement_removes_all_clicks_from_abusive_users(run):
    actual = run(
        "ad_stat_restatement",
        ad_click_log=clicks((1, 0, 1, 7), (2, 0, 1, 8), (3, 0, 2, 8), (4, 0, 3, 8)),
        ad_click_carryover=[("2024-03-01", 1, 7, 99), ("2024-03-01", 2, 9, 500)],
        ad_blacklist=[(3,)],
    )
    assert_rows(
        actual.drop("date_key", "province", "city"), [(7, 1, 1, 0), (8, 9, 6, 3)]
    )


def test_threshold_sweep_flags_users_by_peak_daily_clicks_per_ad(run):
    log = clicks(
        (10, 0, 1, 7), (1, 0, 1, 8), (3, 0, 2, 7), (2, 0, 3, 7), (2, DAY, 3, 7)
    )
    assert_rows(
        run("blacklist_threshold_sweep", ad_click_log=log, ad_blacklist=[(2,), (2,)]),
        [
            (3, 2, 1, 14),
            (10, 1, 0, 11),
            *[(threshold, 0, 0, 0) for threshold in (20, 50, 100, 200)],
        ],
    )


def test_spike_threshold_is_five_times_previous_hour_average(run):
    log = clicks(
        (60, 0, 1, 7), (5, 60, 1, 7), (5, 3600, 1, 7), (4, 0, 1, 8), (1, 0, 2, 8)
    )
    assert_rows(
        run("ad_trend_spikes", ad_click_log=log, ad_blacklist=[(2,)]),
        [(7, at(0), 60, 0), (7, at(60), 5, 60)],
    )


def test_ad_audience_excludes_unknown_and_blacklisted_users(run):
    log = clicks((2, 0, 1, 7), (1, 0, 2, 7), (1, 0, 3, 7), (1, 0, 4, 7), (1, 0, 5, 7))
    users = [user(1, 20, "male"), user(2, 29, "male"), user(3), user(4)] * 2
    assert_rows(
        run(
            "ad_audience_profile",
            ad_click_log=log,
            user_info=users,
            ad_blacklist=[(4,)],
        ),
        [(7, "male", 20, 3, 2, 1), (7, None, None, 1, 1, 0)],
    )


def test_click_trend_window_ends_at_time_bucket_of_latest_message(run):
    log = clicks((1, 9, 1, 7), (2, 10, 1, 7), (1, 3600, 2, 7))
    actual = run("ad_click_trend", ad_click_log=log, ad_blacklist=[(2,)])
    assert_rows(actual, [("2024-03-01", "12", "00", 7, 2)])


def test_concurrency_counts_each_session_once_per_hour_and_second(run):
    actions = [
        make_action(s, t) for s, t in [("a", 0), ("a", 0), ("a", 3000), ("b", 1800)]
    ]
    assert_rows(
        run("session_concurrency", user_visit_action=actions),
        [(at(0), 2, 2, at(3000), 4200), (at(3600), 1, 1, at(3600), 1200)],
    )


def test_buyers_with_tied_metrics_get_equal_scores(run):
    payments = [
        (1, 0, "5,5,6"),
        (1, 0, "6"),
        (1, DAY, "5"),
        (2, 0, "5"),
        (3, 0, "junk"),
    ]
    actions = [
        make_action("a", t, user_id=buyer, pay_product_ids=ids)
        for buyer, t, ids in payments
    ]
    assert_rows(
        run(
            "buyer_value_scores",
            user_visit_action=[*actions, make_action("b", 2 * DAY, user_id=4)],
        ),
        [(1, 1, 2, 3, 4, 4, 4), (2, 2, 1, 1, 1, 1, 2), (3, 2, 1, 0, 1, 1, 1)],
    )


def test_purge_removes_anonymous_actions_in_closed_account_sessions(run):
    session_users = [
        ("a", 9),
        ("a", None),
        ("a", 1),
        ("b", None),
        (None, 8),
        (None, None),
    ]
    actual = run(
        "closed_account_purge",
        user_info=[user(1)] * 2,
        user_visit_action=[
            make_action(session, 0, user_id=user_id)
            for session, user_id in session_users
        ],
        ad_click_log=[*clicks((2, 0, 9, 7), (1, 0, 1, 7)), (9, at(0), "junk")],
        ad_click_carryover=[("2024-03-01", 9, 7, 1)],
    )
    assert_rows(
        actual.drop("log_day"),
        [("user_visit_action", 6, 3, 3, 2), ("ad_click_log", 4, 2, 2, 1)]
        + [("ad_click_carryover", 1, 1, 0, 1)],
    )


def test_blacklist_edit_takes_effect_at_next_five_second_boundary(run):
    edits = [
        (1, at(0), 1, "added"),
        (2, at(DAY - 1), 1, "removed"),
        (3, at(4.999), 2, "removed"),
        (5, at(1), 3, "removed"),
        (4, at(1), 3, "added"),
        (6, at(1), 4, "Added"),
    ]
    log = clicks(
        *[(1, 4.999, 1, 7), (2, 5, 1, 7), (4, DAY, 1, 7)],
        *[(8, 4.999, 2, 7), (16, 5, 2, 7)],
        *[(1, 60, 3, 8), (2, 60, 4, 8), (1, 60, 5, 9)],
    )
    tables = {
        "ad_click_log": log,
        "ad_blacklist": [(2,), (2,), (5,)],
        "ad_blacklist_edit": edits,
    }
    assert_rows(
        run("ad_stat_under_edits", **tables),
        [
            ("20240301", 7, 17, 16, 2),
            ("20240302", 7, 4, 0, 0),
            ("20240301", 8, 3, 0, 0),
            ("20240301", 9, 0, 0, 0),
        ],
    )

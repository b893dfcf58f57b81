"""Validate generic operators against brute-force implementations on random, skewed data."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby, pairwise, permutations

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from footfall.operators.components import connected_components
from footfall.operators.cooccurrence import get_top_neighbours
from footfall.operators.joins import (
    BROADCAST_THRESHOLD_KEY,
    fits_broadcast,
    join_in_tiles,
    join_lookup,
)
from footfall.operators.markov import (
    ConvergenceError,
    page_rank,
    compute_success_probabilities,
)
from footfall.operators.ranking import add_row_numbers
from footfall.operators.sets import find_similar_sets
from footfall.operators.timeline import Scopes, with_lagged_values, join_as_of
from tests.comparison import assert_rows, to_normalized_rows


def skewed_key(rng: random.Random) -> int:
    return 0 if rng.random() < 0.4 else rng.randrange(30)


def largest_partition_share(df) -> float:
    sizes = [n for _, n in to_normalized_rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("depth", [1, 3])
@pytest.mark.parametrize("collapse_runs", [False, True])
def test_lagged_values_match_lag_partitioned_by_key(frame, depth, collapse_runs):
    rng = random.Random(depth)
    rows = sorted(
        {
            (skewed_key(rng), rng.randrange(-9, 200) * 60, rng.randrange(3))
            for _ in range(900)
        }
    )
    expected = Counter()
    for key, group in groupby(rows, lambda row: row[0]):
        group = list(group)
        if collapse_runs:
            group = [next(run) for _, run in groupby(group, lambda row: row[2])]
        for n, (_, second, value) in enumerate(group):
            lagged = [
                group[n - lag][2] if lag <= n else None for lag in range(1, depth + 1)
            ]
            expected[key, second - group[n - 1][1] if n else None, *lagged, value] += 1

    weighted = frame(rows, "k bigint, s bigint, v bigint").withColumn("w", lit(1))
    actual = Counter()
    result = with_lagged_values(
        weighted, ["k"], ["s", "v"], "v", "w", depth, ["k", "gap"], collapse_runs
    )
    for *lagged_row, weight in to_normalized_rows(result):
        actual[tuple(lagged_row)] += weight
    assert actual == expected


@pytest.mark.parametrize("depth", [1, 3])
def test_lagged_values_are_computed_per_scope(frame, depth):
    rng = random.Random(depth)
    zones = {"all": [0, 1, 2, None], "early": [0, 1], "late": [1, 2], "last": [2]}
    sampled_zones = rng.choices(zones["all"], weights=[12, 2, 2, 1], k=1500)
    rows = {
        (skewed_key(rng), rng.randrange(-9, 99) * 60, rng.randrange(3), z)
        for z in sampled_zones
    }
    rows = sorted(rows, key=lambda row: row[:3])
    expected = Counter()
    for scope, scope_zones in zones.items():
        for key, group in groupby(
            (row for row in rows if row[3] in scope_zones), lambda row: row[0]
        ):
            values = [None] * depth + [row[2] for row in group]
            for n in range(depth, len(values)):
                expected[scope, key, *reversed(values[n - depth : n]), values[n]] += 1

    members = frame(
        [(s, z) for s in zones for z in zones[s]], "scope string, member bigint"
    )
    scopes = Scopes("scope", "z", lambda df: df.join(members, expr("z <=> member")))
    weighted = frame(rows, "k bigint, s bigint, v bigint, z bigint").withColumn(
        "w", lit(1)
    )
    actual = Counter()
    is_hot_key = col("k") % 2 == 0
    result = with_lagged_values(
        weighted,
        ["k"],
        ["s", "v"],
        "v",
        "w",
        depth,
        ["k"],
        busy=is_hot_key,
        scopes=scopes,
    )
    for *lagged_row, weight in to_normalized_rows(result):
        actual[tuple(lagged_row)] += weight
    assert actual == expected


def test_as_of_join_finds_latest_value_with_unbounded_lookback(frame):
    rng = random.Random(0)
    left_rows = [(skewed_key(rng), rng.randrange(100) * 300) for _ in range(400)]
    right_rows = [
        (skewed_key(rng), rng.randrange(100) * 300, rng.randrange(9))
        for _ in range(120)
    ]

    def get_latest_value(key: int, second: int) -> int | None:
        candidates = [(s, v) for k, s, v in right_rows if k == key and s <= second]
        return max(candidates)[1] if candidates else None

    schema = "k bigint, s bigint"
    right_df = frame(right_rows, f"{schema}, v bigint")
    result = join_as_of(frame(left_rows, schema), right_df, ["k"], "s", "v")
    assert_rows(result, [(*row, get_latest_value(*row)) for row in left_rows])


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_row_numbers_are_consecutive_across_range_partitions(frame):
    rng = random.Random(0)
    rows = [
        (rng.choice([None, None, 1, 1, 1, rng.randrange(50)]), n) for n in range(2000)
    ]
    counts, expected = Counter(), []
    for key, n in reversed(rows):
        counts[key] += 1
        expected.append((key, n, counts[key]))
    assert_rows(
        add_row_numbers(frame(rows, "k bigint, n bigint"), ["k"], [desc("n")], "i"),
        expected,
    )


def test_fits_broadcast_respects_threshold(frame, setting):
    setting(BROADCAST_THRESHOLD_KEY, "1000")
    assert fits_broadcast(frame([(n,) for n in range(50)], "n bigint"))
    assert not fits_broadcast(frame([(n,) for n in range(500)], "n bigint"))


def test_fits_broadcast_measures_actual_size_of_derived_table(spark, setting):
    setting(BROADCAST_THRESHOLD_KEY, "100000")
    assert not fits_broadcast(
        spark.range(1).select(explode(sequence(lit(1), lit(10**5))))
    )


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join_and_reduces_skew(spark, frame, how):
    key = when(col("id") % 10 < 8, 7).when(col("id") % 10 == 8, col("id") % 97)
    facts = spark.range(20_000, numPartitions=32).select(key.alias("k"), "id")
    lookup_keys = [n for n in range(60) if n != 7 or how != "anti"]
    lookup = frame(
        [(n, str(n)) for n in [*lookup_keys, 3, None]], "k bigint, label string"
    )
    joined = join_lookup(facts, lookup, "k", how)
    assert_rows(joined, to_normalized_rows(facts.join(lookup, "k", how)))
    assert largest_partition_share(joined) < 0.5


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_salting_by_row_id_distributes_hot_key_from_single_partition(spark, frame):
    facts = spark.range(20_000, numPartitions=1).withColumn("k", lit(7))
    joined = join_lookup(facts, frame([(7,)], "k bigint"), "k", spread_by="id")
    assert joined.count() == 20_000
    assert largest_partition_share(joined) < 0.5


def test_tiled_join_matches_plain_join_and_reduces_skew(frame):
    rng = random.Random(0)
    left = frame([(skewed_key(rng), n) for n in range(300)], "k bigint, a bigint")
    right = frame([(skewed_key(rng), n) for n in range(200)], "k bigint, b bigint")
    joined = join_in_tiles(left, right, "k", tile_rows=10)
    assert_rows(joined, to_normalized_rows(left.join(right, "k")))
    assert largest_partition_share(joined) < 0.5


def test_connected_components_handles_long_chains_and_hubs(frame):
    chain = random.Random(0).sample(range(100, 164), 64)
    hub = [(50, n) for n in range(10, 40)]
    edges = frame([*pairwise(chain), *hub, *hub, (7, 7), (2, -1)], "a bigint, b bigint")
    expected = [(n, 100) for n in range(101, 164)] + [
        (n, 10) for n in [*range(11, 40), 50]
    ]
    assert_rows(connected_components(edges), [*expected, (2, -1)])


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_connected_components_scales_to_many_iterations(spark):
    roots = connected_components(
        spark.range(5000).select("id", (col("id") + 1).alias("next"))
    )
    assert_rows(roots.groupBy("root").count(), [(0, 5000)])


@pytest.mark.parametrize("small_basket", [1, 6, 100])
def test_top_neighbours_are_exact_for_any_basket_size_threshold(frame, small_basket):
    rng = random.Random(0)
    baskets = [range(60), range(5, 60), range(0, 60, 2)]
    baskets += [
        rng.sample(range(65), rng.choice([1, 2, 3, 5, 6, 9])) for _ in range(40)
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    neighbours = defaultdict(list)
    for (item, neighbour), count in pair_counts.items():
        if count >= 2:
            neighbours[item].append((-count, neighbour))
    expected = [
        (item, neighbour, -count, rank)
        for item, candidates in neighbours.items()
        for rank, (count, neighbour) in enumerate(sorted(candidates)[:3], 1)
    ]
    basket_items = [
        (str(n), item) for n, basket in enumerate(baskets) for item in basket
    ]
    actual = get_top_neighbours(
        frame(basket_items, "basket string, item bigint"), 3, small_basket
    )
    assert_rows(actual, expected)


def test_top_neighbours_match_brute_force_with_many_overlapping_large_baskets(
    frame, monkeypatch
):
    monkeypatch.setattr("footfall.operators.cooccurrence.BLOCK_CLASSES", 64)
    rng = np.random.default_rng(0)
    incidence = np.vstack([rng.random((24, 250)) < 0.5, rng.random((300, 250)) < 0.01])
    pair_counts = incidence.T.astype(int) @ incidence
    np.fill_diagonal(pair_counts, 0)
    expected = [
        (item, neighbour, pair_counts[item, neighbour], rank)
        for item in range(250)
        for rank, neighbour in enumerate(
            np.argsort(-pair_counts[item], kind="stable")[:5], 1
        )
    ]
    basket_items = frame(np.argwhere(incidence).tolist(), "basket bigint, item bigint")
    assert_rows(get_top_neighbours(basket_items, 5, small_basket=6), expected)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_find_similar_sets_returns_all_pairs_meeting_jaccard_threshold(
    frame, threshold
):
    rng = random.Random(0)
    sets = [set(rng.sample(range(14), rng.randint(2, 11))) for _ in range(60)]
    sets += [sets[0]] * 3 + [set(range(100, 106))] * 4 + [set(range(300))]
    expected = [
        (i, j, len(a & b), float(f"{len(a & b) / len(a | b):.10g}"))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 3 and Fraction(len(a & b), len(a | b)) >= threshold
    ]
    memberships = [
        (owner, element) for owner, elements in enumerate(sets) for element in elements
    ]
    actual = find_similar_sets(
        frame(memberships, "owner bigint, element bigint"), threshold, 3
    )
    assert_rows(actual, expected)


def make_random_transitions(size: int) -> np.ndarray:
    """Return sparse transition counts where node 0 is a sink and the last two nodes form a cycle."""
    rng = np.random.default_rng(0)
    transitions = rng.integers(1, 9, (size, size)) * (rng.random((size, size)) < 0.2)
    transitions[[0, -2, -1]] = 0
    transitions[-2, -1] = transitions[-1, -2] = 3
    return transitions


def make_transitions_df(frame, transitions: np.ndarray):
    rows = [
        (int(a), int(b), int(transitions[a, b])) for a, b in zip(*transitions.nonzero())
    ]
    return frame(rows, "source bigint, target bigint, moves bigint")


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "0"])
def test_page_rank_is_within_tolerance(frame, setting, monkeypatch, broadcast_bytes):
    setting(BROADCAST_THRESHOLD_KEY, broadcast_bytes)
    monkeypatch.setattr("footfall.operators.markov.LINKS_PER_LANE", 2)
    transitions = make_random_transitions(20)
    out_degree = transitions.sum(axis=1, keepdims=True)
    probabilities = np.where(
        out_degree > 0, transitions / np.maximum(out_degree, 1), 1 / 20
    )
    exact = np.linalg.solve(np.eye(20) - 0.85 * probabilities.T, np.full(20, 0.15 / 20))
    nodes = frame(
        list(enumerate(out_degree.ravel().tolist())), "node bigint, out_moves bigint"
    )
    scores = [
        score
        for *_, score in sorted(
            to_normalized_rows(
                page_rank(nodes, make_transitions_df(frame, transitions))
            )
        )
    ]
    assert scores == pytest.approx(exact, rel=5e-4)
    assert sum(scores) == pytest.approx(1)


@pytest.mark.parametrize("laps", [1, 1_000_000])
def test_success_probabilities_match_exact_solution_and_are_zero_if_unreachable(
    frame, laps
):
    transitions = make_random_transitions(20)
    transitions[-2:] *= laps
    transitions[3, 3] += laps
    successes = np.array([0, 2, 1] + [0] * 17)
    visits = transitions.sum(axis=1) + successes + 12
    exact = np.linalg.solve(
        np.eye(20) - transitions / visits[:, None], successes / visits
    )
    counts = list(zip(range(20), visits.tolist(), successes.tolist()))
    nodes = frame(counts, "node bigint, visits bigint, successes bigint")
    edges = make_transitions_df(frame, transitions)
    result = compute_success_probabilities(nodes, edges)
    probabilities = [
        probability for *_, probability in sorted(to_normalized_rows(result))
    ]
    assert probabilities == pytest.approx(exact, rel=5e-4)
    assert probabilities[0] == probabilities[-2] == probabilities[-1] == 0


def test_page_rank_raises_when_not_converged(frame, monkeypatch):
    monkeypatch.setattr("footfall.operators.markov.MAX_CHECKS", 1)
    transitions = make_random_transitions(20)
    nodes = frame(
        list(enumerate(transitions.sum(axis=1).tolist())),
        "node bigint, out_moves bigint",
    )
    with pytest.raises(ConvergenceError):
        page_rank(nodes, make_transitions_df(frame, transitions), tolerance=1e-15)

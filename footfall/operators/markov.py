"""Markov chain algorithms over transition counts: `source`, `target` and the count in `moves`."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise
from operator import mul

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    try_divide,
    when,
    xxhash64,
)

from footfall.functions.numbers import sum_if
from footfall.operators.joins import join_lookup
from footfall.runtime import cached, materialize

PAGE_RANK_TOLERANCE = 5e-4
PROBABILITY_TOLERANCE = 1e-6
STEPS_PER_CHECK = 6
MAX_CHECKS = 500
LINKS_PER_LANE = 100_000
EDGES_PER_TASK = 2_000_000


class ConvergenceError(RuntimeError):
    """Raised when an iteration does not reach its tolerance in `MAX_CHECKS` convergence checks."""


class _LinearIteration:
    """Iterates `value = base + sum(weight * source value)` for each value column of `base`.

    Edges are partitioned by source once and cached, so each step shuffles only node values.
    A high-degree node's edges are salted (the `lane` column) and its value is replicated per salt.
    """

    def __init__(self, base: DataFrame, edges: DataFrame):
        """`base` has `node` and the value columns; `edges` has source, target and weight, in order."""
        self._values = base.drop("node").columns
        edges = materialize(edges.toDF("sender", "node", "share"))
        num_salts = ceil(count("*") / LINKS_PER_LANE).alias("lanes")
        hubs = materialize(edges.groupBy("sender").agg(num_salts).filter("lanes > 1"))

        def with_salt_count(df: DataFrame, key: str) -> DataFrame:
            return df.join(broadcast(hubs.toDF(key, "lanes")), key, "left").fillna(
                1, "lanes"
            )

        self._base = materialize(with_salt_count(base, "node"))
        # Fewer partitions allow more map-side aggregation of contributions before the shuffle.
        num_edges = edges.count()
        parallelism = edges.sparkSession.sparkContext.defaultParallelism
        self._parts = max(
            math.ceil(num_edges / EDGES_PER_TASK),
            min(num_edges // LINKS_PER_LANE + 2, parallelism),
        )
        salt = pmod(xxhash64("node"), col("lanes")).alias("lane")
        self._links = self._by_lane(
            with_salt_count(edges, "sender").select(*edges.columns, salt)
        )

    def _by_lane(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._parts, "sender", "lane")

    @contextmanager
    def in_place(self) -> Iterator[None]:
        """Eagerly cache the edges in this context. Unlike a checkpoint, this keeps partitioning."""
        with cached(self._links) as edges:
            edges.count()
            yield

    def start(self, **values: float) -> DataFrame:
        """Return an initial state with the given `values` set on every node."""
        return self._base.withColumns(
            {name: lit(value) for name, value in values.items()}
        )

    def step(self, state: DataFrame) -> DataFrame:
        """Apply one iteration and return the next state."""
        salt = explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
        messages = state.select(col("node").alias("sender"), salt, *self._values)
        contributions = self._links.join(
            self._by_lane(messages).hint("shuffle_hash"), ["sender", "lane"]
        )
        return (
            contributions.select(
                "node", *[(col("share") * col(v)).alias(v) for v in self._values]
            )
            .unionByName(self._base, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.max("lanes").alias("lanes"),
                *[F.sum(v).alias(v) for v in self._values],
            )
        )


def _compute_transition_probabilities(
    transitions: DataFrame, nodes: DataFrame, total_column: str, factor: float = 1.0
) -> DataFrame:
    totals = nodes.select(col("node").alias("source"), total_column)
    probability = col("moves") / col(total_column) * factor
    return join_lookup(transitions, totals, "source").select(
        "source", "target", probability.alias("share")
    )


def page_rank(
    nodes: DataFrame,
    transitions: DataFrame,
    damping: float = 0.85,
    tolerance: float = PAGE_RANK_TOLERANCE,
) -> DataFrame:
    """Add the weighted PageRank `score` to `nodes` (`node`, `out_moves`). Scores sum to 1.

    Dangling nodes distribute their score uniformly, which only rescales the solution of
    `mass = 1 + damping * contributions`. The maximum and minimum residual of a step bound the
    relative error of every score, and iteration stops when that bound is within `tolerance`.
    """
    nodes = materialize(nodes)
    if nodes.isEmpty():
        return nodes.withColumn("score", lit(0.0))
    edges = _compute_transition_probabilities(transitions, nodes, "out_moves", damping)
    solver = _LinearIteration(nodes.select("node", lit(1.0).alias("mass")), edges)

    with solver.in_place():
        state = solver.start(mass=1.0)
        for _ in range(MAX_CHECKS):
            states = [state]
            for _ in range(STEPS_PER_CHECK):
                states.append(materialize(solver.step(states[-1])))
            state, stats = _extrapolate(states)
            if stats.most - stats.least <= tolerance * (1 - stats.most):
                scores = state.select(
                    "node", (col("mass") / stats.total_mass).alias("score")
                )
                return nodes.join(scores, "node")
    raise ConvergenceError(f"the scores did not come within {tolerance}")


def _extrapolate(states: list[DataFrame]) -> tuple[DataFrame, Row]:
    """Return the minimum-residual linear combination of `states` and its convergence statistics.

    This is reduced rank extrapolation (Sidi, "Vector Extrapolation Methods with Applications to
    Solution of Large Systems of Equations and to PageRank Computations", 2008). It falls back to
    the last state if the residual does not improve, so it never slows convergence.
    """
    mass_columns = [f"mass_{n}" for n in range(len(states))]
    tagged_states = [
        state.withColumn("name", lit(name)) for state, name in zip(states, mass_columns)
    ]
    history = materialize(
        reduce(DataFrame.unionByName, tagged_states)
        .groupBy("node", "lanes")
        .agg(
            *[sum_if(col("name") == name, "mass").alias(name) for name in mass_columns]
        )
    )

    residuals = [col(after) - col(before) for before, after in pairwise(mass_columns)]
    inner_products = history.agg(
        *[F.sum(a * b) for a in residuals for b in residuals]
    ).first()
    gram_matrix = np.reshape(inner_products, (len(residuals), -1))
    weights = np.linalg.lstsq(gram_matrix, np.ones(len(residuals)))[0]
    candidates = [(col(mass_columns[-1]), residuals[-1])]
    if weights.sum() > 0:
        coefficients = (weights / weights.sum()).tolist()
        candidates.append(
            tuple(
                sum(map(mul, columns, coefficients))
                for columns in (map(col, mass_columns[1:]), residuals)
            )
        )

    def compute_stats(mass: Column, residual: Column) -> Column:
        return struct(
            F.sum(F.abs(residual)).alias("size"),
            F.max(residual).alias("most"),
            F.min(residual).alias("least"),
            F.sum(mass).alias("total_mass"),
        )

    stats = history.agg(
        *[compute_stats(*candidate) for candidate in candidates]
    ).first()
    (mass, _), best_stats = min(zip(candidates, stats), key=lambda entry: entry[1].size)
    return history.select("node", "lanes", mass.alias("mass")), best_stats


def compute_success_probabilities(
    nodes: DataFrame, transitions: DataFrame, tolerance: float = PROBABILITY_TOLERANCE
) -> DataFrame:
    """Add a random walk's success probability (`chance`) to `nodes` (`node`, `visits`, `successes`).

    Each visit ends in success, follows one of the `transitions`, or ends in failure. Walks from all
    nodes are advanced one step at a time. The success rate of unfinished (`open`) walks lies between
    the minimum and maximum per-node rate of finished walks, which bounds every probability long
    before most walks terminate (Quatmann and Katoen, "Sound Value Iteration", 2018).
    """
    nodes = materialize(nodes)
    # Self-loops do not affect the outcome, so count only the visits that leave a node.
    self_loops = transitions.filter("source = target").select(
        col("source").alias("node"), "moves"
    )
    exit_count = greatest(col("visits") - coalesce("moves", lit(0)), lit(1))
    adjusted_nodes = nodes.join(self_loops, "node", "left").withColumn(
        "visits", exit_count
    )
    edges = _compute_transition_probabilities(
        transitions.filter("source != target"), adjusted_nodes, "visits"
    )
    direct_success = adjusted_nodes.select(
        "node", (col("successes") / col("visits")).alias("chance")
    )
    solver = _LinearIteration(
        direct_success.withColumn("open", lit(0.0)),
        edges.select("target", "source", "share"),
    )

    success_prob = col("chance")
    unfinished_prob = col("open")
    conditional_prob = when(unfinished_prob < 1, success_prob / (1 - unfinished_prob))
    with solver.in_place():
        state = _init_reachable_state(solver)
        for _ in range(MAX_CHECKS):
            for _ in range(STEPS_PER_CHECK):
                state = solver.step(state)
            state = materialize(state)
            bounds = state.filter(success_prob + unfinished_prob > 0).agg(
                F.min(conditional_prob.otherwise(0.0)).alias("worst"),
                F.max(conditional_prob.otherwise(1.0)).alias("best"),
                F.min(try_divide(success_prob, unfinished_prob)).alias("least_settled"),
            )
            lower_bound, upper_bound, min_ratio = bounds.fillna(
                0.0, ["worst", "best"]
            ).first()
            if min_ratio is None or upper_bound - lower_bound <= 2 * tolerance * (
                min_ratio + lower_bound
            ):
                estimate = success_prob + unfinished_prob * (
                    (upper_bound + lower_bound) / 2
                )
                return nodes.join(
                    state.select("node", estimate.alias("chance")), "node"
                )
    raise ConvergenceError(f"the chances did not come within {tolerance}")


def _init_reachable_state(solver: _LinearIteration) -> DataFrame:
    """Return an initial state with `open` set to 1 where success is reachable and 0 elsewhere."""
    state, previous_count = solver.start(), None
    while (reachable_count := state.filter("chance > 0").count()) != previous_count:
        reachability = state.withColumn("chance", signum("chance"))
        state = materialize(solver.step(reachability))
        previous_count = reachable_count
    return state.withColumns({"open": signum("chance"), "chance": lit(0.0)})

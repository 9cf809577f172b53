"""Tests for generic operators against brute-force results, with rows spread over many partitions."""

import itertools
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from millwright.operators.components import connected_components
from millwright.operators.effects import crossed_effects
from millwright.operators.joins import asof_join
from millwright.operators.ordering import collapse_runs, add_running_totals
from tests.comparison import assert_rows_equal


@pytest.fixture
def many_slices(configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "23",
        }
    )


def test_running_totals_continue_across_partitions(spark, many_slices):
    rows = [(n, None if n % 7 == 0 else n % 13) for n in range(500)]
    ranked_df = add_running_totals(
        spark.createDataFrame(rows, "n int, v int"), [F.desc("n")], "v"
    )
    totals = list(itertools.accumulate(value or 0 for _, value in reversed(rows)))
    assert_rows_equal(
        ranked_df,
        [(*row, i + 1, totals[i], totals[-1]) for i, row in enumerate(reversed(rows))],
    )


def test_collapse_runs_merges_hot_key_runs_across_partitions(spark, many_slices):
    rng = random.Random(1)
    states = [
        state
        for _ in range(60)
        for state in [rng.choice(["a", "b", None])] * rng.choice([1, 2, 90])
    ]
    rows = [("hot", n // 50, n, state) for n, state in enumerate(states)]
    rows += [
        (f"k{rng.randrange(40)}", rng.randrange(3), n, rng.choice(["a", None]))
        for n in range(200)
    ]
    expected = []
    for key, key_rows in itertools.groupby(
        sorted(rows, key=lambda row: row[:3]), key=lambda row: row[0]
    ):
        runs = [
            list(run) for _, run in itertools.groupby(key_rows, key=lambda row: row[3])
        ]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, n + 1, run[0][3], len(run), run[0][1], end_times[n])
            for n, run in enumerate(runs)
        ]
    df = spark.createDataFrame(rows, "k string, t int, id int, state string")
    assert_rows_equal(
        collapse_runs(df, key="k", time="t", tie_break="id", value="state"), expected
    )


def test_asof_join_ignores_nulls_and_later_events(spark):
    jan_1, jan_2, jan_3 = (date(2024, 1, day) for day in (1, 2, 3))
    events = [
        ("a", jan_2, 1),
        ("a", jan_2, 2),
        ("a", None, 9),
        (None, jan_1, 9),
        ("b", jan_3, 9),
    ]
    rows = [
        ("a", jan_1),
        ("a", jan_2),
        ("a", jan_3),
        ("a", jan_3),
        ("a", None),
        (None, jan_3),
        ("b", jan_2),
    ]
    joined_df = asof_join(
        spark.createDataFrame(rows, "k string, d date"),
        spark.createDataFrame(events, "k string, d date, e int"),
        key="k",
        day="d",
        event="e",
    )
    assert_rows_equal(
        joined_df,
        [(*row, event) for row, event in zip(rows, [None, 2, 2, 2, None, None, None])],
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(600), 600)
    edges = (
        list(zip(chain, chain[1:]))
        + [(1999, leaf) for leaf in range(1000, 1500)]
        + [(5000, 5000), (5001, None)]
    )
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    components = {}
    for src, dst in edges:
        if dst is not None:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


def reference_ridge_regression(rows, penalty):
    levels = sorted({("a", row[0]) for row in rows} | {("b", row[1]) for row in rows})
    design = np.array(
        [[level in (("a", row[0]), ("b", row[1])) for level in levels] for row in rows],
        dtype=float,
    )
    targets = np.array([row[2] for row in rows])
    effects = np.linalg.solve(
        design.T @ design + penalty * np.eye(len(levels)),
        design.T @ (targets - targets.mean()),
    )
    return [
        (*level, int(n), float(targets.mean() + e))
        for level, n, e in zip(levels, design.sum(axis=0), effects)
    ]


@pytest.mark.parametrize("shape", ["mixed", "one hot pair", "one row"])
def test_crossed_effects_match_closed_form_ridge_solution(spark, shape):
    rng = random.Random(3)
    rows = [
        (f"{n % 9}", f"{(n + rng.randrange(4)) % 25}", rng.uniform(0, 20) * (n % 9))
        for n in range(1500)
    ]
    rows = {
        "mixed": rows,
        "one hot pair": rows + [("0", "0", 200.0)] * 20_000,
        "one row": rows[1:2],
    }[shape]
    effects_df = crossed_effects(
        spark.createDataFrame(rows, "a string, b string, v double"),
        "a",
        "b",
        "v",
        penalty=20,
    )
    assert_rows_equal(effects_df, reference_ridge_regression(rows, 20), tolerance=1e-8)

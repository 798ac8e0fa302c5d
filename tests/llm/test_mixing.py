"""Test the invariants of cube method sampling, and source mixing against exact rational targets."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchspark.llm.cube import run_flight_phase, run_landing_phase
from matchspark.llm.mixing import MixtureConfig, mix_sources, plan_mixture
from tests.llm.corpora import rows_of, with_conflicting_columns

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
MIXTURE = MixtureConfig((5, 2, 1), budget=1.5)


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        targets[capped_sources[0]] = 2 * sizes[capped_sources[0]]
        del weights[capped_sources[0]]
    return targets


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 9) | st.integers(0, 10**6), st.integers(0, 100)),
        min_size=1,
        max_size=60,
    )
)
def test_flight_phase_preserves_totals_and_leaves_at_most_two_fractional_rows(rows):
    sizes = np.array(rows).T[0]
    probs = np.array(rows).T[1] / 100
    flight_probs = run_flight_phase(
        sizes, probs, np.random.default_rng(0).random(len(rows))
    )
    assert flight_probs.sum() == pytest.approx(probs.sum(), abs=1e-6)
    assert flight_probs @ sizes == pytest.approx(probs @ sizes, abs=0.1)
    assert ((flight_probs > 0) & (flight_probs < 1)).sum() <= 2
    selected = run_landing_phase(sizes, flight_probs)
    assert (
        set(selected) <= {0, 1}
        and abs((selected - probs) @ sizes) <= sizes.max() / 2 + 0.1
    )


def test_flight_phase_preserves_inclusion_probabilities_in_expectation():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 500, 12)
    probs = rng.random(12)
    trials = [run_flight_phase(sizes, probs, rng.random(12)) for _ in range(6000)]
    np.testing.assert_allclose(np.mean(trials, axis=0), probs, atol=0.025)


@pytest.mark.usefixtures("nothing_is_small")
def test_skewed_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = ["hot"] * 10 + ["B", "a", "é", "😀", "￿", "", None]
    rows = [
        (doc_id, "w " * int(rng.paretovariate(1.5) * 9), rng.choice(sources))
        for doc_id in range(1200)
    ]
    rows += [
        (None, "w w", "a"),
        (2000, None, "hot"),
        (2001, " ", "wordless"),
        rows[0],
        rows[0],
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SOURCE_DOCUMENT_SCHEMA),
        "size",
        "target",
        "chance",
        "draw",
        "block",
    )
    plan = plan_mixture(docs, MIXTURE, block_rows=32).collect()
    assert Counter(plan) == Counter(
        plan_mixture(docs.repartition(3), MIXTURE, block_rows=32).collect()
    )
    expected = Counter(
        (doc_id, (text or "").count("w"), source) for doc_id, text, source in rows
    )
    assert Counter((row.doc_id, row.size, row.source) for row in plan) == expected
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows, rate = by_source[source], target / max(sizes[source], 1)
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in source_rows
        )
        assert all(
            abs(row.copies - rate) < 1 and row.taken == row.copies * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 2


def test_named_weights_downsample_and_upsample_whole_rows(spark):
    rows = [
        (doc_id, "w " * 10, source)
        for doc_id, source in enumerate(["a"] * 40 + [None] * 4 + ["other"] * 16)
    ]
    rows += [(None, "w " * 10, None), rows[40]]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SOURCE_DOCUMENT_SCHEMA),
        "copies",
        "row",
        "draw",
        "own_draw",
    )
    mixed = mix_sources(
        docs, MixtureConfig({"a": 1, None: 1, "absent": 9}, budget=32 / 62)
    )
    assert mixed.columns == docs.columns and set(rows_of(mixed)) <= set(rows_of(docs))
    assert rows_of(mixed.select("source")) == {("a",): 20, (None,): 12}


def test_flight_phase_ends_at_vertex_of_constraint_polytope():
    sizes = np.array([3, 14, 15, 92, 65, 35])
    probs = np.array([0.2, 0.7, 0.5, 0.4, 0.9, 0.3])
    constraints = np.array([np.ones(6), sizes])
    vertices = []
    for free_indices, assignment in product(
        map(list, combinations(range(6), 2)), product([0.0, 1.0], repeat=6)
    ):
        vertex = np.array(assignment)
        vertex[free_indices] += np.linalg.solve(
            constraints[:, free_indices], constraints @ (probs - vertex)
        )
        vertices += [vertex] * bool(((vertex > -1e-9) & (vertex < 1 + 1e-9)).all())
    for seed in range(300):
        flight_probs = run_flight_phase(
            sizes, probs, np.random.default_rng(seed).random(6)
        )
        assert np.abs(vertices - flight_probs).max(axis=1).min() < 1e-8


def test_very_long_document_is_sampled_in_whole_copies(spark):
    rows = [
        (0, "w " * 500_000, "a"),
        *((doc_id, "w " * 10, "a") for doc_id in range(1, 50)),
    ]
    plan = (
        plan_mixture(spark.createDataFrame(rows, SOURCE_DOCUMENT_SCHEMA), MIXTURE)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        plan[0].taken in (500_000, 1_000_000)
        and abs(sum(row.taken for row in plan) - plan[0].target) <= 250_000
    )


def test_empty_input(spark):
    assert plan_mixture(
        spark.createDataFrame([], SOURCE_DOCUMENT_SCHEMA), MIXTURE
    ).isEmpty()

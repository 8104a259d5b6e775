from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fibregrade.llm import frames
from fibregrade.llm.mixing import Mixer, cycling_weights, allocate_source_budgets
from fibregrade.llm.subset_sum import fit_budget
from tests.llm.support import documents
from tests.support import physical_plan, collect_sorted
from tests.support import settings as session_settings


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 6), min_size=1, max_size=4),
    st.data(),
)
def test_fit_budget_finds_closest_subset_sum(histogram, data):
    lengths, counts = np.array(sorted(histogram.items(), reverse=True)).T
    budget = data.draw(st.integers(0, int(lengths @ counts)))
    selected_counts = fit_budget(lengths, counts, budget)
    totals = {
        int(lengths @ choice) for choice in product(*(range(n + 1) for n in counts))
    }
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert lengths @ selected_counts == min(
        totals, key=lambda total: (abs(total - budget), total)
    )


def test_fit_budget_is_exact_and_preserves_length_distribution_at_scale():
    lengths = np.arange(5000, 0, -1)
    counts = 10**10 // lengths
    selected_counts = fit_budget(lengths, counts, 15_000_000_000_007)
    assert lengths @ selected_counts == 15_000_000_000_007
    assert np.abs(selected_counts / counts - 0.3).max() < 1e-4


def test_reallocated_shortfall_can_exhaust_another_source():
    sizes = {"a": 10, "b": 90, "c": 900, "d": 5}
    weights = {"a": 2, "b": 1, "c": 1}
    assert allocate_source_budgets(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 270,
        "c": 700,
        "d": 0,
    }
    assert allocate_source_budgets(sizes, weights, 9999, 1) == {
        "a": 10,
        "b": 90,
        "c": 900,
        "d": 0,
    }


def test_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    doc_counts = {"Z": 40, "a": 300, "b": 900, None: 300}
    rows = [
        {"source": source, "text": "w " * rng.choice([7, rng.randint(0, 30)])}
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    docs = documents(spark, rows)
    mixer = Mixer(cycling_weights(5, 2, 1))
    plan = mixer.plan(docs).toPandas().fillna({"source": "none"}).sort_values("doc_id")
    by_source = plan.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "max"}
    )

    capped_target = 3 * by_source["size"]["Z"]
    share = (plan["size"].sum() - capped_target) / 8
    assert by_source["target"].tolist() == [capped_target, 2 * share, share, 5 * share]
    assert by_source["taken"].tolist() == by_source["target"].round().tolist()
    assert (plan.groupby("source")["copies"].agg(np.ptp) <= 1).all() and plan[
        "copies"
    ].max() == 3

    copies_by_id = Counter(
        row.doc_id for row in mixer.mix(docs.repartition(5)).collect()
    )
    assert [copies_by_id[doc_id] for doc_id in plan["doc_id"]] == plan[
        "copies"
    ].tolist()
    reseeded = Mixer(cycling_weights(5, 2, 1), seed=1).mix(docs)
    assert Counter(row.doc_id for row in reseeded.collect()) != copies_by_id


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    duplicate = {"doc_id": 1, "source": "s", "text": "a b"}
    rows = [
        duplicate,
        duplicate,
        {"doc_id": None, "source": "s", "text": "w " * 300_000},
    ]
    rows += [{"doc_id": 3, "source": "s"}, {"doc_id": 4, "source": "void", "text": ""}]
    colliding_cols = dict.fromkeys(["decision", "size", "key"], F.lit("mine"))
    docs = documents(spark, rows).withColumns(colliding_cols)
    mixer = Mixer({"s": 1, "void": 1}, budget=600_008)
    assert collect_sorted(
        mixer.plan(docs), "doc_id", "size", "source_size", "copies", "taken"
    ) == [
        (1, 2, 300_004, 2, 4),
        (1, 2, 300_004, 2, 4),
        (3, 0, 300_004, 2, 0),
        (4, 0, 0, 0, 0),
        (None, 300_000, 300_004, 2, 600_000),
    ]
    mixed = mixer.mix(docs)
    assert mixed.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in mixed.collect()) == {1: 4, 3: 2, None: 2}


def test_mix_matches_plan_on_duplicate_rows_and_broadcast_avoids_shuffle(
    spark, monkeypatch
):
    rng = random.Random(0)
    ids = [*range(300), None]
    rows = [{"doc_id": doc_id, "text": "w " * rng.randint(0, 4)} for doc_id in ids]
    docs = documents(spark, rows + rows[::3] + rows[::6])
    mixer = Mixer({None: 1}, budget=400)
    planned_counts = Counter(
        row.doc_id for row in mixer.plan(docs).collect() if row.copies
    )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for broadcast_rows, expect_shuffle in [
            (frames.BROADCAST_ROWS, False),
            (0, True),
        ]:
            monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
            mixed = mixer.mix(docs)
            assert ("hashpartitioning" in physical_plan(mixed)) == expect_shuffle
            sampled_rows = mixed.collect()
            assert Counter(row.doc_id for row in sampled_rows) == planned_counts
            assert sum(len(row.text.split()) for row in sampled_rows) == 400


def test_supports_custom_size_column(spark):
    docs = documents(spark, [{"n_chars": size} for size in (8, 5, 4, None, -1)])
    plan = Mixer({None: 1}, budget=9, size=F.col("n_chars")).plan(docs)
    assert collect_sorted(plan, "doc_id", "taken") == [
        (0, 0),
        (1, 5),
        (2, 4),
        (3, 0),
        (4, 0),
    ]


def test_empty_input(spark):
    docs = documents(spark, [])
    mixer = Mixer(cycling_weights(1))
    assert mixer.plan(docs).collect() == mixer.mix(docs).collect() == []

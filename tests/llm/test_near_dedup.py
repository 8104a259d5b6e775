from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fibregrade.llm import hyperminhash
from fibregrade.llm.near_dedup import (
    JaccardSimilarity,
    drop_near_duplicates,
    near_duplicates,
    prune_skewed_groups,
)
from fibregrade.llm.shingles import Shingles
from fibregrade.llm.tiles import assign_blocks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_text,
    split_words,
)
from tests.support import collect_sorted


def extract_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(lower_ascii(text or ""))
    starts = range(max(1, len(words) - width + 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_near_dedup(texts: list[str | None], width: int) -> list[tuple]:
    shingle_sets, labels = [extract_shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingle_sets[n]), labels[n], labels[n] == n) for n in range(len(texts))
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return " ".join(words)


def build_pair_sketches(
    num_shared: int, num_unique: int, pairs: int
) -> list[np.ndarray]:
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (pairs, num_shared + 2 * num_unique), np.uint64
    )
    set_ids = np.repeat(np.arange(pairs), num_shared + num_unique)
    sides = hashes[:, : num_shared + num_unique], hashes[:, num_unique:]
    return [hyperminhash.sketch(set_ids, side.ravel(), pairs) for side in sides]


@pytest.mark.parametrize("own", [1, 5, 30, 200])
def test_pairs_at_threshold_share_lsh_band_and_are_candidates(own):
    left, right = build_pair_sketches(8 * own, own, pairs=1500)
    band_size = hyperminhash.registers_per_band(0.8)
    register_matches = (left == right)[
        :, : hyperminhash.BUCKETS // band_size * band_size
    ]
    assert register_matches.reshape(1500, -1, band_size).all(axis=2).any(axis=1).all()
    sizes = np.full(1500, 9 * own)
    assert hyperminhash.is_candidate_pair(0.8, left, sizes, right, sizes).all()


def test_jaccard_estimates_are_unbiased_and_reject_dissimilar_pairs():
    left, right = build_pair_sketches(1000, 500, pairs=300)
    sizes = np.full(300, 1500)
    estimates = hyperminhash.estimate_jaccard(
        *hyperminhash.compare_registers(left, right), sizes, sizes
    )
    assert estimates.mean() == pytest.approx(0.5, abs=0.006)
    assert not hyperminhash.is_candidate_pair(0.8, left, sizes, right, sizes).any()


def test_expected_collisions_match_observed_for_disjoint_sets():
    filled, differing = hyperminhash.compare_registers(
        *build_pair_sketches(0, 500, pairs=6000)
    )
    expected = hyperminhash.expected_collisions(np.array(500), np.array(500))
    assert (filled - differing).mean() == pytest.approx(expected, rel=0.2)


def test_shingle_overlaps_match_python_set_intersections():
    rng = random.Random(0)
    base = generate_text(rng, 5000)
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        "A",
        base,
        apply_random_edits(rng, base, 40),
    ]
    shingle_sets = [extract_shingles(text, 3) for text in texts]
    shingles = Shingles(texts, 3)
    assert shingles.sizes.tolist() == list(map(len, shingle_sets))
    left = np.arange(0, len(texts), 2)
    right = np.arange(1, len(texts), 2)
    expected = [[len(shingle_sets[a] & shingle_sets[b]) for b in right] for a in left]
    assert shingles.overlaps(left, right).tolist() == expected


@pytest.mark.parametrize("block_rows", [1024, 24, 6])
def test_duplicate_clusters_match_brute_force(spark, block_rows):
    rng = random.Random(block_rows)
    base = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    chain = [generate_text(rng, 100)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *(apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(70)),
        *(f"{passage} {generate_text(rng, rng.randint(4, 25))}" for _ in range(50)),
        *[generate_text(rng, 30)] * 40,
        *chain,
        *(long_text, apply_random_edits(rng, long_text, 300)),
        *(
            "a b c d e f g",
            "A  b c d e f g\nh",
            "m n o p q r",
            "m n o p q r s",
            "ab c",
            "a bc",
        ),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    result_df = near_duplicates(
        documents(spark, texts), JaccardSimilarity(4), block_rows=block_rows
    )
    assert collect_sorted(result_df) == brute_force_near_dedup(texts, 4)


def test_large_component_is_only_compared_with_other_components(spark):
    component = F.when(F.col("id") < 5000, 0).otherwise(F.col("id"))
    columns = {"group": F.lit(1), "component": component, "weight": F.lit(1)}
    blocks_df = assign_blocks(spark.range(5003).withColumns(columns), block_weight=100)
    block_sizes = collect_sorted(blocks_df.groupBy("block", "meets").count())
    assert block_sizes[0] == (0, 51, 3)
    assert all(
        paired_blocks == 1 and row_count < 150
        for _, paired_blocks, row_count in block_sizes[1:]
    )


def test_skewed_group_is_pruned_to_members_that_could_match(spark):
    def make_words(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}_{n}" for n in range(count))

    # A shared 80-word passage plus 0, 20 or 21 extra words. The last two rows share a component.
    suffixes = [
        make_words("a", 0),
        make_words("b", 20),
        make_words("c", 21),
        make_words("d", 21),
        make_words("d", 21),
    ]
    rows = [f"{make_words('passage', 80)} {suffix}" for suffix in suffixes]
    texts_df = documents(spark, rows).select("doc_id", "text").toDF("id", "text")
    skewed_group = [(1, n, min(n, 3), 1) for n in range(5)]
    small_group = [(2, 2, 2, 1), (2, 3, 3, 1)]
    schema = "group long, id long, component long, weight long"
    members_df = spark.createDataFrame(skewed_group + small_group, schema)
    pruned_df = prune_skewed_groups(
        members_df, texts_df, JaccardSimilarity(shingle_words=1), max_weight=2
    )
    assert collect_sorted(pruned_df, "group", "id") == [(1, 0), (1, 1), (2, 2), (2, 3)]


def test_dedup_keeps_one_row_per_cluster_and_preserves_schema(spark):
    ids_and_texts = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, None),
        (4, None),
        (None, "a b"),
    ]
    rows = [
        {"doc_id": n, "text": text} for n, text in [*ids_and_texts, (5, "x"), (5, "y")]
    ]
    docs_df = documents(spark, rows).withColumns(
        dict.fromkeys(["id", "kept", "row"], F.lit("mine"))
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(1, "a b"), (3, None), (4, None), (5, "y"), (None, "a b")]
    assert collect_sorted(deduped_df, "doc_id", "text") == expected


def test_rejects_threshold_too_low_for_sketches():
    with pytest.raises(ValueError, match="reliably"):
        JaccardSimilarity(min_percent=2)

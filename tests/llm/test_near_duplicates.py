"""Test near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from crustline.llm import near_duplicates
from crustline.llm.components import connected_components
from crustline.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from crustline.llm.odd_sketches import (
    SimilarityConfig,
    estimate_jaccard_similarity,
    compute_minhash_signatures,
    pairwise_hamming_distances,
    build_odd_sketches,
)
from crustline.operators import joins
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, create_df


def build_shingles(text: str | None) -> set[tuple]:
    words = words_of(text)
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def reference_connected_components(nodes, edges) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def brute_force_near_duplicates(rows, percent: int) -> list[tuple]:
    shingles = {doc_id: build_shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    ]
    component_ids = reference_connected_components(shingles, edges)
    return [
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n) for n in shingles
    ]


def make_borderline_corpus() -> list[tuple[int, str]]:
    """Build near-threshold edits of one text, a chain of sliding windows, and texts sharing a passage."""
    rng = random.Random(0)
    base_words = generate_text(1, 120).split()
    chain_words = generate_text(2, 400).split()
    texts = []
    for _ in range(120):
        edit_positions = rng.sample(range(5, 115, 6), rng.randint(2, 3))
        texts.append(
            " ".join(
                "edit" if n in edit_positions else word
                for n, word in enumerate(base_words)
            )
        )
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 280, 7)]
    texts += [
        f"{generate_text(3, 100)} {generate_text(100 + n, n)}" for n in range(4, 30)
    ]
    texts += ["Two words", "two \t WORDS", "two words more", "É", "é", "", " ", None]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("percent", [80, 85])
def test_borderline_groups_match_brute_force(spark, percent):
    rows = make_borderline_corpus()
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(percent)
    )
    assert_same_rows(result_df, brute_force_near_duplicates(rows, percent))


def test_small_tiles_and_blocks_without_broadcast_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rows = make_borderline_corpus()
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(85), 5, block_shingles=1500
    )
    assert_same_rows(result_df, brute_force_near_duplicates(rows, 85))


def test_similarity_threshold_is_inclusive(spark):
    words_a = generate_text(1, 104).split()
    words_b = generate_text(2, 104).split()
    rows = enumerate(map(" ".join, [words_a, words_a[:89], words_b, words_b[:88]]))
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(85)
    )
    expected = [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 100, 2, True),
        (3, 84, 3, True),
    ]
    assert_same_rows(result_df, expected)


@pytest.fixture
def checks(monkeypatch) -> list[int]:
    """Record how many candidate pairs the pivot phase and then the tile phase send to exact verification."""
    pair_counts = []

    def counting_confirm(candidates_df, *args, confirm=near_duplicates._confirm):
        pair_counts.append(
            candidates_df.selectExpr("doc_id", "explode(partners)").distinct().count()
        )
        return confirm(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", counting_confirm)
    return pair_counts


def test_large_group_needs_linear_number_of_comparisons(spark, checks):
    """Each copy meets the threshold with the original, which has the highest ID, but not with other copies."""
    rng = random.Random(0)
    base_words = generate_text(1, 140).split()

    def make_edited_copy(copy_id: int) -> str:
        edit_positions = rng.sample(range(5, 135, 5), 2)
        return " ".join(
            f"edit{copy_id}" if n in edit_positions else w
            for n, w in enumerate(base_words)
        )

    rows = enumerate([*map(make_edited_copy, range(1500)), " ".join(base_words)])
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(85)
    )
    assert_same_rows(result_df.groupBy("component_id").count(), [(0, 1501)])
    assert checks[0] < 30 * 1500 and checks[1] == 0


def test_large_group_of_short_texts_is_verified_in_multiple_blocks(spark, monkeypatch):
    block_pair_sizes = []

    def recording_confirm(candidates_df, *args, confirm=near_duplicates._confirm):
        block_docs_df = candidates_df.select(
            "low_block", "high_block", "doc_id"
        ).distinct()
        block_pair_sizes.extend(
            row[-1]
            for row in block_docs_df.groupBy("low_block", "high_block")
            .count()
            .collect()
        )
        return confirm(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", recording_confirm)
    rows = [(n, f"{generate_text(1, 30)} end{n}") for n in range(2000)]
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(85)
    )
    assert_same_rows(result_df.groupBy("component_id").count(), [(0, 2000)])
    assert max(block_pair_sizes) < 2 * near_duplicates.BLOCK_ROWS


def test_templated_pages_avoid_all_pairs_comparison(spark, checks):
    """All pairs are 77% to 83% similar, except for one page that is a near-duplicate of another."""
    template = generate_text(1, 104)
    suffixes = [" ".join(f"own{n}x{k}" for k in range(10 + n % 6)) for n in range(1500)]
    rows = enumerate(
        f"{template} {suffix}" for suffix in [*suffixes, f"{suffixes[700]} too"]
    )
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(85), tile_rows=20
    )
    assert_same_rows(
        result_df.filter("NOT kept").select("doc_id", "component_id"), [(1500, 700)]
    )
    assert sum(checks) < 30 * 1500


def test_handles_edge_case_rows(spark):
    docs_df = create_documents_df(
        spark, EDGE_CASE_ROWS, "kept", "component", "digest", "rows"
    )
    expected = [
        (
            doc_id,
            len(build_shingles(text)),
            -8 if doc_id == -7 else doc_id,
            doc_id != -7,
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(find_near_duplicates(docs_df), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df, {row for row in docs_df.collect() if row.doc_id != -7}
    )


def test_handles_empty_table(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_connected_components_handles_long_paths_hubs_and_cycles(spark):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(100, 200), 100)
    edges = [(n, n + 1) for n in range(70)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(999, n) for n in range(200, 300)] + [(5, 5), (1, 0)]
    edges += [tuple(rng.sample(range(300, 500), 2)) for _ in range(150)]
    component_ids = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(create_df(spark, "a long, b long", edges))
    assert_same_rows(
        result_df,
        [(node, root) for node, root in component_ids.items() if node != root],
    )


@pytest.mark.parametrize("shared", [800, 900, 980])
def test_odd_sketches_estimate_high_similarities_accurately(shared):
    hashes = np.random.default_rng(0).integers(0, 2**64, (200, 1000), np.uint64)
    offset = (1000 - shared) // 2
    left, right = (
        build_odd_sketches(compute_minhash_signatures(s))
        for s in (hashes[:, offset:], hashes[:, :-offset])
    )
    distances = pairwise_hamming_distances(left, right)
    errors = estimate_jaccard_similarity(distances.diagonal()) - shared / 1000
    assert abs(errors.mean()) < 0.006 and errors.std() < 0.03
    assert (distances <= SimilarityConfig(80).max_odd_bits).tolist() == np.eye(
        200, dtype=bool
    ).tolist()


@pytest.mark.parametrize("percent", [50, 80, 85, 99])
def test_lsh_false_negative_rate_at_threshold_is_at_most_one_in_a_million(percent):
    num_bands, rows_per_band = SimilarityConfig(percent).banding
    assert (1 - (percent / 100) ** rows_per_band) ** num_bands <= 1e-6

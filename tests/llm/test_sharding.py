"""Tests for assigning documents to shards with vector bin packing."""

import random
import zlib

import numpy as np
import pytest

from crustline.llm import sharding
from crustline.llm.sharding import assign_shards, fit_by_dot_product, write_shards
from crustline.operators import joins
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    reference_token_ids,
    generate_text,
)
from tests.support import assert_same_rows


def make_mixed_corpus() -> list[tuple[int, str]]:
    """Return documents with low and high tokens-per-byte ratios, including some duplicates."""
    rng = random.Random(0)
    sparse_texts = [f"{n}" + " information" * rng.randint(1, 90) for n in range(1000)]
    dense_texts = [generate_text(n, rng.randint(1, 60)) for n in range(1000)]
    return list(enumerate([*sparse_texts, *dense_texts, *dense_texts[:50] * 4]))


def compute_load_imbalance(assignments, column: str) -> float:
    loads = assignments.assign(rows=1).groupby("shard")[column].sum()
    return (loads.max() - loads.min()) / loads.mean()


def test_assigns_demand_to_bin_with_capacity_in_dominant_dimension():
    residual = np.array([[1.0, 0.1, 0.5], [0.1, 1.0, 0.5]])
    demands = np.array([[0.01, 0.5, 0.1], [0.95, 0.01, 0.1], [0.2, 0.01, 0.1]])
    assert fit_by_dot_product(demands, residual).tolist() == [1, 0, 1]


@pytest.mark.parametrize(
    "groups_per_lane", [20_000, 300], ids=["one lane", "several lanes"]
)
def test_balances_all_dimensions_and_colocates_duplicates(
    spark, monkeypatch, groups_per_lane
):
    monkeypatch.setattr(sharding, "GROUPS_PER_LANE", groups_per_lane)
    assignments = assign_shards(
        create_documents_df(spark, make_mixed_corpus()), 5
    ).toPandas()
    assert sorted(assignments.shard.unique()) == [0, 1, 2, 3, 4]
    assert (
        max(
            compute_load_imbalance(assignments, column)
            for column in ("size", "n_tokens", "rows")
        )
        < 0.03
    )
    assert assignments.groupby("text_crc32").shard.nunique().max() == 1


def test_splits_skewed_duplicate_group_across_shards(spark):
    rows = [
        *make_mixed_corpus(),
        *((10_000 + n, generate_text(5000)) for n in range(1100)),
    ]
    assignments = assign_shards(create_documents_df(spark, rows), 8).toPandas()
    assert (
        max(
            compute_load_imbalance(assignments, column)
            for column in ("size", "n_tokens", "rows")
        )
        < 0.05
    )


def test_splits_skewed_identical_rows_across_shards(spark):
    rows = [*make_mixed_corpus(), *[(None, generate_text(5000))] * 1100]
    assignments = assign_shards(create_documents_df(spark, rows), 8).toPandas()
    assert (
        len(assignments) == len(rows)
        and not assignments.duplicated(["shard", "slot"]).any()
    )
    assert (
        max(
            compute_load_imbalance(assignments, column)
            for column in ("size", "n_tokens", "rows")
        )
        < 0.05
    )


def test_edge_cases_get_contiguous_slots_regardless_of_partitioning(spark, monkeypatch):
    assignments = assign_shards(
        create_documents_df(spark, EDGE_CASE_ROWS, "group", "size", "shard"), 3
    ).collect()
    encoded = [
        (doc_id, (text or "").encode(), reference_token_ids(text))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        [row[:4] for row in assignments],
        [
            (doc_id, len(data) + 16, len(ids), zlib.crc32(data))
            for doc_id, data, ids in encoded
        ],
    )
    for shard in range(3):
        slots = sorted(row.slot for row in assignments if row.shard == shard)
        assert slots == list(range(len(slots)))
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(
        assign_shards(create_documents_df(spark, EDGE_CASE_ROWS[::-1]).coalesce(1), 3),
        assignments,
    )


def test_writes_every_row_to_its_assigned_shard(spark, tmp_path):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS, "place", "slot")
    assignments_df = assign_shards(docs_df, 3)
    write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.drop("shard"), docs_df.collect())
    columns = ["doc_id", "shard"]
    assert_same_rows(
        written_df.select(columns), assignments_df.select(columns).collect()
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(create_documents_df(spark, []), 4).collect() == []
    with pytest.raises(ValueError, match="shard"):
        assign_shards(create_documents_df(spark, []), 0)

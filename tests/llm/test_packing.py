"""Test length bucketing against a brute-force boundary search, and batching with an exact round trip."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from crustline.llm.packing import (
    END_OF_TEXT_ID,
    collate,
    find_optimal_boundaries,
    pack_documents,
)
from crustline.operators import joins
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    reference_token_ids,
    generate_text,
)
from tests.support import assert_same_rows, executed_plan
from tests.support import settings as session_settings

ROWS = [*EDGE_CASE_ROWS, *((n, generate_text(n, n % 70)) for n in range(300))]
SETTINGS = {"max_length": 128, "buckets": 4, "token_budget": 512}


def count_padded_tokens(histogram, boundaries) -> int:
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**12), min_size=1, max_size=9)
)
@settings(deadline=None)
def test_optimal_boundaries_minimize_padding(histogram):
    *shorter_lengths, max_length = sorted(histogram)
    for num_buckets in range(1, 5):
        candidates = [
            (*rest, max_length)
            for n in range(num_buckets)
            for rest in combinations(shorter_lengths, n)
        ]
        boundaries = find_optimal_boundaries(histogram, num_buckets)
        assert len(boundaries) <= num_buckets
        assert count_padded_tokens(histogram, boundaries) == min(
            count_padded_tokens(histogram, c) for c in candidates
        )


@pytest.fixture(scope="module")
def packed(spark):
    return pack_documents(
        create_documents_df(spark, ROWS, "lane", "ids", "length"), **SETTINGS
    ).collect()


def test_every_token_is_packed_exactly_once(packed):
    expected = []
    for doc_id, text in ROWS:
        token_ids = [*reference_token_ids(text), END_OF_TEXT_ID]
        expected += [
            (doc_id, n // 128, token_ids[n : n + 128])
            for n in range(0, len(token_ids), 128)
        ]
    assert_same_rows([(row.doc_id, row.piece, row.ids) for row in packed], expected)


def test_batches_are_full_contiguous_and_within_budget(packed):
    boundaries = find_optimal_boundaries(Counter(len(row.ids) for row in packed), 4)
    batches = defaultdict(list)
    for row in packed:
        assert row.padded_length == min(b for b in boundaries if b >= row.n_tokens)
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 512
        assert len(slots) == 512 // length or (batch_id + 1, length) not in batches


def test_packing_is_independent_of_partitioning_and_never_shuffles_token_ids(
    spark, packed, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    repacked_df = pack_documents(
        create_documents_df(spark, ROWS[::-1]).coalesce(3), **SETTINGS
    )
    plan_after_encoding, _, _ = executed_plan(repacked_df).partition("MapInArrow")
    assert "Exchange" not in plan_after_encoding
    assert_same_rows(repacked_df, packed)


def test_duplicate_rows_are_distributed_across_tasks(spark):
    docs_df = create_documents_df(
        spark, [*[(7, "a b")] * 1000, *((n, "c d") for n in range(1000))]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = (
            pack_documents(docs_df, **SETTINGS)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert max(Counter(row.task for row in rows).values()) < 500
    assert sorted(row.batch_id * (512 // 3) + row.slot for row in rows) == list(
        range(2000)
    )


def test_collate_pads_sequences_to_equal_length(spark):
    sequences_df = pack_documents(
        create_documents_df(spark, [(1, "a b"), (2, None)]), buckets=1, end_id=7
    )
    [batch] = collate(sequences_df, pad_id=-1).collect()
    assert_same_rows(
        zip(batch.doc_ids, batch.lengths, batch.input_ids),
        [(1, 3, [*reference_token_ids("a b"), 7]), (2, 1, [7, -1, -1])],
    )


def test_handles_empty_table_and_rejects_invalid_token_budget(spark):
    assert pack_documents(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="token_budget"):
        pack_documents(create_documents_df(spark, []), max_length=10, token_budget=9)

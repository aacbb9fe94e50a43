"""Test salting of duplicate rows, which keeps them from skewing a single task."""

import pytest
from pyspark.sql.functions import spark_partition_id

from crustline.llm.frames import MAX_ROWS_PER_ID, with_duplicate_salt
from crustline.operators import joins
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df
from tests.support import assert_same_rows, physical_plan


@pytest.mark.parametrize("broadcast_rows", [10**6, 0], ids=["broadcast", "shuffled"])
def test_salts_duplicate_rows_of_skewed_ids(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    skewed_counts = {
        (1, "a"): 50,
        (1, "b"): 1,
        (1, ""): 2,
        (None, None): 49,
        (None, "a"): 3,
    }
    unskewed_rows = [(2, "a")] * MAX_ROWS_PER_ID
    salted_rows = [
        (*row, salt) for row, count in skewed_counts.items() for salt in range(count)
    ]
    docs_df = create_documents_df(
        spark, [*unskewed_rows, *(row[:2] for row in salted_rows)]
    )
    assert_same_rows(
        with_duplicate_salt(docs_df),
        [*salted_rows, *((*row, None) for row in unskewed_rows)],
    )


def test_redistributes_duplicates_from_single_partition(spark):
    salted_df = with_duplicate_salt(
        create_documents_df(spark, [(1, "a")] * 10_000).coalesce(1)
    )
    partition_sizes = [
        row["count"]
        for row in salted_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 2_500


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_skips_shuffle_without_skewed_ids(spark, rows):
    salted_df = with_duplicate_salt(create_documents_df(spark, rows))
    assert "Exchange" not in physical_plan(salted_df)
    assert_same_rows(salted_df, [(*row, None) for row in rows])

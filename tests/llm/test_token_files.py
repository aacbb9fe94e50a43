"""Tests for writing token ids to ORC and reading them back."""

import struct
import zlib
from itertools import accumulate

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException

from crustline.llm.token_files import ids_checksum, read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    reference_token_ids,
    generate_text,
)
from tests.support import assert_same_rows, physical_plan, settings

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_round_trip_is_sorted_by_doc_id(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *((7 * n % 40, generate_text(n, n)) for n in range(40))]
    with settings(spark, NO_COALESCE_SETTINGS):
        write_token_files(
            create_documents_df(spark, rows, "ids", "part", "tie"),
            str(tmp_path),
            end_id=9,
        )
    stored_df = read_token_files(spark, str(tmp_path)).withColumn(
        "crc", ids_checksum("ids")
    )
    actual = sorted(stored_df.collect(), key=lambda row: row.start)

    expected = [(doc_id, [*reference_token_ids(text), 9]) for doc_id, text in rows]
    assert_same_rows([(row.doc_id, row.ids) for row in actual], expected)
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]
    for row in actual:
        assert row.crc == zlib.crc32(struct.pack(f"<{row.n_tokens}I", *row.ids))

    files = sorted((tmp_path / "documents").glob("*.orc"))
    file_doc_ids = [
        n for file in files for n in orc.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1
    assert (
        file_doc_ids
        == [row.doc_id for row in actual]
        == [None, None, *sorted(file_doc_ids[2:])]
    )


def test_splits_skewed_identical_rows_across_files(spark, tmp_path):
    docs_df = create_documents_df(
        spark, [*[(500, "a b")] * 1000, *((n, "c d") for n in range(1000))]
    )
    with settings(spark, NO_COALESCE_SETTINGS):
        write_token_files(docs_df, str(tmp_path))
    assert (
        max(orc.ORCFile(file).nrows for file in (tmp_path / "documents").glob("*.orc"))
        < 500
    )
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.start for row in actual] == list(range(0, 6000, 3))
    assert [row.doc_id for row in actual] == sorted([*range(1000), *[500] * 1000])


def test_point_lookup_skips_stripes_and_scans_no_rows_for_missing_id(spark, tmp_path):
    docs_df = spark.range(0, 12_000, 2).selectExpr(
        "id AS doc_id", "sha2(string(id), 512) AS text"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_files(docs_df, str(tmp_path), stripe_bytes=1 << 14)
    [file] = map(orc.ORCFile, (tmp_path / "documents").glob("*.orc"))
    assert (
        file.nstripes > 1
        and file.row_index_stride == 1000
        and file.file_version == "0.12"
    )

    def count_scanned_rows(doc_id: int) -> int:
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            lookup_df = (
                read_token_files(spark, str(tmp_path))
                .filter(f"doc_id = {doc_id}")
                .drop("ids")
            )
            assert len(lookup_df.collect()) == (doc_id % 2 == 0)
        assert "ids:array" not in physical_plan(lookup_df)
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(5000) <= 1000
    # This id is within a row group's min/max range, so only the Bloom filter can prune the group.
    assert count_scanned_rows(5001) == 0


def test_empty_corpus_is_readable_and_not_overwritten(spark, tmp_path):
    write_token_files(create_documents_df(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(create_documents_df(spark, [(1, "a")]), str(tmp_path))

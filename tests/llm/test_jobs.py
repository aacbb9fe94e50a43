"""Test corpus jobs on sample tables against reference SQL, the tokenizer library and held-out labels."""

import html
import re
import struct
import zlib
from itertools import accumulate

import duckdb
import pytest

from crustline.llm import __main__ as command_line
from crustline.llm import jobs
from crustline.llm.token_files import read_token_files
from tests.llm.support import reference_token_ids
from tests.support import SPARK_TYPES, assert_same_rows, sample_dir


@pytest.fixture(scope="module")
def sample() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def tables(sample):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "labels", "pages"):
        connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
    return connection


@pytest.fixture(scope="module")
def ids(tables) -> dict[int, list[int]]:
    rows = tables.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()
    return {doc_id: reference_token_ids(text) for doc_id, text in rows}


@pytest.mark.parametrize(
    "job",
    [jobs.near_duplicate_groups, jobs.benchmark_overlap, jobs.quality_rule_report],
)
def test_job_matches_reference_sql(spark, sample, tables, job):
    result_df = job(spark, sample)
    expected = tables.sql(jobs.get_reference_sql(job.__name__))
    expected_types = [SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(result_df, expected.fetchall())


def test_token_files_match_reference_tokenizer(spark, sample, ids):
    offsets = accumulate((len(token_ids) + 1 for token_ids in ids.values()), initial=0)
    expected = [
        (
            doc_id,
            offset,
            len(token_ids) + 1,
            zlib.crc32(struct.pack(f"<{len(token_ids) + 1}I", *token_ids, 0)),
        )
        for (doc_id, token_ids), offset in zip(ids.items(), offsets)
    ]
    assert_same_rows(jobs.token_file_index(spark, sample), expected)


@pytest.mark.parametrize(
    ("job", "end_ids"), [(jobs.paragraph_token_counts, 0), (jobs.packed_sequences, 1)]
)
def test_token_counts_sum_to_document_totals(spark, sample, ids, job, end_ids):
    totals_df = job(spark, sample).groupBy("doc_id").sum("n_tokens")
    assert_same_rows(
        totals_df,
        [(doc_id, len(token_ids) + end_ids) for doc_id, token_ids in ids.items()],
    )


def test_shard_sizes_are_balanced(spark, sample, ids):
    assignments = jobs.balanced_shards(spark, sample).toPandas()
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert sorted(assignments.doc_id) == list(ids) and list(shard_sizes.index) == list(
        range(40)
    )
    assert shard_sizes.max() < 1.05 * shard_sizes.mean()


def test_classifier_is_accurate_on_held_out_labels(spark, sample, tables, ids):
    scores = jobs.quality_scores(spark, sample).toPandas()
    assert sorted(scores.doc_id) == list(ids) and scores.score.between(0, 1).all()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores.doc_id
    ]
    holdout = scores[scores.held_out].merge(tables.sql("FROM labels").df())
    assert (holdout.predicted == holdout.quality).mean() > 0.95


def test_extracted_text_matches_article_element(spark, sample, tables):
    expected = []
    for page_id, url, page in tables.sql("FROM pages").fetchall():
        blocks = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", page)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(jobs.page_articles(spark, sample), expected)


def test_cli_persists_token_files(spark, sample, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["token_file_index", sample, str(tmp_path)])
    index_df = spark.read.parquet(str(tmp_path / "token_file_index")).drop("ids_crc32")
    assert_same_rows(
        read_token_files(spark, str(tmp_path / "tokens")).drop("ids"),
        index_df.collect(),
    )

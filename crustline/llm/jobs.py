"""Jobs that run each corpus operator on the full tables in a directory, with production settings.

Each table is stored at ``<data_dir>/<name>.parquet``:

``documents``  doc_id, text, lang, source, n_chars
``labels``     doc_id, quality
``benchmark``  item_id, text
``pages``      page_id, url, html
``files``      path, text
"""

from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, size

from crustline.llm.decontamination import MatchThresholds, find_contamination
from crustline.llm.html_extraction import extract_main_text
from crustline.llm.licenses import scan_licenses
from crustline.llm.near_duplicates import find_near_duplicates
from crustline.llm.odd_sketches import SimilarityConfig
from crustline.llm.packing import pack_documents
from crustline.llm.quality_classifier import (
    MIN_QUALITY_SCORE,
    RuleEnsemble,
    fit_rule_ensemble,
    score_documents,
)
from crustline.llm.quality_rules import build_rule_report
from crustline.llm.sharding import assign_shards
from crustline.llm.token_counts import count_section_tokens
from crustline.llm.token_files import ids_checksum, read_token_files, write_token_files
from crustline.sources import files
from crustline.sources.scratch import create_scratch_folder

# Typical Parquet row group size (read by a single task), and the minimum input that justifies a task.
ROW_GROUP_BYTES = 128 << 20
TASK_BYTES = 1 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning a single small file that would otherwise use only one core."""
    df = read_corpus_table(spark, data_dir, table)
    path = f"{data_dir}/{table}.parquet"
    if (
        files.is_file(spark, path)
        and (size_bytes := files.size_in_bytes(spark, path)) < ROW_GROUP_BYTES
    ):
        return df.repartition(
            min(1 + size_bytes // TASK_BYTES, spark.sparkContext.defaultParallelism)
        )
    return df


def get_reference_sql(job_name: str) -> str:
    """Return the DuckDB query over the corpus tables that defines a job's expected output."""
    return (package_files(__package__) / "sql" / f"{job_name}.sql").read_text(
        encoding="utf-8"
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the classifier."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the rule ensemble on the labelled documents outside the holdout set."""
    train_labels_df = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out()
    )
    return fit_rule_ensemble(read_texts(spark, data_dir), train_labels_df)


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's licence from its header or the nearest licence file up the directory tree."""
    return scan_licenses(read_texts(spark, data_dir, "files"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.85 similarity threshold."""
    return find_near_duplicates(
        read_texts(spark, data_dir), SimilarityConfig(percent=85)
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot, keeping the shards nearly equal in size.

    The ``law`` column records that shards are balanced by bytes. Changing the shard count repacks
    all documents, so ``grown_shard`` cannot be computed in advance and is always null.
    """
    return assign_shards(read_texts(spark, data_dir), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    contamination_df = find_contamination(
        read_texts(spark, data_dir), benchmark_df, MatchThresholds(words=10)
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def paragraph_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's lead section and in each subsequent paragraph."""
    return count_section_tokens(read_texts(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents held out from training."""
    scored_df = score_documents(
        read_texts(spark, data_dir), quality_model(spark, data_dir)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def token_file_index(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the documents' token IDs to ORC and build a per-document index from the written files.

    If ``folder`` is omitted, the files go to a scratch directory that lasts for the application's
    lifetime.
    """
    folder = folder or create_scratch_folder(spark, "token_files")
    write_token_files(read_texts(spark, data_dir), folder, end_id=0)
    checksum = ids_checksum("ids").alias("ids_crc32")
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", checksum
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    articles_df = extract_main_text(read_texts(spark, data_dir, "pages"))
    return articles_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's metrics and apply the base rules and per-source boilerplate checks."""
    return build_rule_report(read_texts(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into token ID sequences and assign each sequence a batch slot."""
    return pack_documents(read_texts(spark, data_dir))

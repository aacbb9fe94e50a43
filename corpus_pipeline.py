"""Convert raw documents into batches of token ids for language model training.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` holds the tables ``documents``, ``labels`` and ``benchmark``. Every stage but the last
returns the columns of ``documents``. Cheap filters run first, and benchmark passages are removed
only after deduplication, so that the edits cannot make duplicates look different.

Every stage processes texts of any length without truncation and returns no rows for empty input.
All but the last pass extra columns through, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from crustline.llm.decontamination import decontaminate
from crustline.llm.jobs import quality_model, read_corpus_table, read_texts
from crustline.llm.near_duplicates import drop_near_duplicates
from crustline.llm.packing import pack_documents
from crustline.llm.quality_classifier import drop_low_quality
from crustline.llm.quality_rules import apply_rules
from crustline.session import build_session
from crustline.sources.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop short, repetitive or boilerplate-heavy documents.

    Null and empty texts are dropped. A null source is treated as a separate source, and duplicate
    rows get the same result.
    """
    return apply_rules(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a model trained on the unfiltered labelled texts.

    A null text is scored as an empty string. Identical texts get the same result, regardless of id.
    """
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates.

    Identical rows are reduced to one. Rows with no words or no id never count as duplicates.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages, and drop documents that consist mostly of them.

    Null and empty texts are unchanged. Identical texts get the same result, regardless of id.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as token sequences and assign each a slot in a length-bucketed batch.

    Every row is packed, regardless of id; a null or empty text encodes to just the end-of-text id.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result as Parquet."""
    docs = read_texts(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every
stage except the last returns documents with the same columns as its input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import filter_by_quality
from tallyhouse.llm.queries import END_OF_DOCUMENT, read_corpus_table
from tallyhouse.llm.secrets import redact_secrets
from tallyhouse.llm.substrings import deduplicate_substrings
from tallyhouse.session import build_session, default_settings, compute_shuffle_settings
from tallyhouse.sources.filesystem import Location
from tallyhouse.workspace import materialize_steps

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates (5-word shingles, Jaccard 0.8), keeping the first."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans that occur in an earlier document, and drop documents left empty."""
    return _refresh_n_chars(deduplicate_substrings(docs, window=50))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace plaintext or encoded credentials with a placeholder. No documents are dropped."""
    return _refresh_n_chars(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences, grouping related ones. Null text counts as empty."""
    packed_df = pack_documents(docs, END_OF_DOCUMENT, window=2048)
    return packed_df.withColumn("ids_crc32", crc32("token_bytes"))


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", keep_one_per_class),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scans", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage.

    Once a stage's output is written, its intermediate tables and the previous output are deleted,
    so the shared directory only needs space for the largest stage rather than all five.
    """
    return _run_stages(STAGES, spark, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    input_size = Location(spark, f"{args.tables}/documents.parquet").size()
    with default_settings(spark, compute_shuffle_settings(input_size)):
        run(spark, args.tables).write.parquet(args.output)


def _run_stages(stages: Sequence[Stage], spark: SparkSession, sf_dir: str) -> DataFrame:
    if not stages:
        return read_corpus_table(spark, sf_dir)
    *upstream_stages, (name, stage) = stages
    return materialize_steps(
        spark,
        lambda: stage(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir),
        name,
    )


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()

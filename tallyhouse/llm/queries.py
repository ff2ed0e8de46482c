"""Queries that run each corpus operator on a full table, replacing large outputs with digests.

Digests make row-by-row comparison cheap, whether between runs or against another implementation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha1,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from tallyhouse.llm import warc
from tallyhouse.llm.bpe import decode_tokens, encode_texts
from tallyhouse.llm.columns import sanitize_text, tokenize_words
from tallyhouse.llm.embeddings import link_similar_vectors
from tallyhouse.llm.jaccard import link_similar_texts
from tallyhouse.llm.language import identify_languages, train_language_models
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import RULES, evaluate_quality
from tallyhouse.llm.secrets import DETECTORS, KINDS, scan_secrets
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.substrings import remove_repeated_substrings
from tallyhouse.workspace import create_scratch_folder

END_OF_DOCUMENT = 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``pages`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document; return its token count and digests of its ids and text."""
    decoded_df = decode_tokens(encode_texts(read_corpus_table(spark, data_dir)))
    return decoded_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language models on a 75% split and predict the language of every document."""
    docs = read_corpus_table(spark, data_dir)
    fold = crc32(col("doc_id").cast("string")) % 4
    models = train_language_models(docs.filter(fold != 2))
    return identify_languages(docs, models).select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), "lang_pred", "score", "rejected"
    )


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of equal row count, clustered by language, source and size."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    metadata_df = read_corpus_table(spark, data_dir).select(
        *("doc_id", "lang", "source"),
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(metadata_df, ["lang", "source", "size"], shards=16).select(
        *("doc_id", "size", "text_crc32"),
        lit("rows").alias("law"),
        *("shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def shingle_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    components_df = link_similar_texts(
        read_corpus_table(spark, data_dir), width=4, threshold=0.85
    )
    return components_df.select("doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic statistics and whether it passes the quality rules."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = RULES["too_short"](n_words) | RULES["repeated_passages"](
        n_repeat_words, n_words
    )
    evaluated_df = evaluate_quality(read_corpus_table(spark, data_dir), report=measures)
    return evaluated_df.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences; return each piece's position and checksum."""
    return pack_documents(read_corpus_table(spark, data_dir), END_OF_DOCUMENT).select(
        *("doc_id", "start", "length"),
        crc32("token_bytes").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset"),
    )


def vector_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.93."""
    components_df = link_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93
    )
    return components_df.select("vec_id", "n_links", "component_id", "kept")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plaintext secrets per document and list the spans of plaintext and encoded secrets.

    Each span covers the full match, so for an assignment it includes the key name.
    """
    plaintext_secrets = F.filter("secrets", lambda secret: size(secret["layers"]) == 0)

    def count_plaintext(kind: str) -> Column:
        return size(
            F.filter(plaintext_secrets, lambda secret: secret["kind"] == kind)
        ).cast("long")

    def to_match_struct(secret: Column) -> Column:
        return struct(
            secret["match_start"].alias("start"),
            array_position(lit(list(KINDS)), secret["kind"]).alias("rank"),
            secret["end"].alias("end"),
            secret["kind"].alias("kind"),
        )

    def format_spans(secrets: Column | str) -> Column:
        matches = sort_array(transform(secrets, to_match_struct))
        spans = transform(
            matches, lambda m: concat_ws(":", m["kind"], m["start"], m["end"])
        )
        return concat_ws(",", spans)

    return scan_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *[count_plaintext(kind).alias(f"n_{kind}") for kind in DETECTORS],
        sha2(format_spans(plaintext_secrets), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans found in an earlier document; return a digest of the remaining text."""
    remaining_text = concat_ws(" ", tokenize_words(sanitize_text()))
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir), window=50
    ).select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as gzipped WARC streams, normalise them, and read back record metadata."""
    scratch_dir = create_scratch_folder(spark, "archives")
    streams_dir = f"{scratch_dir}/streams"
    seekable_dir = f"{scratch_dir}/seekable"
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), streams_dir, revisit_from_bytes=0
    )
    if (
        corrupt_archive := warc.normalise_archives(spark, streams_dir, seekable_dir)
        .dropna()
        .first()
    ):
        raise RuntimeError(
            f"{corrupt_archive.source} is damaged: {corrupt_archive.damage}"
        )

    fields = col("fields")
    payload = col("payload")
    is_revisit = fields["warc-type"] == "revisit"
    declared_size = when(is_revisit, col("http_fields")["content-length"].cast("long"))
    declared_digest = when(
        is_revisit, substring_index(fields["warc-payload-digest"], ":", -1)
    )
    records_df = warc.read_archives(spark, seekable_dir).withColumn(
        "sha1", sha1(payload)
    )
    return records_df.select(
        fields["page-id"].cast("long").alias("page_id"),
        declared_size.otherwise(length(payload)).alias("payload_bytes"),
        declared_digest.otherwise(warc.base32_digest(col("sha1"))).alias(
            "payload_digest"
        ),
        fields["warc-type"].alias("record_type"),
        fields["refers-to-page-id"].cast("long").alias("refers_to"),
    )

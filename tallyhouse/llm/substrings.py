"""Substring deduplication: remove passages found in earlier documents, using an FM-index per shard.

Querying every shard with every document would be quadratic. Instead, the data is sharded by
content, so that identical word windows always land in the same shard:

1. Split each document into overlapping excerpts whose windows share an anchor. Filter out excerpts
   whose anchor occurs in no other document, since they cannot be duplicates.
2. Shard the distinct excerpts by anchor. Excerpts of skewed anchors are sharded by window instead.
3. Index each shard's excerpts and query the index with them. Where the matching statistics reach
   the window length, emit the span and an earlier document that contains it.
4. Join the spans back to every document that contains the excerpt, and remove them from its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import (
    with_struct_fields,
    with_lookup_columns,
    limit_arrow_batch_size,
    num_partitions_for,
    restore_extra_columns,
    stash_extra_columns,
    repartition_by_key,
    unique_column_name,
    sanitize_text,
)
from tallyhouse.llm.kernels.arrays import (
    list_offsets,
    dictionary_encode_words,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
    run_offsets,
)
from tallyhouse.llm.kernels.excerpts import cut_out, find_excerpts, quote
from tallyhouse.llm.kernels.fm_index import FmIndex
from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import materialize

_EXCERPT_KEY = ["anchor", "content"]
_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_substrings(
    docs: DataFrame, window: int = 50, words_per_shard: int = 250_000
) -> DataFrame:
    """Remove from ``text`` each run of ``window`` words also found in a document with a lower id.

    Adds ``n_words``, ``n_removed`` and the ``removed`` spans, as word offsets into the input.
    Windows are matched against the original input, and those that repeat only within one document
    are kept. Whitespace between the remaining words is preserved.

    Null texts and texts shorter than a window are unchanged. Rows with the same id, including
    duplicate rows, are not deduplicated against each other. Rows with a null id are excluded from
    matching and keep their text. Every row is returned, even if all of its text is removed.
    """
    if window < 1:
        raise ValueError("a window must hold at least one word")
    limit_arrow_batch_size(docs.sparkSession)
    doc_key = {"holder": col("doc_id").cast("long"), "version": F.hash(sanitize_text())}
    projection = [
        expr.alias(name) for name, expr in {**doc_key, "text": sanitize_text()}.items()
    ]
    texts = docs.filter(isnotnull("doc_id")).select(*projection)

    occurrences = _find_shared_excerpts(texts, window)
    excerpts = _deduplicate_excerpts(occurrences, texts, words_per_shard)
    matches = _find_matches(excerpts, window, words_per_shard)
    earlier_matches = F.filter("matches", lambda match: match["source"] < col("holder"))
    spans = transform(earlier_matches, lambda match: _shift_match(match, col("start")))
    temp_col = unique_column_name(docs, "spans")
    by_doc = lookup_join(occurrences, matches, _EXCERPT_KEY, "inner").groupBy(*doc_key)
    duplicate_spans = materialize(
        by_doc.agg(flatten(collect_set(spans)).alias(temp_col)), "repeats"
    )

    removal = arrow_udf(cut_out, _REMOVAL_SCHEMA)(sanitize_text(), temp_col)
    annotated = with_lookup_columns(docs, duplicate_spans, doc_key).withColumn(
        temp_col, removal
    )
    result = col(temp_col).withField("text", coalesce(col(temp_col)["text"], "text"))
    return with_struct_fields(annotated, result).drop(temp_col)


def deduplicate_substrings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Like :func:`remove_repeated_substrings`, but add no columns and drop fully removed rows."""
    deduplicated = remove_repeated_substrings(stash_extra_columns(docs), window)
    return restore_extra_columns(
        deduplicated.filter(col("n_removed") < greatest("n_words", lit(1)))
    )


def _find_shared_excerpts(texts: DataFrame, window: int) -> DataFrame:
    """Return the occurrences of excerpts whose anchor appears in two or more documents."""

    def locate_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_indices, excerpt_columns = find_excerpts(batch["text"], window)
            doc_columns = {
                name: batch[name].take(doc_indices) for name in ("holder", "version")
            }
            yield pa.record_batch(doc_columns | excerpt_columns)

    schema = (
        "holder long, version int, anchor long, content long, start int, length int"
    )
    occurrences = materialize(texts.mapInArrow(locate_excerpts, schema), "excerpts")
    anchors = occurrences.groupBy("anchor").agg(
        (F.min("holder") < F.max("holder")).alias("shared")
    )
    shared = lookup_join(
        occurrences, anchors.filter("shared").select("anchor"), ["anchor"], "left_semi"
    )
    return materialize(shared, "shared-excerpts")


def _deduplicate_excerpts(
    occurrences: DataFrame, texts: DataFrame, words_per_shard: int
) -> DataFrame:
    """Return each distinct excerpt with its ``words`` and its ``first`` and ``last`` document ids.

    The words are read from the first document. ``crowded`` flags skewed anchors, whose excerpts
    alone would exceed the shard size.
    """
    first_occurrence = F.min(struct("holder", "version", "start", "length")).alias(
        "place"
    )
    distinct = occurrences.groupBy(_EXCERPT_KEY).agg(
        first_occurrence, F.max("holder").alias("last")
    )
    distinct = distinct.select(
        *_EXCERPT_KEY, col("place.holder").alias("first"), "last", "place.*"
    )
    anchor_skew = distinct.groupBy("anchor").agg(
        (F.sum("length") > words_per_shard).alias("crowded")
    )
    is_skewed = isnotnull("crowded").alias("crowded")
    request = struct(*_EXCERPT_KEY, "first", "last", is_skewed, "length", "start")
    by_doc = lookup_join(distinct, anchor_skew.filter("crowded"), ["anchor"]).groupBy(
        "holder", "version"
    )
    requests = by_doc.agg(collect_list(request).alias("requests"))

    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            request_batch = pa.RecordBatch.from_struct_array(
                batch["requests"].flatten()
            )
            doc_indices = offsets_to_segment_ids(list_offsets(batch["requests"]))
            ranges = (request_batch[name].to_numpy() for name in ("start", "length"))
            words = quote(batch["text"], doc_indices, *ranges)
            yield request_batch.drop_columns("start").append_column("words", words)

    schema = (
        "anchor long, content long, first long, last long, crowded boolean, length int,"
        " words string"
    )
    texts_with_requests = texts.join(requests, ["holder", "version"]).select(
        "text", "requests"
    )
    return materialize(
        texts_with_requests.mapInArrow(extract_words, schema), "quoted-excerpts"
    )


def _find_matches(excerpts: DataFrame, window: int, words_per_shard: int) -> DataFrame:
    """Return ``matches`` per excerpt: spans, each with a ``source`` document that contains it."""
    windows = _explode_windows(excerpts.filter("crowded"), window)
    distinct_windows = windows.groupBy(*_EXCERPT_KEY, "words").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    passages = distinct_windows.unionByName(
        excerpts.filter(~col("crowded")).select(distinct_windows.columns)
    )
    length = col("length").cast("long")
    word_count = when(col("crowded"), (length - window + 1) * window).otherwise(length)
    num_shards = num_partitions_for(
        excerpts.agg(F.sum(word_count)).first()[0], words_per_shard
    )

    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, window)

    sharded = passages.withColumn("shard", pmod(xxhash64("anchor"), lit(num_shards)))
    schema = "anchor long, content long, start int, end int, source long"
    matches = (
        repartition_by_key(sharded, "shard")
        .groupBy("shard")
        .applyInArrow(search, schema)
    )
    match = struct("start", "end", "source")
    matches = materialize(
        matches.select(*_EXCERPT_KEY, match.alias("match")), "matches"
    )
    parent_matches = lookup_join(windows, matches, _EXCERPT_KEY, "inner").select(
        "parent.anchor",
        "parent.content",
        _shift_match(col("match"), col("parent.offset")),
    )
    return (
        matches.union(parent_matches)
        .groupBy(_EXCERPT_KEY)
        .agg(collect_set("match").alias("matches"))
    )


def _explode_windows(excerpts: DataFrame, window: int) -> DataFrame:
    """Explode excerpts into one row per window, each referencing its ``parent`` excerpt."""
    offset = explode(sequence(lit(0), col("length") - window))
    words = array_join(F.slice(split("words", " "), col("offset") + 1, window), " ")
    windows = excerpts.withColumn("offset", offset).select(
        struct(*_EXCERPT_KEY, "offset").alias("parent"),
        words.alias("words"),
        "first",
        "last",
    )
    return windows.withColumns(
        {name: xxhash64(lit(name), "words") for name in _EXCERPT_KEY}
    )


def _shift_match(match: Column, offset: Column) -> Column:
    return match.withField("start", match["start"] + offset).withField(
        "end", match["end"] + offset
    )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Index a shard's passages under their first document ids, then query the index with them.

    All documents after a passage's first get the same result, so one query with the last id covers
    them. The first id is queried only if a passage with the same anchor has an earlier document.
    """
    encoded, offsets = dictionary_encode_words(shard["words"].combine_chunks())
    word_ids = encoded.indices.to_numpy()
    first, last = query_doc_ids = np.stack([shard["first"], shard["last"]])
    anchor_ids = np.unique(shard["anchor"], return_inverse=True)[1]
    earliest = np.full(len(shard), first.max())
    np.minimum.at(earliest, anchor_ids, first)
    first_or_last, passage_ids = np.nonzero(
        [first > earliest[anchor_ids], last > first]
    )
    query_lengths = np.diff(offsets)[passage_ids]
    query_offsets = lengths_to_offsets(query_lengths)

    match_lengths, sources = FmIndex(
        word_ids, offsets, first, window
    ).matching_statistics(
        word_ids[expand_ranges(offsets[passage_ids], query_lengths)],
        query_offsets,
        query_doc_ids[first_or_last, passage_ids],
    )
    starts = np.flatnonzero(match_lengths == window)
    query_ids = np.searchsorted(query_offsets, starts, "right") - 1
    runs = run_offsets(query_ids, starts - np.arange(len(starts)))
    run_first, run_last = runs[:-1], runs[1:] - 1
    starts -= query_offsets[query_ids]
    return pa.table(
        {
            **{
                name: shard[name].take(passage_ids[query_ids[run_first]])
                for name in _EXCERPT_KEY
            },
            "start": starts[run_first].astype(np.int32),
            "end": (starts[run_last] + window).astype(np.int32),
            "source": np.maximum.reduceat(sources[match_lengths == window], run_first),
        }
    )

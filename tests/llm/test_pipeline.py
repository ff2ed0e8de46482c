import numpy as np
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tallyhouse.sources.filesystem import Location
from tallyhouse.workspace import materialize, get_shared_folder
from tests.llm.corpus import (
    documents,
    library_tokenizer,
    make_edge_case_documents,
    make_text,
)
from tests.support import collect_records, collect_tuples


def test_packed_tokens_reflect_every_pipeline_stage(spark, tmp_path):
    original = make_text(1, 300)
    shared_passage = make_text(2, 60)
    unique_text = make_text(3, 200)
    rows = [
        (1, f"{original} {shared_passage}"),
        (2, f"{original} {shared_passage} with a new end"),
        (3, f"{shared_passage}\n{unique_text}"),
        (4, "too short"),
        # This password is made up for the test.
        (5, f"{make_text(4, 40)} password=made-up-word"),
    ]
    documents(spark, rows * 2).write.parquet(str(tmp_path / "documents.parquet"))
    ids_by_doc = {}
    for piece in collect_records(
        corpus_pipeline.run(spark, str(tmp_path)).orderBy("start")
    ):
        ids_by_doc.setdefault(piece["doc_id"], []).extend(
            np.frombuffer(piece["token_bytes"], "<u4")
        )
    assert {
        doc_id: library_tokenizer().decode(ids[:-1])
        for doc_id, ids in ids_by_doc.items()
    } == {
        1: f"{original} {shared_passage}",
        3: unique_text,
        5: f"{make_text(4, 40)} password=[REDACTED]",
    }


def test_stages_handle_edge_case_documents_and_preserve_columns(spark, tmp_path):
    docs_df = documents(spark, make_edge_case_documents()).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df = materialize(docs_df.withColumn("kept", lit("mine")), "odd")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        result_df = stage(spark, docs_df, str(tmp_path))
        assert result_df.dtypes == docs_df.dtypes
        actual = collect_tuples(
            result_df.select("doc_id", "kept", "n_chars", length("text"))
        )
        assert all(
            kept == "mine" and n_chars == text_length
            for _, kept, n_chars, text_length in actual
        )
        assert 9010 in [doc_id for doc_id, *_ in actual]
    assert pack(spark, docs_df, str(tmp_path)).filter("start = 0").count() == len(
        make_edge_case_documents()
    )


def test_empty_input_returns_no_rows_and_intermediate_tables_are_removed(
    spark, empty_dir
):
    scratch_dir = Location(spark, get_shared_folder(spark))
    existing_names = set(scratch_dir.child_names())
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
    assert [
        name.partition("-")[0]
        for name in set(scratch_dir.child_names()) - existing_names
    ] == ["packing"]

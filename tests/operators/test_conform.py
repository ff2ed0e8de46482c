from datetime import date

import pytest
from pyspark.sql.functions import lit

from tallyhouse.operators import conform
from tests.support import assert_rows, make_df

TARGET_SCHEMA = {"id": "string", "kind": "string", "voters": "bigint"}


def test_projection_conforms_source_to_target_schema(spark):
    source_df = make_df(spark, "extra string, number int", [("dropped", 7)])
    conformed_df = source_df.select(
        conform.build_projection(TARGET_SCHEMA, {"kind": lit("postal"), "id": "number"})
    )
    assert conformed_df.dtypes == list(TARGET_SCHEMA.items())
    assert_rows(conformed_df, [("7", "postal", None)])


def test_projection_rejects_unknown_target_column():
    with pytest.raises(conform.SchemaMismatchError, match="votres"):
        conform.build_projection(TARGET_SCHEMA, {"votres": "number"})


def test_union_rejects_mismatched_schemas(spark):
    left_df = make_df(spark, "id string, n int", [])
    right_df = make_df(spark, "id bigint, m int", [])
    differences = {"id": ("string", "bigint"), "n": ("int", None), "m": (None, "int")}
    assert conform.schema_differences(left_df, right_df) == differences
    with pytest.raises(conform.SchemaMismatchError, match="one and other"):
        conform.union_conformed({"one": left_df, "other": right_df})


def test_union_with_label_resolves_columns_by_name(spark):
    left_df = make_df(spark, "a int, b int", [(1, 2)])
    right_df = make_df(spark, "b int, a int", [(4, 3)])
    union_df = conform.union_with_label({"one": left_df, "other": right_df})
    assert_rows(union_df, [("one", 1, 2), ("other", 3, 4)])


def test_unparsable_values_become_null_without_dropping_rows(spark):
    rows = [("2024-01-01", "5000000000", "1"), ("Januar", "1.5", "5000000000")]
    raw_df = make_df(spark, "day string, total string, term string", rows)
    typed_df = conform.parse_text_columns(
        raw_df, {"day": "date", "total": "bigint", "term": "int"}
    )
    assert_rows(typed_df, [(date(2024, 1, 1), 5_000_000_000, 1), (None, None, None)])

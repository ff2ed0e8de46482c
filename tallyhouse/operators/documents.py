"""Parse JSON documents once against a declared schema, and inspect their arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    json_array_length,
    json_object_keys,
    lit,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tallyhouse.functions.evaluation import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_refused",
}


def parse_documents(files: DataFrame, schema: str) -> DataFrame:
    """Replace ``body`` with a ``document`` struct; null unless the body is a single JSON object.

    The leaf fields of ``schema`` are strings. A field with a mismatched type becomes null without
    affecting other fields: all values go through the same parser, and duplicate keys resolve to the
    last value. An array or object that is JSON-encoded inside a string is decoded.
    """
    struct_type = StructType.fromDDL(schema)
    # Spark's parser marks both type mismatches and syntax errors as corrupt. These few records are
    # reparsed one nesting level at a time, where a value of any type can be read as a string.
    corrupt_record = col("_parsed._refused")
    reparsed = when(
        corrupt_record.isNotNull(), _parse_nested_json(corrupt_record, struct_type)
    )
    document = reparsed.otherwise(col("_parsed").dropFields("_refused"))
    parsed = when(
        _is_single_json_object(col("body")),
        _parse_json_object(col("body"), struct_type.fields),
    )

    passthrough_cols = [name for name in files.columns if name != "body"]
    parsed_df = files.select(*passthrough_cols, evaluate_once(parsed).alias("_parsed"))
    return parsed_df.select(
        *passthrough_cols, evaluate_once(document).alias("document")
    )


def list_length(array_col: Column | str) -> Column:
    """Return the length of an array, or 0 if it is null."""
    return coalesce(array_size(array_col), lit(0))


def _is_single_json_object(body: Column) -> Column:
    """Check that the body is a single JSON object with no trailing content.

    Spark's parser stops at the end of the first value, so the body is parsed wrapped in an array
    and again wrapped in an object. No trailing content is valid in both contexts.
    """
    array_length = json_array_length(concat(lit("["), body, lit("]")))
    object_keys = json_object_keys(concat(lit('{"body":'), body, lit("}")))
    return body.rlike(r"\A\s*\{") & array_length.isNotNull() & object_keys.isNotNull()


def _parse_json_object(text: Column, fields: list[StructField]) -> Column:
    schema = StructType([*fields, StructField("_refused", StringType())])
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def _parse_nested_json(text: Column, dtype: DataType) -> Column:
    if isinstance(dtype, ArrayType):
        elements = from_json(text, "array<string>", _STRICT_JSON_OPTIONS)
        return transform(
            elements, lambda element: _parse_nested_json(element, dtype.elementType)
        )
    if not isinstance(dtype, StructType):
        return text

    def parse_fields(struct: Column) -> Column:
        fields = [
            _parse_nested_json(struct[f.name], f.dataType).alias(f.name) for f in dtype
        ]
        return when(struct.isNotNull() & struct["_refused"].isNull(), F.struct(*fields))

    shallow_struct = _parse_json_object(
        text, [StructField(name, StringType()) for name in dtype.names]
    )
    return transform(array(shallow_struct), parse_fields)[0]

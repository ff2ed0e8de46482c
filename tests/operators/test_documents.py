from tallyhouse.operators.documents import parse_documents
from tests.support import make_df, collect_tuples

SCHEMA = "struct<id: string, tags: array<string>, owner: struct<name: string>>"


def parse_bodies(spark, bodies: list[str]) -> list[dict | None]:
    files_df = make_df(spark, "place int, body string", enumerate(bodies))
    documents = dict(collect_tuples(parse_documents(files_df, SCHEMA)))
    return [documents[index] for index in range(len(bodies))]


def test_body_parses_to_null_unless_single_valid_json_object(spark):
    # Synthetic examples of malformed input caused by transfer errors and faulty writers.
    bodies = [
        "",
        " ",
        "null",
        "7",
        '{"id": "a"',
        '[{"id": "a"}]',
        '{"id": "a"} trailing',
        '{"id": "a"}{"id": "b"}',
        '{"id": "a"},{"id": "b"}',
        '{"id": "a"}]}',
        '{"id": "a"},null]} trailing',
        '{"id": "a"},"more": 1} trailing',
        '{"tags": 1, "id": NaN}',
        "{'id': 'a'}",
        '{"id": NaN}',
        '{"id": "a",}',
    ]
    assert parse_bodies(spark, bodies) == [None] * len(bodies)


def test_type_mismatch_nulls_only_the_affected_field(spark):
    bodies = [
        '\n{\n "id": 17,\n "unknown": [1],\n "tags": []\n}\n',
        '{"tags": "none", "id": "a", "owner": {"name": "n"}}',
        '{"owner": [1], "tags": ["x", null], "id": "b"}',
    ]
    assert parse_bodies(spark, bodies) == [
        {"id": "17", "tags": [], "owner": None},
        {"id": "a", "tags": None, "owner": {"name": "n"}},
        {"id": "b", "tags": ["x", None], "owner": None},
    ]


def test_parsed_values_are_unaffected_by_sibling_type_mismatch(spark):
    values = [
        "7.0",
        "-1.0",
        "1e2",
        "true",
        '" 7 "',
        '"\\u00e9"',
        "123456789012345678901234567890",
    ]
    fields = [
        f'"id": "x", "id": {v}, "owner": {{"name": "x", "name": {v}}}' for v in values
    ]
    baseline = parse_bodies(spark, [f"{{{text}}}" for text in fields])
    assert baseline[0] == {"id": "7.0", "tags": None, "owner": {"name": "7.0"}}
    for invalid_tags in ('"none"', '""', "7", '{"a": 1}'):
        assert (
            parse_bodies(
                spark, [f'{{"tags": {invalid_tags}, {text}}}' for text in fields]
            )
            == baseline
        )

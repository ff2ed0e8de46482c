from datetime import date

import pytest

from tallyhouse.sources.exports import read_export, write_export
from tallyhouse.sources.tables import Table
from tests.support import assert_rows, make_df, settings, collect_tuples

EXPORT = Table(
    "export", {"name": "string", "day": "date", "total": "bigint", "share": "double"}
)


def test_round_trip_preserves_all_values(spark, tmp_path):
    names = [
        None,
        "",
        " padded ",
        'say "a, b"',
        '""',
        "\\",
        "a\nb",
        "a\r\nb",
        "a\r",
        "#1",
        "name",
    ]
    rows = [
        (name, date(2024, 2, 29), 2**62, 0.1 + 0.2)
        for name in [*names, "NULL", "Köln 🗳"]
    ]
    rows += [(None, None, None, None), ("tiny", None, -1, 1e-300), rows[1]]
    written_df = write_export(make_df(spark, EXPORT.ddl, rows), str(tmp_path), "export")
    for df in (
        written_df,
        read_export(spark, f"{tmp_path}/export.csv", EXPORT, multi_line=True),
    ):
        assert sorted(collect_tuples(df), key=repr) == sorted(rows, key=repr)
    with pytest.raises(ValueError, match="multi_line"):
        read_export(spark, f"{tmp_path}/export.csv", EXPORT)


def test_large_file_is_split_into_multiple_partitions(spark, tmp_path):
    rows = [
        (name, None, n, 0.5)
        for n in range(500)
        for name in (None, "", ' a, "b" ', "name")
    ]
    write_export(make_df(spark, EXPORT.ddl, rows).coalesce(1), str(tmp_path), "export")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = read_export(spark, f"{tmp_path}/export.csv", EXPORT)
        assert df.rdd.getNumPartitions() > 4
        assert_rows(df, rows)


def test_headerless_csv_maps_columns_by_position(spark, tmp_path):
    (tmp_path / "export.csv").write_text("a,2024-01-01,3,0.5\nb,,4\n")
    expected = [("a", date(2024, 1, 1), 3, 0.5), ("b", None, 4, None)]
    assert (
        collect_tuples(read_export(spark, str(tmp_path), EXPORT, header=False))
        == expected
    )


@pytest.mark.parametrize("header", [True, False])
def test_all_columns_appends_undeclared_columns_with_inferred_types(
    spark, tmp_path, header
):
    extra_columns = (
        ["seats", "share.before", "counted", "note"]
        if header
        else ["_c4", "_c5", "_c6", "_c7"]
    )
    lines = ["007,2024-01-01,3,0.5,1,2,2024-02-01,5", "008,,,,,2.5,,none"]
    header_lines = [",".join([*EXPORT.columns, *extra_columns])] if header else []
    (tmp_path / "export.csv").write_text("\n".join(header_lines + lines))
    df = read_export(spark, str(tmp_path), EXPORT, header=header, all_columns=True)
    assert df.dtypes[4:] == list(
        zip(extra_columns, ["bigint", "double", "date", "string"])
    )
    assert collect_tuples(df) == [
        ("007", date(2024, 1, 1), 3, 0.5, 1, 2.0, date(2024, 2, 1), "5"),
        ("008", None, None, None, None, 2.5, None, "none"),
    ]


def test_reads_empty_export(spark, tmp_path):
    write_export(make_df(spark, EXPORT.ddl, []), str(tmp_path), "export")
    assert collect_tuples(read_export(spark, f"{tmp_path}/export.csv", EXPORT)) == []


def test_export_preserves_other_files_in_output_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    write_export(make_df(spark, EXPORT.ddl, []), str(tmp_path), "export")
    assert (tmp_path / "notes.txt").read_text() == "kept"


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_external_csv_is_cast_to_schema_with_invalid_values_as_null(
    spark, tmp_path, line_end
):
    lines = ["extra,day,name,total,share", "1,2024-01-01,a,3,0.5", "2,soon,b,many,", ""]
    (tmp_path / "export.csv").write_bytes(line_end.join(lines).encode())
    expected = [("a", date(2024, 1, 1), 3, 0.5), ("b", None, None, None)]
    assert collect_tuples(read_export(spark, str(tmp_path), EXPORT)) == expected


def test_inconsistent_column_order_across_files_raises(spark, tmp_path):
    (tmp_path / "one.csv").write_text("name,day,total,share\na,2024-01-01,1,2\n")
    (tmp_path / "other.csv").write_text("name,day,share,total\na,2024-01-01,1,2\n")
    with pytest.raises(Exception, match="header"):
        read_export(spark, str(tmp_path), EXPORT).collect()


def test_missing_column_raises_with_column_name(spark, tmp_path):
    (tmp_path / "export.csv").write_text("name,day,total\n")
    with pytest.raises(ValueError, match="lacks share"):
        read_export(spark, str(tmp_path), EXPORT)

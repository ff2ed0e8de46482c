import pytest

from tallyhouse.sources.jdbc import SETTINGS_PREFIX, IncompleteLoadError, JdbcStore
from tallyhouse.sources.serving import SessionStore, get_default_store, embedded_store
from tests.support import assert_rows, make_df, settings, collect_tuples

SCHEMA = "year int, party string, share double"
SHARES = [
    (2017, "A ", 1.5),
    (2022, "", None),
    (2022, None, 0.1 + 0.2),
    (2022, "Ü" * 40_000, -7.0),
    (2017, "A ", 1.5),
]


@pytest.fixture(params=[embedded_store, SessionStore], ids=["database", "session"])
def store(spark, request):
    return request.param(spark)


def test_overwrite_replaces_table_and_round_trips_all_values(spark, store):
    store.overwrite("shares", make_df(spark, SCHEMA, [(1999, "old", 0.0)]))
    store.overwrite("shares", make_df(spark, SCHEMA, SHARES))
    assert_rows(store.read("shares"), SHARES)
    assert_rows(store.read("shares", split_by="share"), SHARES)


def test_overwrite_supports_schema_changes(spark, store):
    store.overwrite("shares", make_df(spark, SCHEMA, SHARES))
    for schema, row in (
        (f"{SCHEMA}, seats int", (2022, "A", 1.0, 3)),
        ("year string", ("new",)),
    ):
        store.overwrite("shares", make_df(spark, schema, [row]))
        assert_rows(store.read("shares"), [row])


def test_session_store_raises_on_incomplete_load(spark, monkeypatch):
    monkeypatch.setattr(
        "tallyhouse.sources.serving.materialize", lambda df, _: df.limit(1)
    )
    with pytest.raises(IncompleteLoadError):
        SessionStore(spark).overwrite("shares", make_df(spark, SCHEMA, SHARES))


def test_quotes_identifiers_for_database_dialect(spark):
    assert embedded_store(spark).quote('a "b"') == '"a ""b"""'


def test_accepts_explicit_jdbc_driver_and_rejects_unsupported_url(spark):
    store = embedded_store(spark)
    options = {**store.options, "driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    store.overwrite("shares", make_df(spark, SCHEMA, SHARES))
    assert JdbcStore(spark, store.url, options).count("shares") == len(SHARES)
    with pytest.raises(LookupError, match="no JDBC library"):
        JdbcStore(spark, "jdbc:unheard-of:elections").count("shares")


def test_define_view_replaces_existing_view(spark, store):
    store.overwrite("shares", make_df(spark, SCHEMA, SHARES))
    for year in (2022, 2017):
        query = f"SELECT {store.quote('party')} FROM shares WHERE {store.quote('year')} = {year}"
        store.define_view("one_year", query)
    assert_rows(store.read("one_year"), [("A ",), ("A ",)])


def test_describe_lists_columns_in_schema_order(spark, store):
    store.overwrite("shares", make_df(spark, SCHEMA, []))
    columns = collect_tuples(store.describe("shares"))
    assert [column[:2] for column in columns] == [
        ("year", 1),
        ("party", 2),
        ("share", 3),
    ]
    assert columns[2][2].lower() == "double"


def test_overwrite_preserves_database_views(spark):
    store = embedded_store(spark)
    store.overwrite("shares", make_df(spark, SCHEMA, []))
    store.define_view("everything", "SELECT * FROM shares")
    store.overwrite("shares", make_df(spark, SCHEMA, SHARES))
    assert store.count("everything") == len(SHARES)


@pytest.mark.parametrize("faulty_attempts", [1, 99])
def test_duplicates_from_task_retries_are_never_served(
    spark, monkeypatch, faulty_attempts
):
    store = embedded_store(spark)
    old_rows = [(1999, "old", 0.0)]
    store.overwrite("shares", make_df(spark, SCHEMA, old_rows))
    faults = iter(range(faulty_attempts))
    original_writer = JdbcStore._writer

    def duplicating_writer(self, df, table):
        return original_writer(
            self, df if next(faults, None) is None else df.union(df), table
        )

    monkeypatch.setattr(JdbcStore, "_writer", duplicating_writer)
    if faulty_attempts == 1:
        store.overwrite("shares", make_df(spark, SCHEMA, SHARES[:2]))
        assert_rows(store.read("shares"), SHARES[:2])
    else:
        with pytest.raises(IncompleteLoadError):
            store.overwrite("shares", make_df(spark, SCHEMA, SHARES[:2]))
        assert_rows(store.read("shares"), old_rows)


def test_connection_details_come_from_spark_conf_and_are_hidden_from_repr(spark):
    # The URL and password are dummy test values.
    jdbc_conf = {
        "url": "jdbc:mysql://db.example.org/x",
        "password": "made-up",
        "numPartitions": "3",
    }
    with settings(
        spark, {SETTINGS_PREFIX + key: value for key, value in jdbc_conf.items()}
    ):
        store = get_default_store(spark)
    assert store == JdbcStore(spark, jdbc_conf["url"], {"password": "made-up"}, 3)
    assert "made-up" not in repr(store) and "example" not in repr(store)


def test_missing_jdbc_url_raises_with_config_key(spark):
    with pytest.raises(RuntimeError, match=f"{SETTINGS_PREFIX}url"):
        JdbcStore.from_settings(spark)

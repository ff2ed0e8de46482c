"""Jobs that load the share table into the serving store and publish the models built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.quality import completeness_profile
from tallyhouse.plans.shares import forecast, profiles
from tallyhouse.plans.shares.trends import EARLIER_ELECTION, LATER_ELECTION
from tallyhouse.sources.exports import read_export
from tallyhouse.sources.lake import Lake, read_table
from tallyhouse.sources.serving import ServingStore
from tallyhouse.sources.tables import DISTRICT_SHARES
from tallyhouse.workspace import materialize


def load_share_export(
    spark: SparkSession,
    export: str,
    store: ServingStore,
    multi_line: bool = False,
    no_header: bool = False,
    all_columns: bool = False,
) -> DataFrame:
    """Load the vote share CSV export into the serving store and return the stored table.

    ``multi_line`` allows line breaks in fields, but limits parallelism to one task per file.
    ``no_header`` maps columns by position. ``all_columns`` also loads columns that are not in the
    share table's schema, inferring their types.
    """
    shares = read_export(
        spark, export, DISTRICT_SHARES, multi_line, not no_header, all_columns
    )
    return _write_to_serving_store(store, materialize(shares, "export"))


def serve_election_view(
    spark: SparkSession, published: str, store: ServingStore, year: int = LATER_ELECTION
) -> DataFrame:
    """Load shares into the serving store, then create and read the ``party_shares_<year>`` view."""
    store.overwrite(DISTRICT_SHARES.name, read_table(spark, published, DISTRICT_SHARES))
    view = f"party_shares_{year:d}"
    columns = ", ".join(map(store.quote, ("partei", "wahlkreis_id", "vote_share")))
    condition = f"{store.quote('wahljahr')} = {year:d}"
    store.define_view(
        view, f"SELECT {columns} FROM {DISTRICT_SHARES.name} WHERE {condition}"
    )
    return store.read(view, split_by="vote_share")


def describe_served_shares(
    spark: SparkSession, published: str, store: ServingStore
) -> DataFrame:
    """Load the serving table and return each column's type, completeness and max text length."""
    served = _write_to_serving_store(
        store, read_table(spark, published, DISTRICT_SHARES)
    )
    return store.describe(DISTRICT_SHARES.name).join(
        completeness_profile(served), "column_name"
    )


def publish_district_types(
    spark: SparkSession,
    published: str,
    output: str,
    year: int = LATER_ELECTION,
    types: int = 5,
) -> DataFrame:
    """Publish district cluster assignments, sizes and mean shares, and return the assignments."""
    lake = Lake(spark, output)
    result = profiles.district_types(
        read_table(spark, published, DISTRICT_SHARES), year, types
    )
    lake.overwrite("district_type_profiles", result.clusters)
    return lake.overwrite("district_types", result.districts)


def publish_share_forecast(
    spark: SparkSession,
    published: str,
    output: str,
    base_year: int = EARLIER_ELECTION,
    year: int = LATER_ELECTION,
) -> DataFrame:
    """Publish predicted shares for the holdout districts and report the forecast error."""
    lake = Lake(spark, output)
    shares = read_table(spark, published, DISTRICT_SHARES)
    predictions = forecast.predict_shares(
        shares, forecast.is_holdout_district(), base_year, year
    )
    stored = lake.overwrite("share_forecast", predictions)
    lake.report("share_forecast", held_out_error=forecast.held_out_error(stored))
    return stored


def _write_to_serving_store(store: ServingStore, shares: DataFrame) -> DataFrame:
    store.overwrite(DISTRICT_SHARES.name, shares)
    return store.read(DISTRICT_SHARES.name, split_by="wahlbeteiligung_pct")

"""Test vote share trends at boundary values, and models against reference implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tallyhouse.plans.shares import forecast, jobs, profiles, queries, trends
from tallyhouse.sources.lake import Lake, read_table
from tallyhouse.sources.tables import DISTRICT_SHARES
from tests.support import (
    assert_rows,
    settings,
    append_table_rows,
    read_stored_records,
    make_table_df,
    collect_tuples,
)


def shares(spark, *rows: tuple):
    columns = ("wahljahr", "partei", "wahlkreis_id", "vote_share")
    return make_table_df(
        spark, DISTRICT_SHARES, [dict(zip(columns, row, strict=True)) for row in rows]
    )


@pytest.fixture(scope="module")
def known(data_dir) -> pd.Series:
    """Return the mean vote share by year, district and party in the sample data."""
    shares_pdf = pd.DataFrame(read_stored_records(data_dir, DISTRICT_SHARES))
    return (
        shares_pdf.groupby(["wahljahr", "wahlkreis_id", "partei"])["vote_share"]
        .mean()
        .dropna()
    )


def test_swings_are_classified_before_rounding(spark):
    shares_2022 = {"1": 15.0, "2": 14.999, "3": 10.0, "4": 9.999, "5": 5.0, "6": None}
    rows = [(2017, "A", district, 10.0) for district in [*shares_2022, "gone", None]]
    rows += [
        (2022, "A", district, share)
        for district, share in [*shares_2022.items(), (None, 1.0)]
    ]
    swings_df = trends.classify_swings(shares(spark, *rows))
    assert collect_tuples(swings_df.select("change_pp", "change_category")) == [
        (5.0, "Starker Gewinn"),
        (5.0, "Leichter Gewinn"),
        (0.0, "Unverändert"),
        (0.0, "Leichter Verlust"),
        (-5.0, "Starker Verlust"),
        (None, "Unverändert"),
    ]


def test_sort_distributes_duplicate_swings_across_partitions(spark):
    duplicates_df = spark.range(8000, numPartitions=8).selectExpr(
        "if(id = 0, 2017, 2022) AS wahljahr",
        *[
            f"string(id * 0) AS {name}"
            for name in ("partei", "wahlkreis_id", "wahlkreis_name")
        ],
        "double(id * 0) AS vote_share",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes = (
            trends.classify_swings(duplicates_df).rdd.glom().map(len).collect()
        )
    assert sum(partition_sizes) == 7999 and max(partition_sizes) < 4000


def test_equal_means_tie_regardless_of_summation_order(spark):
    rows = [(2022, "A", "1", share) for share in (0.1, 0.2, 0.3)]
    rows += [(2022, "B", "1", share) for share in (0.3, 0.2, 0.1)]
    rows += [(2022, None, "1", None), (2017, None, "1", 9.0), (2017, "A", "1", 1.0)]
    ranks_df = trends.rank_change(shares(spark, *rows)).select(
        "partei", "rank_2022", "rank_change"
    )
    assert_rows(ranks_df, [("A", 1, 1), ("B", 1, None), (None, 3, None)])


def test_describes_serving_table_schema_and_column_stats(spark, data_dir):
    rows = read_stored_records(data_dir, DISTRICT_SHARES)
    expected = []
    for position, (name, dtype) in enumerate(DISTRICT_SHARES.columns.items(), start=1):
        non_null_values = [row[name] for row in rows if row[name] is not None]
        max_length = max(map(len, non_null_values)) if dtype == "string" else None
        sql_type = {"int": "INTEGER", "string": "CLOB", "double": "DOUBLE"}[dtype]
        expected.append((name, position, sql_type, len(non_null_values), max_length))
    assert_rows(queries.serving_table_description(spark, data_dir), expected)


def kmeans_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    for _ in range(200):
        squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == k].mean(axis=0) for k in np.unique(labels)]
        )
    return squared_distances.min(axis=1).sum()


def test_district_clustering_cost_is_close_to_best_of_ten_kmeans_runs(
    spark, data_dir, known, folders
):
    features = known[2022].unstack(fill_value=0)
    assignments = jobs.publish_district_types(
        spark, data_dir, folders.output
    ).toPandas()
    assignments = assignments.set_index(
        "wahlkreis_id", verify_integrity=True
    ).sort_index()
    assert assignments.index.equals(features.index) and set(
        assignments["cluster_no"]
    ) == set(range(5))

    clusters = features.groupby(assignments["cluster_no"])
    points = features.to_numpy()
    centroids = clusters.mean()
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)
    assigned_distances = distances[np.arange(len(points)), assignments["cluster_no"]]
    assert np.allclose(assignments["distance"], assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.99
    assert np.square(assigned_distances).sum() <= 1.05 * min(
        kmeans_cost(points, seed) for seed in range(10)
    )

    profiles_df = spark.read.parquet(
        Lake(spark, folders.output).path("district_type_profiles")
    )
    cluster_sizes = clusters.size().to_dict()
    mean_shares = centroids.stack().to_dict().items()
    assert_rows(
        profiles_df,
        [(k, cluster_sizes[k], party, share) for (k, party), share in mean_shares],
    )


def reference_min_error(before: np.ndarray, after: np.ndarray) -> float:
    """Fit the flows by pairwise coordinate descent per source party and return the squared error."""
    flows = np.full((before.shape[1], after.shape[1]), 1 / after.shape[1])
    gram = before.T @ before
    cross_products = before.T @ after
    for _ in range(5000):
        for source, outflows in enumerate(flows):
            gradient = gram[source] @ flows - cross_products[source]
            from_idx = np.where(outflows > 0, gradient, -np.inf).argmax()
            to_idx = gradient.argmin()
            step = min(
                outflows[from_idx],
                (gradient[from_idx] - gradient[to_idx]) / gram[source, source],
            )
            outflows[from_idx] -= step
            outflows[to_idx] += step
    return np.square(before @ flows - after).sum()


def test_voter_transition_error_matches_reference_minimum(spark, data_dir, known):
    wide_pdf = known.unstack().sort_index(axis=1)
    aligned_pdfs = wide_pdf.loc[2017].align(wide_pdf.loc[2022], join="inner", axis=0)
    before, after = (pdf.dropna(axis=1, how="all").fillna(0) for pdf in aligned_pdfs)
    transitions_pdf = queries.voter_transition_estimate(spark, data_dir).toPandas()
    flows = transitions_pdf.pivot(
        index="from_partei", columns="to_partei", values="flow"
    )
    assert list(flows.index) == list(before.columns) and list(flows) == list(
        after.columns
    )
    assert (flows >= 0).all(axis=None) and np.allclose(flows.sum(axis=1), 1)
    error = np.square(before.to_numpy() @ flows.to_numpy() - after.to_numpy()).sum()
    assert error == pytest.approx(
        reference_min_error(before.to_numpy(), after.to_numpy()), rel=1e-3
    )


@pytest.fixture(scope="module")
def local_parties(spark):
    """Build synthetic districts of five types; each district has five local parties that merge in 2022."""
    rows = []
    for district in map(str, range(300)):
        bloc = f"bloc {int(district) % 5}"
        local_shares = [(f"local {district}-{n}", district, 1.0 + n) for n in range(5)]
        rows += [(2017, *row) for row in [*local_shares, (bloc, district, 60.0)]]
        rows += [(2022, bloc, district, 60.0), (2022, "united", district, 15.0)]
    return shares(spark, *rows)


def test_district_clustering_handles_high_party_cardinality(local_parties):
    result = profiles.district_types(local_parties, 2017)
    bloc_clusters_df = result.districts.selectExpr(
        "int(wahlkreis_id) % 5", "cluster_no"
    ).distinct()
    assert bloc_clusters_df.count() == 5 and result.clusters.count() == 5 * 1505
    assert_rows(result.districts.select("distance"), [((55 * 59 / 60) ** 0.5,)] * 300)


def test_voter_transitions_handle_high_party_cardinality(local_parties):
    flows = profiles.estimate_voter_transitions(local_parties).toPandas()
    flows = flows.pivot(index="from_partei", columns="to_partei", values="flow")
    shares_pdf = local_parties.toPandas()
    wide_pdf = shares_pdf.pivot_table(
        "vote_share", ["wahljahr", "wahlkreis_id"], "partei"
    )
    before = wide_pdf.loc[2017, flows.index].fillna(0)
    after = wide_pdf.loc[2022, flows.columns].fillna(0)
    assert flows.shape == (1505, 6) and np.allclose(flows.sum(axis=1), 1)
    assert np.square(before @ flows - after).to_numpy().sum() < 0.01


def test_volatility_is_half_the_sum_of_absolute_share_changes(spark):
    rows = [(2017, "A", "1", 40.0), (2017, "A", "1", 60.0), (2017, "B", "1", 50.0)]
    rows += [(2022, "A", "1", 75.0), (2022, "C", "1", 25.0), (2022, "A", "new", 9.0)]
    assert_rows(
        profiles.compute_volatility(shares(spark, *rows)), [("1", 50.0, 2.0, 1.6)]
    )


def test_party_name_variants_map_to_most_frequent_spelling(spark, tmp_path):
    party_names = ["Rot", "Rot", "Rot", "ROT", "Rot ", "Rot ", "Blau", None]
    append_table_rows(
        tmp_path, DISTRICT_SHARES, [{"partei": name} for name in party_names]
    )
    variants_df = queries.party_name_variants(spark, str(tmp_path))
    assert_rows(variants_df, [("ROT", 1, "Rot", 3), ("Rot ", 2, "Rot", 3)])


def test_forecast_outperforms_previous_election_baseline(
    spark, data_dir, known, folders
):
    forecast_pdf = jobs.publish_share_forecast(
        spark, data_dir, folders.output
    ).toPandas()
    forecast_pdf = forecast_pdf.set_index(["wahlkreis_id", "partei"]).sort_index()
    baseline = known[2017][[district[-1] in "05" for district, _ in known[2017].index]]
    assert forecast_pdf.index.equals(baseline.index) and np.allclose(
        forecast_pdf["base_share"], baseline
    )
    assert forecast_pdf["predicted_share"].between(0, 100).all()

    actual = known[2022].reindex(baseline.index).dropna()
    model_mae, baseline_mae = (
        (pred - actual).abs().mean()
        for pred in (forecast_pdf["predicted_share"], baseline)
    )
    assert model_mae <= 0.8 * baseline_mae
    report_df = Lake(spark, folders.output).read_report(
        "share_forecast", "held_out_error"
    )
    assert_rows(report_df, [(len(actual), float(model_mae), float(baseline_mae))])


def test_holdout_results_do_not_leak_into_forecast(spark, data_dir):
    shares_df = read_table(spark, data_dir, DISTRICT_SHARES)
    is_holdout = forecast.is_holdout_district()
    filtered_df = shares_df.where(~is_holdout | (col("wahljahr") != 2022))
    full_forecast_df, filtered_forecast_df = (
        forecast.predict_shares(df, is_holdout).drop("actual_share")
        for df in (shares_df, filtered_df)
    )
    assert_rows(full_forecast_df, collect_tuples(filtered_forecast_df))

"""Model tests using NumPy reference results, holdout data and degenerate input."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests import brute_force, builders
from tests.support import run_sql, collect_sorted_tuples
from wardlens import labels
from wardlens.catalog import sql_statement
from wardlens.operators.fitting import fit_least_squares
from wardlens.plans.models import nowcast, queries, staffing, typology
from wardlens.sources.tables import Tables, local_table

KEY_COLUMNS = ["publisher_id", "region"]


def to_indexed_pandas(df):
    return df.toArrow().to_pandas().set_index(KEY_COLUMNS).sort_index()


@pytest.fixture(scope="module")
def yearly_totals(data_dir):
    statement = sql_statement("yearly_totals")
    return (
        run_sql(statement, data_dir)
        .to_pandas()
        .sort_values([*KEY_COLUMNS, "year"])
        .set_index(KEY_COLUMNS)
    )


@pytest.fixture(scope="module")
def profiles(data_dir):
    statement = sql_statement("supply_features")
    features = (
        run_sql(statement, data_dir).to_pandas().set_index(KEY_COLUMNS).sort_index()
    )
    log_features = np.log(features[(features > 0).all(axis=1)])
    return (log_features - log_features.mean()) / log_features.std(ddof=0)


def make_supply_df(spark, *feature_rows):
    feature_ddl = ", ".join(f"{feature} double" for feature in typology.FEATURES)
    schema = f"publisher_id bigint, region string, {feature_ddl}"
    return local_table(
        spark, [(1, str(n), *row) for n, row in enumerate(feature_rows)], schema
    )


def test_staffing_model_matches_least_squares_fit_on_prior_years(
    spark, data_dir, yearly_totals, tmp_path
):
    log_columns = ["beds", "icu_beds", "utilization_pct", "fte_nursing"]
    samples = yearly_totals[(yearly_totals[log_columns] > 0).all(axis=1)]
    design_matrix = np.log(samples[log_columns[:3]]).assign(intercept=1.0)
    train_mask = samples.year < 2023
    test_mask = samples.year == 2023
    coefficients = np.linalg.lstsq(
        design_matrix[train_mask], np.log(samples.fte_nursing[train_mask])
    )[0]

    tables = Tables(spark, data_dir)
    result = to_indexed_pandas(
        staffing.staffing_model(tables.observations, tables.states, str(tmp_path))
    )
    expected = np.exp(design_matrix[test_mask] @ coefficients)
    assert result.expected_fte.to_dict() == pytest.approx(expected.to_dict())
    assert np.allclose(
        result.staffing_ratio * result.expected_fte, samples.fte_nursing[test_mask]
    )
    coefficients_df = spark.read.schema(staffing.COEFFICIENTS_SCHEMA).parquet(
        f"{tmp_path}/staffing_model"
    )
    assert (
        collect_sorted_tuples(coefficients_df, "training_rows")
        == [(train_mask.sum(),)] * 4
    )


@pytest.mark.parametrize("first_year", [2014, 2023])
def test_staffing_model_predicts_null_if_fit_is_rank_deficient(
    spark, tmp_path, first_year
):
    rows = []
    for year in range(first_year, 2024):
        scale = float(year % 7 + 1)
        values = dict(
            beds=100 * scale, icu_beds=scale, utilization_pct=year % 50, fte_nursing=9
        )
        rows += builders.make_indicator_rows(labels.SUPPLY_MEASURES, values, year=year)
    observations_df = builders.observations(spark, rows)
    states_df = builders.states(spark, Bremen=1)
    result_df = staffing.staffing_model(observations_df, states_df, str(tmp_path))
    assert collect_sorted_tuples(result_df) == [(1, "Bremen", 9.0, None, None)]


def test_constant_feature_is_detected_despite_accumulated_rounding_error(spark):
    df = spark.range(1, 500_000, 1, 1).selectExpr(
        "ln(id) AS x", "ln(73.3d) AS constant"
    )
    assert not fit_least_squares(df, "2 * x", ["x", "constant"]).is_unique
    assert fit_least_squares(df, "2 * x", ["x"]).is_unique


def test_nowcast_outperforms_forward_fill_baseline(spark, data_dir, yearly_totals):
    result = to_indexed_pandas(queries.nowcast_utilization(spark, data_dir))
    capacity = (
        run_sql(sql_statement("capacity_by_state"), data_dir)
        .to_pandas()
        .set_index(KEY_COLUMNS)
    )
    assert result.actual_pct.equals(capacity.utilization_pct.sort_index())
    assert result.predicted_pct.between(0, 100).all()
    baseline = (
        yearly_totals[yearly_totals.year < 2023]
        .utilization_pct.groupby(KEY_COLUMNS)
        .last()
    )
    median_errors = (
        result.assign(carried=baseline)
        .dropna()
        .sub(result.actual_pct, axis=0)
        .abs()
        .median()
    )
    assert median_errors.predicted_pct < median_errors.carried


def test_nowcast_has_no_target_leakage(spark, data_dir, tmp_path):
    tables = Tables(spark, data_dir)
    masked_value = expr(
        "if(year < 2023 OR (year = 2023 AND unit = 'Anzahl'), value, 1d)"
    )
    predictions = [
        collect_sorted_tuples(
            nowcast.nowcast_utilization(df, tables.states, str(tmp_path)).drop(
                "actual_pct"
            )
        )
        for df in (
            tables.observations,
            tables.observations.withColumn("value", masked_value).repartition(3),
        )
    ]
    assert predictions[0] == predictions[1]


def test_nowcast_falls_back_to_default_without_history(spark, tmp_path):
    rows = builders.make_indicator_rows(
        labels.SUPPLY_MEASURES, {"utilization_pct": 62.0}
    )
    observations_df = builders.observations(spark, rows)
    states_df = builders.states(spark, Bremen=0)
    result_df = nowcast.nowcast_utilization(observations_df, states_df, str(tmp_path))
    assert collect_sorted_tuples(result_df) == [(1, "Bremen", 62.0, 50.0)]
    accuracy_df = spark.read.schema(nowcast.ACCURACY_SCHEMA).parquet(
        f"{tmp_path}/nowcast_accuracy"
    )
    assert collect_sorted_tuples(accuracy_df) == [(1, 12.0)]


def test_clusters_converge_with_lower_inertia_than_quartiles(spark, data_dir, profiles):
    result = to_indexed_pandas(queries.peer_clusters(spark, data_dir))
    assert result.index.equals(profiles.index)
    points = profiles.clip(-3, 3)
    centroids = points.groupby(result.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.allclose(
        result.distance, distances[np.arange(len(points)), result.cluster_id]
    )
    assert (distances.argmin(axis=1) == result.cluster_id).mean() >= 0.99
    quartiles = np.array_split(points.to_numpy()[profiles.beds_per_100k.argsort()], 4)
    assert (result.distance**2).sum() <= sum(
        ((q - q.mean(axis=0)) ** 2).sum() for q in quartiles
    )


def test_no_cluster_is_empty_when_most_regions_are_identical(spark, tmp_path):
    supply_df = make_supply_df(
        spark, *[(1, 1, 1, 1)] * 13, (2, 1, 1, 1), (3, 9, 1, 1), (4, 1, 9, 1)
    )
    result = to_indexed_pandas(typology.peer_clusters(supply_df, str(tmp_path)))
    assert sorted(result.cluster_id.value_counts()) == [1, 1, 1, 13]
    assert np.allclose(result.distance, 0)


def test_supply_index_matches_first_principal_component(spark, data_dir, profiles):
    _, singular_values, components = np.linalg.svd(
        profiles.to_numpy(), full_matrices=False
    )
    expected = profiles @ (components[0] * np.sign(components[0, 0]))
    result = to_indexed_pandas(queries.supply_index(spark, data_dir))
    assert result.index_value.to_dict() == pytest.approx(expected.to_dict(), abs=1e-9)
    assert np.allclose(
        result.explained_share, singular_values[0] ** 2 / (singular_values**2).sum()
    )


def test_supply_index_ignores_constant_features(spark, tmp_path):
    def compute_index(*rows):
        return collect_sorted_tuples(
            typology.supply_index(make_supply_df(spark, *rows), str(tmp_path)).drop(
                *KEY_COLUMNS
            )
        )

    assert compute_index(*[(0.1, 3, 7, 9)] * 3) == [(0.0, None)] * 3
    assert np.allclose(compute_index((0.1, 3, 7, 9), (0.1, 5, 7, 9)), [(-1, 1), (1, 1)])


def test_rake_ward_beds(spark, data_dir):
    statement = sql_statement("ward_beds")
    beds_by_region = defaultdict(lambda: defaultdict(dict))
    for row in run_sql(statement, data_dir).to_pylist():
        publisher_id, region, year, owner, ward, beds = row.values()
        beds_by_region[publisher_id, region][year][owner, ward] = beds

    expected = {}
    for region, beds_by_year in beds_by_region.items():
        beds_by_year[2023].pop((labels.ALL_OWNERS, labels.ALL_WARDS), None)
        owner_totals = {
            o: beds
            for (o, w), beds in beds_by_year[2023].items()
            if w == labels.ALL_WARDS
        }
        ward_totals = {
            w: beds
            for (o, w), beds in beds_by_year[2023].items()
            if o == labels.ALL_OWNERS
        }
        seed_cells = {
            (o, w): beds
            for (o, w), beds in beds_by_year[2022].items()
            if o in owner_totals and w in ward_totals
        }
        expected |= {
            region + c: v
            for c, v in brute_force.rake_to_margins(
                seed_cells, owner_totals, ward_totals, 20
            ).items()
        }
    raked_rows = queries.rake_ward_beds(spark, data_dir).collect()
    assert {row[:4]: row.estimate for row in raked_rows} == pytest.approx(
        expected, rel=1e-9
    )

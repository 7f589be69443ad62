"""Test that sketches and samples stay within their error bounds."""

from collections import Counter
from math import sqrt

import pytest

from tests.builders import observations
from tests.support import run_sql, collect_sorted_tuples
from wardlens.catalog import sql_statement
from wardlens.plans.peers import queries as peers
from wardlens.plans.peers.comparison import QUANTILES
from wardlens.plans.quality import profiles
from wardlens.plans.quality import queries as quality
from wardlens.sources.tables import Tables


def query_rows_by_key(statement: str, data_dir: str, key_length: int) -> dict:
    rows = [tuple(row.values()) for row in run_sql(statement, data_dir).to_pylist()]
    return {row[:key_length]: row[key_length:] for row in rows}


def test_approx_quantiles_are_observed_rates_within_rank_error(spark, data_dir):
    statement = sql_statement("sorted_rates")
    exact = query_rows_by_key(statement, data_dir, 5)
    groups = peers.approx_value_quantiles(spark, data_dir).collect()
    assert len(groups) == len(exact)
    for group in groups:
        (rates,) = exact[group[:5]]
        assert group.rate_count == len(rates)
        for name, quantile in QUANTILES.items():
            ranks = [
                rank for rank, rate in enumerate(rates, start=1) if rate == group[name]
            ]
            assert (
                min(abs(rank - quantile * len(rates)) for rank in ranks)
                <= len(rates) / 1000 + 1
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    statement = sql_statement("exact_series_counts")
    exact = query_rows_by_key(statement, data_dir, 3)
    rows = quality.approx_series_counts(spark, data_dir).collect()
    assert {row[:3]: row.row_count for row in rows} == {
        k: v[0] for k, v in exact.items()
    }
    for row in rows:
        assert row[4:] == pytest.approx(exact[row[:3]][1:], rel=0.05, abs=2)


def test_series_differing_only_in_null_position_count_as_distinct(spark):
    dimensions = [("a", None), (None, "a"), ("a", ""), ("a", "")]
    df = observations(
        spark, [{"dimension_1": a, "dimension_2": b} for a, b in dimensions]
    )
    assert set(
        collect_sorted_tuples(
            profiles.series_counts(df), "row_count", "series_estimate"
        )
    ) == {(4, 3)}


def test_audit_sample_is_stratified_uniform_and_deterministic(spark, data_dir):
    statement = sql_statement("sample_strata")
    strata = {
        key: ids for key, (ids,) in query_rows_by_key(statement, data_dir, 3).items()
    }
    sample = quality.audit_sample(spark, data_dir).collect()
    sample_sizes = Counter(row[1:4] for row in set(sample))
    assert sample_sizes == {
        stratum: min(10, len(ids)) for stratum, ids in strata.items()
    }

    in_first_half = []
    for row in sample:
        ids = strata[row[1:4]]
        assert (row.stratum_rows, row.weight) == (
            len(ids),
            len(ids) / min(10, len(ids)),
        )
        in_first_half += [ids.index(row.id) < len(ids) / 2] if len(ids) >= 100 else []
    assert abs(sum(in_first_half) / len(in_first_half) - 0.5) <= 2 / sqrt(
        len(in_first_half)
    )

    repartitioned_df = Tables(spark, data_dir).observations.repartition(5, "value")
    assert set(profiles.audit_sample(repartitioned_df).collect()) == set(sample)

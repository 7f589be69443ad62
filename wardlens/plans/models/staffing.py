"""Regression model of a region's nursing staff on its bed capacity and utilisation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit, try_divide, when

from wardlens import labels
from wardlens.operators.fitting import fit_least_squares
from wardlens.plans.indicators.regions import filter_known_regions
from wardlens.plans.indicators.selection import is_owner_total
from wardlens.plans.indicators.tables import pivot_measures
from wardlens.schemas import REGION
from wardlens.sources.outputs import save_tables
from wardlens.sources.tables import local_table

COEFFICIENTS_SCHEMA = "term string, coefficient double, training_rows bigint"

_PREDICTORS = ("beds", "icu_beds", "utilization_pct")


def staffing_model(
    observations: DataFrame,
    states: DataFrame,
    model_folder: str,
    year: int = labels.REPORTING_YEAR,
) -> DataFrame:
    """Compare each region's nursing staff in ``year`` with a log-linear fit on earlier years.

    ``expected_fte`` is null if the fit has no unique solution.
    """

    def prepare_model_input(df: DataFrame) -> DataFrame:
        all_positive = " AND ".join(
            f"{name} > 0" for name in (*_PREDICTORS, "fte_nursing")
        )
        totals = pivot_measures(df.filter(is_owner_total()))
        return filter_known_regions(totals.filter(all_positive), states)

    training_data = prepare_model_input(observations.filter(col("year") < year))
    fit = fit_least_squares(
        training_data, "ln(fte_nursing)", [f"ln({name})" for name in _PREDICTORS]
    )
    terms = {"intercept": fit.model.intercept, **fit.model.weights}
    coefficient_rows = [
        (term, weight if fit.is_unique else None, fit.rows)
        for term, weight in terms.items()
    ]
    save_tables(
        model_folder,
        staffing_model=local_table(
            states.sparkSession, coefficient_rows, COEFFICIENTS_SCHEMA
        ),
    )

    expected = when(lit(fit.is_unique), exp(fit.model.prediction()))
    return (
        prepare_model_input(observations.filter(col("year") == year))
        .select(*REGION, "fte_nursing", expected.alias("expected_fte"))
        .withColumn("staffing_ratio", try_divide("fte_nursing", "expected_fte"))
    )

"""Nowcast bed utilisation for years whose value is suppressed or not yet published.

Utilisation changes little from year to year, and its changes track admissions per bed, which is
derived from counts that are available early. The model therefore predicts the change from a
region's last plausible value. For the target year, it uses only counts as input.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, coalesce, col, expr, greatest, last, least, lit

from wardlens import labels
from wardlens.operators.fitting import LeastSquaresFit, LinearModel, fit_least_squares
from wardlens.operators.reshape import pivot_max
from wardlens.plans.indicators.regions import filter_known_regions
from wardlens.plans.indicators.selection import is_count, is_measure, is_owner_total
from wardlens.plans.models.staffing import COEFFICIENTS_SCHEMA
from wardlens.runtime.scratch import materialize
from wardlens.schemas import REGION
from wardlens.sources.outputs import save_tables
from wardlens.sources.tables import local_table

ACCURACY_SCHEMA = "known_regions bigint, approx_median_error double"

_FEATURES = ("zeroifnull(implied_step)", "double(implied_step IS NULL)")
# Larger relative changes in admissions per bed are treated as data entry errors.
_MAX_PLAUSIBLE_SHIFT = 0.25
_REWEIGHTING_ITERATIONS = 3
_DECIMALS = 6
_SCALE_MIDPOINT = 50.0


def nowcast_utilization(
    observations: DataFrame,
    states: DataFrame,
    model_folder: str,
    year: int = labels.REPORTING_YEAR,
) -> DataFrame:
    """Return actual and predicted utilisation for each region that reports beds in ``year``.

    Saves the model as ``nowcast_model`` and its error against known values as
    ``nowcast_accuracy``. Regions with no history fall back to the overall historical mean.
    """
    changes = materialize(_yearly_changes(observations, states, year))
    history = changes.filter(col("year") < year)
    fit = _fit_robust_regression(
        history.filter("plausible IS NOT NULL AND previous IS NOT NULL")
    )
    fallback_pct = round(
        history.agg(avg("plausible")).first()[0] or _SCALE_MIDPOINT, _DECIMALS
    )

    estimate = coalesce(col("previous") + fit.model.prediction(), lit(fallback_pct))
    predictions = changes.filter(col("year") == year).select(
        *REGION, "actual_pct", _clamp_percentage(estimate).alias("predicted_pct")
    )
    terms = {
        "intercept": fit.model.intercept,
        **fit.model.weights,
        "without_history": fallback_pct,
    }
    coefficient_rows = [(term, weight, fit.rows) for term, weight in terms.items()]
    save_tables(
        model_folder,
        nowcast_model=local_table(
            states.sparkSession, coefficient_rows, COEFFICIENTS_SCHEMA
        ),
        nowcast_accuracy=predictions.selectExpr(
            "count(actual_pct) AS known_regions",
            "percentile_approx(abs(predicted_pct - actual_pct), 0.5) AS approx_median_error",
        ),
    )
    return predictions


def _yearly_changes(observations: DataFrame, states: DataFrame, year: int) -> DataFrame:
    """Return the last plausible utilisation and the change implied by counts, per region-year."""
    totals = observations.filter(
        (col("table_code") == labels.BED_TABLE)
        & is_owner_total()
        & (col("year") <= year)
    )
    measure_filters = {
        "actual_pct": is_measure(labels.SUPPLY_MEASURES["utilization_pct"]),
        "beds": is_measure(labels.SUPPLY_MEASURES["beds"]) & is_count(),
        "admissions": is_measure(labels.ADMISSIONS) & is_count(),
    }
    yearly = filter_known_regions(
        pivot_max(totals, [*REGION, "year"], measure_filters), states
    ).selectExpr(
        "*",
        "if(actual_pct > 0 AND actual_pct <= 100, actual_pct, NULL) AS plausible",
        "try_divide(admissions, beds) AS turnover",
    )
    prior_window = (
        Window.partitionBy(*REGION)
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    baseline = expr("if(plausible IS NULL, NULL, struct(plausible, turnover))")
    turnover_change = "(try_divide(turnover, last.turnover) - 1)"
    return yearly.withColumn(
        "last", last(baseline, ignorenulls=True).over(prior_window)
    ).selectExpr(
        *REGION,
        "year",
        "actual_pct",
        "plausible",
        "last.plausible AS previous",
        f"if(abs{turnover_change} <= {_MAX_PLAUSIBLE_SHIFT}, last.plausible * {turnover_change}, NULL) implied_step",
    )


def _fit_robust_regression(changes: DataFrame) -> LeastSquaresFit:
    """Fit by iteratively reweighted least squares, downweighting rows with large residuals."""
    model = LinearModel(0.0, {})
    for _ in range(_REWEIGHTING_ITERATIONS):
        residuals = changes.withColumn(
            "miss", expr("plausible - previous") - model.prediction()
        )
        fit = fit_least_squares(
            residuals, "plausible - previous", _FEATURES, "1 / (1 + miss * miss)"
        )
        # Round for reproducibility: the last digits depend on the order of a distributed sum.
        weights = {
            name: round(weight, _DECIMALS) for name, weight in fit.model.weights.items()
        }
        model = LinearModel(round(fit.model.intercept, _DECIMALS), weights)
    return fit._replace(model=model)


def _clamp_percentage(estimate: Column) -> Column:
    return least(greatest(estimate, lit(0.0)), lit(100.0))

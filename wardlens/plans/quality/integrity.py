"""Integrity checks for join keys and region labels."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wardlens import labels
from wardlens.functions.spelling import normalize_label
from wardlens.operators.constraints import Constraints
from wardlens.operators.joins import lookup
from wardlens.operators.reshape import with_pushdown_barrier
from wardlens.runtime.scratch import materialize_if_needed
from wardlens.sources.outputs import save_tables
from wardlens.sources.store import OBSERVATION_CONSTRAINTS, STATE_CONSTRAINTS

# Duplicate state codes and redelivered revisions are reported, but do not fail a load.
_REPORTED_STATE_CONSTRAINTS = replace(STATE_CONSTRAINTS, unique=("region", "code"))
_REVISION_CONSTRAINTS = Constraints(
    "revisions", ("table_code", "region", "measure"), ("revision_id",)
)


def check_constraints(
    observations: DataFrame, states: DataFrame, revisions: DataFrame, folder: str
) -> DataFrame:
    """Count violations per constraint and write each table's violating rows to ``folder``."""
    checks = [
        (OBSERVATION_CONSTRAINTS, observations),
        (_REPORTED_STATE_CONSTRAINTS, states),
        (_REVISION_CONSTRAINTS, revisions),
    ]
    report = reduce(
        DataFrame.unionByName, [constraints.report(df) for constraints, df in checks]
    )
    violations = {
        constraints.table_name: constraints.offending_rows(df)
        for constraints, df in checks
    }
    return save_tables(folder, report=report, **violations)["report"]


def region_label_repair(observations: DataFrame, states: DataFrame) -> DataFrame:
    """List unknown region labels, with the known region each matches uniquely once normalized."""
    label_counts = (
        observations.filter(col("region") != labels.NATION).groupBy("region").count()
    )
    unmatched = label_counts.join(states, "region", "left_anti").withColumn(
        "folded", normalize_label("region")
    )
    candidates = (
        with_pushdown_barrier(states, "folded", normalize_label("region"))
        .groupBy("folded")
        .agg(count("*").alias("candidates"), F.min("region").alias("candidate"))
    )
    return lookup(materialize_if_needed(unmatched), candidates, ["folded"]).selectExpr(
        "region",
        "count AS observation_rows",
        "zeroifnull(candidates) AS candidates",
        "if(candidates = 1, candidate, NULL) AS matched_region",
    )

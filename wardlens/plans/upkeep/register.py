"""Build the region dimension from the register's dated codes, names and population counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, lit, to_date, when

from wardlens import labels
from wardlens.runtime.scratch import materialize, materialize_if_needed
from wardlens.sources.store import Store

ATTRIBUTES = ("code", "name_en", "population")


def get_latest_attributes(register: DataFrame) -> DataFrame:
    """Return the latest non-null value of each attribute per region, with its as-of date.

    Undated entries sort as the oldest, and ties on date are broken by the highest entry id.
    """
    agg_exprs = [
        expr(
            f"max(struct(as_of, entry_id, {name})) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        )
        for name in ATTRIBUTES
    ]
    latest_df = register.filter("region IS NOT NULL").groupBy("region").agg(*agg_exprs)
    return latest_df.selectExpr(
        "region",
        *[f"{name}.{name}" for name in ATTRIBUTES],
        *[f"{name}.as_of AS {name}_as_of" for name in ATTRIBUTES],
    )


def build_dimension(register: DataFrame, store_path: str) -> DataFrame:
    """Overwrite the stored states with the register's complete regions, and return them.

    The remaining regions are written to ``incomplete_regions`` with their missing attributes.
    """
    missing_attrs = array(*[when(col(name).isNull(), name) for name in ATTRIBUTES])
    regions = materialize_if_needed(get_latest_attributes(register)).withColumn(
        "lacks", array_compact(missing_attrs)
    )
    states = regions.filter("size(lacks) = 0").select(
        "region", *ATTRIBUTES, "population_as_of"
    )
    incomplete_df = regions.filter("size(lacks) > 0").select("region", "lacks")
    store = Store(register.sparkSession, store_path)
    store.replace_states(states, incomplete_regions=incomplete_df)
    return store.current().read("states", states.schema)


def merge_states(
    states: DataFrame,
    register: DataFrame,
    snapshot_date: str = labels.STATES_SNAPSHOT_DATE,
) -> DataFrame:
    """Merge newer entries and complete new regions into the dimension, adding an ``outcome``."""
    joined_df = states.alias("old").join(
        get_latest_attributes(register).alias("new"), "region", "full"
    )
    merge_exprs = [
        f"if(old.{name} IS NULL OR {name}_as_of > snapshot, new.{name}, old.{name}) AS {name}"
        for name in ATTRIBUTES
    ]
    merged_df = joined_df.withColumn(
        "snapshot", to_date(lit(snapshot_date))
    ).selectExpr(
        "region",
        *merge_exprs,
        "struct(old.code, old.name_en, old.population) AS stored",
    )
    outcome = expr("""CASE
        WHEN stored.code IS NULL THEN 'inserted'
        WHEN stored = struct(code, name_en, population) THEN 'unchanged'
        ELSE 'updated'
    END""")
    return (
        merged_df.na.drop(subset=ATTRIBUTES)
        .withColumn("outcome", outcome)
        .drop("stored")
    )


def upsert_states(store: Store, register: DataFrame) -> DataFrame:
    """Write the result of ``merge_states`` to the store and return each region with its outcome."""
    merged_df = materialize(merge_states(store.states(), register))
    store.replace_states(merged_df.drop("outcome"))
    return merged_df

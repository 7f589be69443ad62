"""Run user-defined indicators from Spark SQL files, with no Python changes required."""

from importlib.resources import files
from pathlib import Path

from pyspark.sql import DataFrame

from wardlens.sources.store import Store


def run_named_query(
    store: Store, name: str, parameters: dict | None = None, folder: str | None = None
) -> DataFrame:
    """Run ``<name>.sql`` from ``folder``, or from the bundled queries, against the store.

    The stored tables are registered as the temp views ``observations`` and ``states``. Named
    parameters (``:name``) are bound rather than interpolated, so values can safely contain quotes.
    """
    query_dir = Path(folder) if folder else files("wardlens.sources") / "named_queries"
    queries = {
        f.name.removesuffix(".sql"): f
        for f in query_dir.iterdir()
        if f.name.endswith(".sql")
    }
    if name not in queries:
        raise LookupError(
            f"Unknown query {name!r}; {query_dir} has: {', '.join(sorted(queries))}"
        )
    store.observations().createOrReplaceTempView("observations")
    store.states().createOrReplaceTempView("states")
    return store.spark.sql(queries[name].read_text(encoding="utf-8"), args=parameters)

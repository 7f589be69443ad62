"""Not-null and unique constraints, checked by aggregation because Parquet enforces neither."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, expr, lit, when

from wardlens.operators.joins import lookup
from wardlens.operators.reshape import stack_rows


class ConstraintError(ValueError):
    """Raised when rows about to be written violate a constraint."""


@dataclass(frozen=True)
class Constraints:
    """A table's constraints. Empty strings are not null, and nulls never count as duplicates."""

    table_name: str
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()

    def report(self, df: DataFrame) -> DataFrame:
        """Return one row per constraint with its violation count, in a single pass over ``df``."""
        violation_counts = self._violations()
        totals_df = df.agg(
            F.count("*").alias("checked_rows"),
            array(*violation_counts.values()).alias("found"),
        )
        report_rows = [
            (self.table_name, *constraint, col("checked_rows"), col("found")[index])
            for index, constraint in enumerate(violation_counts)
        ]
        columns = ["table_name", "rule", "column_name", "checked_rows", "violations"]
        return stack_rows(totals_df, [], columns, report_rows).withColumn(
            "passed", col("violations") == 0
        )

    def enforce(self, df: DataFrame, *extra_aggregates: Column) -> Row:
        """Raise on any violation. Compute and return ``extra_aggregates`` in the same pass."""
        violation_counts = self._violations()
        totals = df.agg(
            array(*violation_counts.values()).alias("found"), *extra_aggregates
        ).first()
        errors = [
            f"{self.table_name}.{column} breaks {rule} in {count} rows"
            for (rule, column), count in zip(violation_counts, totals.found)
            if count
        ]
        if errors:
            raise ConstraintError("; ".join(errors))
        return totals

    def offending_rows(self, df: DataFrame) -> DataFrame:
        """Return each row once per violated constraint, including all rows of a duplicate key."""
        null_columns = array(
            *[when(col(column).isNull(), column) for column in self.required]
        )
        incomplete_df = df.filter(
            " OR ".join(f"{column} IS NULL" for column in self.required)
        )
        violation_dfs = [
            incomplete_df.withColumns(
                {
                    "rule": lit("not_null"),
                    "column_name": explode(array_compact(null_columns)),
                }
            )
        ]
        for column in self.unique:
            duplicate_keys_df = df.groupBy(column).count().filter("count > 1")
            tags = {"rule": lit("unique"), "column_name": lit(column)}
            violation_dfs.append(
                lookup(df, duplicate_keys_df, [column], "left_semi").withColumns(tags)
            )
        return reduce(DataFrame.unionByName, violation_dfs)

    def _violations(self) -> dict[tuple[str, str], Column]:
        null_counts = {
            ("not_null", c): expr(f"count_if({c} IS NULL)") for c in self.required
        }
        duplicate_counts = {
            ("unique", c): expr(f"count({c}) - count(DISTINCT {c})")
            for c in self.unique
        }
        return null_counts | duplicate_counts

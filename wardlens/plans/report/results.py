"""Analysis result files exported for the dashboard and other downstream tools."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wardlens import labels
from wardlens.labels import Measure
from wardlens.plans.indicators import tables
from wardlens.plans.report import findings
from wardlens.runtime.parallel import run_concurrently
from wardlens.runtime.scratch import materialize
from wardlens.sources.exports import csv_writer, json_writer, read_csv, read_json
from wardlens.sources.outputs import OutputFolder
from wardlens.sources.store import Store
from wardlens.sources.versions import Writer

_REGION_NAMES_SCHEMA = "publisher_id bigint, region string, code string, name_en string"
TABLE_SCHEMAS = {
    "national_trends": """publisher_id bigint, year int, hospitals double, beds double,
        cases double, avg_length_of_stay_days double, bed_occupancy_pct double""",
    "capacity_by_state": f"""{_REGION_NAMES_SCHEMA}, population bigint, beds double, icu_beds double,
        utilization_pct double, beds_per_100k double, icu_beds_per_100k double, place bigint""",
    "staffing_by_state": f"""{_REGION_NAMES_SCHEMA}, fte_total double, fte_physicians double,
        fte_nursing double, beds double, nursing_fte_per_bed double, beds_per_nursing_fte double,
        place bigint""",
}


class Analysis:
    """A store's national and regional tables, materialized once and shared by all outputs."""

    def __init__(
        self,
        store: Store,
        year: int = labels.REPORTING_YEAR,
        measures: Mapping[str, Measure] = labels.SUPPLY_MEASURES,
    ):
        observations = store.observations()
        self.states = store.states()
        self.trends, self.supply = run_concurrently(
            store.spark,
            [
                lambda: materialize(tables.national_trends(observations)),
                lambda: materialize(
                    tables.regional_supply(observations, self.states, year, measures)
                ),
            ],
        )

    def result_writers(self) -> dict[str, Writer]:
        """Return CSV writers for the three tables and a JSON writer for the findings.

        Tables are sorted by publisher, then by year or rank (``place``).
        """
        capacity = tables.capacity_by_state(self.supply, self.states)
        staffing = tables.staffing_by_state(self.supply, self.states)
        documents = findings.to_documents(
            findings.all_findings(self.trends, self.supply)
        )
        return {
            "national_trends": csv_writer(self.trends.orderBy("publisher_id", "year")),
            "capacity_by_state": csv_writer(capacity.orderBy("publisher_id", "place")),
            "staffing_by_state": csv_writer(staffing.orderBy("publisher_id", "place")),
            "findings": json_writer(documents),
        }


def read_table(exports: OutputFolder, name: str) -> DataFrame:
    """Read one of the three exported tables, or return an empty DataFrame if it is missing."""
    return read_csv(exports, name, TABLE_SCHEMAS[name])


def read_documents(exports: OutputFolder) -> DataFrame:
    """Read the exported findings documents, or return an empty DataFrame if they are missing."""
    return read_json(exports, "findings", findings.DOCUMENT_SCHEMA)

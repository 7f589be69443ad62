"""Labels and codes of the hospital statistics. Values must match the source data exactly."""

from typing import NamedTuple

REPORTING_YEAR = 2023

# Codes of the published tables.
TREND_TABLE = "23111-01"
WARD_TABLE = "23111-05"
BED_TABLE = "23111-09"
STAFF_TABLE = "23111-12"

# The source has total rows alongside detail rows. Select or exclude totals; never sum them.
NATION = "Deutschland"
ALL_OWNERS = "Krankenhäuser insgesamt"
ALL_WARDS = "Alle Stationen"

# Units. Rows in any unit other than the three level units are derived from level rows.
COUNT_UNIT = "Anzahl"
LEVEL_UNITS = (COUNT_UNIT, "in Tagen", "in Prozent")
CHANGE_UNIT = "Veränderung in Prozent"


class Measure(NamedTuple):
    """A measure's source table code and its label, or all spelling variants of the label."""

    table_code: str
    label: str | tuple[str, ...]


# Indicator columns mapped to their source measures.
TREND_MEASURES = {
    "hospitals": Measure(TREND_TABLE, "Krankenhäuser insgesamt"),
    "beds": Measure(TREND_TABLE, "Krankenhäuser aufgestellte Betten insgesamt"),
    "cases": Measure(TREND_TABLE, "Patientenbewegung Fallzahl"),
    "avg_length_of_stay_days": Measure(
        TREND_TABLE, "Patientenbewegung durchschnittliche Verweildauer"
    ),
    "bed_occupancy_pct": Measure(
        TREND_TABLE, "Patientenbewegung durchschnittliche Bettenauslastung"
    ),
}
SUPPLY_MEASURES = {
    "beds": Measure(BED_TABLE, "Aufgestellte Betten insgesamt"),
    "icu_beds": Measure(BED_TABLE, "Aufgestellte Betten darunter Intensivbetten"),
    "utilization_pct": Measure(BED_TABLE, "Nutzungsgrad der Betten insgesamt"),
    "fte_total": Measure(STAFF_TABLE, "Vollkräfte im Jahresdurchschnitt insgesamt"),
    "fte_physicians": Measure(
        STAFF_TABLE, "Vollkräfte im Jahresdurchschnitt ärztliches Personal"
    ),
    "fte_nursing": Measure(
        STAFF_TABLE,
        "Vollkräfte im Jahresdurchschnitt Nichtärztliches Personal davon Pflegedienst",
    ),
}
PHYSICIANS_ALL_SPELLINGS = Measure(
    STAFF_TABLE,
    (
        "Vollkräfte im Jahresdurchschnitt ärztliches Personal",
        "Vollkräfte im Jahresdurchschnitt Ärztliches Personal",
    ),
)
ADMISSIONS = Measure(BED_TABLE, "Aufnahmen im Berichtsjahr")
BED_DAYS = Measure(TREND_TABLE, "Belegte Bettentage im Berichtsjahr")
WARD_BEDS = Measure(WARD_TABLE, "Betten nach Stationsart")

# Data sheet names start with this prefix. Stripping the tag from the name gives the table code.
DATA_SHEET_PREFIX = "csv-23111-"
DATA_SHEET_TAG = "csv-"

# Observation fields mapped to their sheet column headers.
FIELD_HEADERS = {
    "region": "Gebiet",
    "measure": "Wertmerkmal",
    "year": "Jahr",
    "unit": "Masseinheit",
    "value": "Wert",
    "statistic": "Statistik_Name",
}
DIMENSION_HEADER_PREFIX = "Merkmal_"

# Placeholder symbols that official statistics use instead of a number, mapped to value flags.
PLACEHOLDERS = {
    "-": "nil",
    ".": "unknown",
    "...": "not_available",
    "x": "not_applicable",
    "/": "not_publishable",
}
MISSING = "missing"
UNPARSED = "unparsed"
VALUE_FLAGS = (*PLACEHOLDERS.values(), MISSING, UNPARSED)

# The federal states: label, code, English name and official population on the snapshot date.
STATES_SNAPSHOT_DATE = "2022-12-31"
FEDERAL_STATES = (
    ("Baden-Württemberg", "BW", "Baden-Wuerttemberg", 11280257),
    ("Bayern", "BY", "Bavaria", 13369393),
    ("Berlin", "BE", "Berlin", 3755251),
    ("Brandenburg", "BB", "Brandenburg", 2573135),
    ("Bremen", "HB", "Bremen", 684864),
    ("Hamburg", "HH", "Hamburg", 1892122),
    ("Hessen", "HE", "Hesse", 6391360),
    ("Mecklenburg-Vorpommern", "MV", "Mecklenburg-Vorpommern", 1628378),
    ("Niedersachsen", "NI", "Lower Saxony", 8140242),
    ("Nordrhein-Westfalen", "NW", "North Rhine-Westphalia", 18139116),
    ("Rheinland-Pfalz", "RP", "Rhineland-Palatinate", 4159150),
    ("Saarland", "SL", "Saarland", 992666),
    ("Sachsen", "SN", "Saxony", 4086152),
    ("Sachsen-Anhalt", "ST", "Saxony-Anhalt", 2186643),
    ("Schleswig-Holstein", "SH", "Schleswig-Holstein", 2953270),
    ("Thüringen", "TH", "Thuringia", 2126846),
)

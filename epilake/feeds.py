"""Schemas of the six feeds: key columns, measures and data types."""

from __future__ import annotations

from dataclasses import dataclass

DAY_KEY = ("location_key", "date")

# Deduplication order: for a given key, the record that sorts highest on these columns is the latest.
LINE_ORDER = ("delivery", "line_id")
LINE_ORDER_TYPES = {"delivery": "int", "line_id": "bigint"}

# Equivalent ordering for records identified by their position in a file.
FILE_ORDER_TYPES = {
    "delivery": "int",
    "file_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
}
FILE_ORDER = tuple(FILE_ORDER_TYPES)


@dataclass(frozen=True)
class Feed:
    """A source dataset with one row per location or, if ``dated``, per location and date."""

    name: str
    measures: tuple[str, ...]
    measure_type: str
    dated: bool = True
    lands_as_text: bool = False

    @property
    def keys(self) -> tuple[str, ...]:
        return DAY_KEY if self.dated else ("location_key",)

    @property
    def header(self) -> tuple[str, ...]:
        """Column names declared by the publisher, in source file order."""
        return (*reversed(self.keys), *self.measures)

    @property
    def key_types(self) -> dict[str, str]:
        return {key: "date" if key == "date" else "string" for key in self.keys}

    @property
    def column_types(self) -> dict[str, str]:
        """SQL types of the key and measure columns after cleaning."""
        return self.key_types | dict.fromkeys(self.measures, self.measure_type)


# The measure names below are the publisher's column names, in source file order.

EPIDEMIOLOGY = Feed(
    name="epidemiology",
    measures=(
        "new_confirmed",
        "new_deceased",
        "new_recovered",
        "new_tested",
        "cumulative_confirmed",
        "cumulative_deceased",
        "cumulative_recovered",
        "cumulative_tested",
    ),
    measure_type="bigint",
    lands_as_text=True,
)

HOSPITALIZATIONS = Feed(
    name="hospitalizations",
    measures=(
        "new_hospitalized_patients",
        "cumulative_hospitalized_patients",
        "current_hospitalized_patients",
        "new_intensive_care_patients",
        "cumulative_intensive_care_patients",
        "current_intensive_care_patients",
        "new_ventilator_patients",
        "cumulative_ventilator_patients",
        "current_ventilator_patients",
    ),
    measure_type="bigint",
)

MOBILITY = Feed(
    name="mobility",
    measures=(
        "mobility_retail_and_recreation",
        "mobility_grocery_and_pharmacy",
        "mobility_parks",
        "mobility_transit_stations",
        "mobility_workplaces",
        "mobility_residential",
    ),
    measure_type="double",
)

VACCINE_MANUFACTURERS = ("pfizer", "moderna", "janssen", "sinovac")

OVERALL_VACCINATION_MEASURES = (
    "new_persons_vaccinated",
    "cumulative_persons_vaccinated",
    "new_persons_fully_vaccinated",
    "cumulative_persons_fully_vaccinated",
    "new_vaccine_doses_administered",
    "cumulative_vaccine_doses_administered",
)


def get_manufacturer_column(measure: str, manufacturer: str) -> str:
    """Return a manufacturer's column for ``measure``. Sinovac uses ``total_*`` for running totals."""
    base_name = (
        measure.replace("cumulative_", "total_")
        if manufacturer == "sinovac"
        else measure
    )
    return f"{base_name}_{manufacturer}"


MANUFACTURER_MEASURES = tuple(
    get_manufacturer_column(measure, manufacturer)
    for manufacturer in VACCINE_MANUFACTURERS
    for measure in OVERALL_VACCINATION_MEASURES
)

VACCINATIONS = Feed(
    name="vaccinations",
    measures=OVERALL_VACCINATION_MEASURES + MANUFACTURER_MEASURES,
    measure_type="double",
)

AGE_BANDS = (
    "population_age_00_09",
    "population_age_10_19",
    "population_age_20_29",
    "population_age_30_39",
    "population_age_40_49",
    "population_age_50_59",
    "population_age_60_69",
    "population_age_70_79",
    "population_age_80_and_older",
)

DEMOGRAPHICS = Feed(
    name="demographics",
    measures=(
        "population",
        "population_male",
        "population_female",
        "population_rural",
        "population_urban",
        "population_largest_city",
        "population_clustered",
        "population_density",
        "human_development_index",
        *AGE_BANDS,
    ),
    measure_type="double",
    dated=False,
)

HEALTH = Feed(
    name="health",
    measures=(
        "life_expectancy",
        "smoking_prevalence",
        "diabetes_prevalence",
        "infant_mortality_rate",
        "adult_male_mortality_rate",
        "adult_female_mortality_rate",
        "pollution_mortality_rate",
        "comorbidity_mortality_rate",
        "hospital_beds_per_1000",
        "nurses_per_1000",
        "physicians_per_1000",
        "health_expenditure_usd",
        "out_of_pocket_health_expenditure_usd",
    ),
    measure_type="double",
    dated=False,
)

DATED_FEEDS = (EPIDEMIOLOGY, HOSPITALIZATIONS, MOBILITY, VACCINATIONS)
FEEDS = (*DATED_FEEDS, DEMOGRAPHICS, HEALTH)
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

SILVER_MEASURES = tuple(measure for feed in DATED_FEEDS for measure in feed.measures)
SILVER_COLUMN_TYPES = {
    name: sql_type
    for feed in DATED_FEEDS
    for name, sql_type in feed.column_types.items()
}

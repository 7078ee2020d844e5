"""Entry points for running each analysis and batch job on a directory of tables.

`data_dir` is either a Silver directory or a directory of typed raw tables named `<table>.parquet`, which
are cleaned on read; see `roadledger.tables`. Functions that write output take the destination as an
optional third argument, defaulting to a new directory under `spark.checkpoint.dir`.

To use CSV files or DataFrames as input, or to override a parameter, open a `Register` and call the
underlying function in `roadledger.plans`, `roadledger.models` or `roadledger.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadledger.jobs import bulletin, gold, quarantine, silver
from roadledger.models import forecast, odds, risk
from roadledger.operators.dedupe import dedupe_any
from roadledger.operators.ranking import preview
from roadledger.plans import (
    extracts,
    geography,
    outcomes,
    plausibility,
    quality,
    records,
    reports,
    territories,
    timeline,
)
from roadledger.register import Register
from roadledger.sources.parquet import store_table
from roadledger.sources.workspace import new_output_dir
from roadledger.tables import (
    ACCIDENTS,
    DEPARTMENTS,
    LOCATIONS,
    PEOPLE,
    REVISIONS,
    VEHICLES,
)

# Silver


def silver_accidents(
    spark: SparkSession, data_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Write and return the Silver accidents table, with a derived hour column, partitioned by month."""
    silver_dir = silver_dir or new_output_dir(spark, "silver")
    return silver.write_silver_table(
        Register.open(spark, data_dir), ACCIDENTS, silver_dir
    )


def silver_locations(
    spark: SparkSession, data_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Write and return the Silver locations table, with one row per accident."""
    silver_dir = silver_dir or new_output_dir(spark, "silver")
    return silver.write_silver_table(
        Register.open(spark, data_dir), LOCATIONS, silver_dir
    )


def silver_vehicles(
    spark: SparkSession, data_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Write and return the Silver vehicles table, with one row per accident and vehicle."""
    silver_dir = silver_dir or new_output_dir(spark, "silver")
    return silver.write_silver_table(
        Register.open(spark, data_dir), VEHICLES, silver_dir
    )


def silver_people(
    spark: SparkSession, data_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Write and return the Silver people table, partitioned by severity."""
    silver_dir = silver_dir or new_output_dir(spark, "silver")
    return silver.write_silver_table(Register.open(spark, data_dir), PEOPLE, silver_dir)


def read_killed_people(
    spark: SparkSession, data_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Write the Silver people table partitioned by severity, then read only the fatalities partition."""
    silver_dir = (
        silver_dir
        or Register.open(spark, data_dir).silver_dir
        or new_output_dir(spark, "silver")
    )
    silver_people(spark, data_dir, silver_dir)
    return extracts.killed_people(Register.from_silver(spark, silver_dir))


def fetch_accident_records(
    spark: SparkSession, data_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Look up all rows for accidents where a revision reports a death, building Silver first if the input is raw."""
    register = Register.open(spark, data_dir)
    silver_dir = register.silver_dir or silver_dir or new_output_dir(spark, "silver")
    if register.silver_dir is None:
        silver.build_silver(spark, register, silver_dir)
    accident_ids_df = records.numbers_revised_to_fatal(register.source(REVISIONS))
    return records.accident_records(
        Register.from_silver(spark, silver_dir), accident_ids_df
    )


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Quarantine rows dropped during cleaning, with rejection reasons, and return counts per key."""
    quarantine_dir = quarantine_dir or new_output_dir(spark, "quarantine")
    return quarantine.quarantine_rejected_rows(
        spark, Register.open(spark, data_dir), quarantine_dir
    )


# Gold


def build_gold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all Gold tables to `<output_dir>/gold` and return control totals.

    If the input is raw, bucketed Silver tables are first written to `<output_dir>/silver`.
    """
    output_dir = output_dir or new_output_dir(spark, "layers")
    register = Register.open(spark, data_dir)
    if register.silver_dir is None:
        silver.build_silver(
            spark,
            register,
            f"{output_dir}/silver",
            silver.estimate_bucket_count(register),
        )
        register = Register.from_silver(spark, f"{output_dir}/silver")
    return gold.compute_control_totals(
        gold.build_gold(spark, register, f"{output_dir}/gold")
    )


def severity_by_weather(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Publish the person count, mean severity code and death count per weather condition."""
    return gold.WEATHER.publish(
        Register.open(spark, data_dir), gold_dir or new_output_dir(spark, "gold")
    )


def deaths_by_road_and_light(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Publish deaths by road category and lighting, counting each death once per vehicle in the accident."""
    return gold.ROAD_AND_LIGHT.publish(
        Register.open(spark, data_dir), gold_dir or new_output_dir(spark, "gold")
    )


def department_ranking(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Publish departments ranked by accident count, with deaths and deaths per 100 accidents."""
    return gold.DEPARTMENT_RANKS.publish(
        Register.open(spark, data_dir), gold_dir or new_output_dir(spark, "gold")
    )


def accidents_by_department_and_road(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Publish accident counts by department and road category."""
    return gold.DEPARTMENT_ROADS.publish(
        Register.open(spark, data_dir), gold_dir or new_output_dir(spark, "gold")
    )


def casualties_by_department_and_month(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Publish person and death counts by department and calendar month."""
    return gold.DEPARTMENT_MONTHS.publish(
        Register.open(spark, data_dir), gold_dir or new_output_dir(spark, "gold")
    )


def publish_labelled_report(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the three main reports to one Markdown file with labelled codes, and return the report data."""
    return bulletin.publish_labelled_report(
        Register.open(spark, data_dir),
        path or f"{new_output_dir(spark, 'report')}/report.md",
    )


def accidents_by_department_and_road_broadcast(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Count accidents by department and road category, broadcasting the locations table if it is small enough."""
    return reports.accidents_by_department_and_road(
        Register.open(spark, data_dir), "broadcast"
    )


def accidents_by_department_and_road_sort_merge(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Count accidents by department and road category using a sort-merge join."""
    return reports.accidents_by_department_and_road(
        Register.open(spark, data_dir), "merge"
    )


def headline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total death count and the number of people involved in normal-weather accidents."""
    return reports.headline_counts(Register.open(spark, data_dir))


def deaths_by_road_and_light_per_person(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return deaths by road category and lighting, counting each death once."""
    return reports.deaths_by_road_and_light_per_person(Register.open(spark, data_dir))


def top_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 departments by accident count."""
    return reports.top_departments(Register.open(spark, data_dir))


# Extracts


def preview_raw_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three arbitrary rows from the raw people table."""
    return preview(Register.open(spark, data_dir).source(PEOPLE))


def dedupe_people_any_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw people table without validation, keeping an arbitrary row per accident and person."""
    return dedupe_any(Register.open(spark, data_dir).raw(PEOPLE), PEOPLE.key)


def dedupe_locations_by_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate locations, keeping the road with the highest speed limit for each accident."""
    return extracts.fastest_road_per_accident(Register.open(spark, data_dir))


def join_accidents_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each person to their accident's attributes."""
    return extracts.join_accidents_people(Register.open(spark, data_dir))


def join_accidents_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join accidents to their road attributes, excluding accidents with no location."""
    return extracts.join_accidents_locations(Register.open(spark, data_dir))


def join_four_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all four tables, producing every vehicle-person combination within each accident."""
    return extracts.join_four_tables(Register.open(spark, data_dir))


def accident_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per accident, summarising its road, vehicles and casualties."""
    return extracts.accident_summary(Register.open(spark, data_dir))


def person_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person with accident, road and vehicle attributes."""
    return extracts.person_detail(Register.open(spark, data_dir))


def rank_accidents_by_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accidents by the number of people involved."""
    return extracts.rank_accidents_by_people(Register.open(spark, data_dir))


def sort_accidents_by_time(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export all accidents with a row number, sorted by time within and across files."""
    export_dir = export_dir or new_output_dir(spark, "export")
    sorted_df = extracts.sort_accidents_by_time(Register.open(spark, data_dir))
    return store_table(sorted_df, f"{export_dir}/accidents_by_time")


def stratified_accident_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fatal accidents and a 10% sample of the rest, with sampling weights."""
    return extracts.stratified_accident_sample(Register.open(spark, data_dir))


# Data quality


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's rows before and after cleaning, with dropped rows broken down by reason."""
    return quality.cleaning_audit(Register.open(spark, data_dir))


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the cleaned tables for orphan rows that have no match in a related table."""
    return quality.orphan_audit(Register.open(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often duplicate keys have conflicting values in each column."""
    return quality.duplicate_conflicts(Register.open(spark, data_dir))


def location_choice_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lower and upper bounds on deaths per road category across each accident's candidate roads."""
    return quality.location_choice_bounds(Register.open(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column for nulls, unknown codes and distinct values."""
    return quality.column_profile(Register.open(spark, data_dir))


def implausible_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accidents with an invalid date, time, position or department."""
    register = Register.open(spark, data_dir)
    return plausibility.implausible_accidents(register, register.source(DEPARTMENTS))


def contradictory_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accidents with inconsistent accident, vehicle and person records."""
    return plausibility.contradictory_accidents(Register.open(spark, data_dir))


def department_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest likely corrections for unknown department codes."""
    register = Register.open(spark, data_dir)
    return plausibility.department_code_repairs(register, register.source(DEPARTMENTS))


def approx_distinct_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accident counts by department and year, with subtotals."""
    return quality.approx_distinct_accidents(Register.open(spark, data_dir))


def catch_all_accident_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accident IDs that account for at least 1% of a raw table's rows."""
    return quality.catch_all_accident_numbers(Register.open(spark, data_dir))


# Revisions


# Outcomes


def severity_by_age_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the four severity levels by age band, sex and road user category."""
    return outcomes.severity_by_age_and_sex(Register.open(spark, data_dir))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age quantiles by severity and road user category."""
    return outcomes.age_quantiles(Register.open(spark, data_dir))


def severity_by_vehicle_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise injury severity for occupants and struck pedestrians by vehicle category."""
    return outcomes.severity_by_vehicle_category(Register.open(spark, data_dir))


def collision_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occupants and deaths in two-vehicle accidents by own and opposing vehicle category."""
    return outcomes.collision_matrix(Register.open(spark, data_dir))


def safety_equipment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise deaths and hospitalisations by safety equipment used."""
    return outcomes.safety_equipment_outcomes(Register.open(spark, data_dir))


def deaths_by_speed_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deaths per 100 accidents by road category and speed limit."""
    return outcomes.deaths_by_speed_limit(Register.open(spark, data_dir))


def weather_death_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the odds of death for each weather condition relative to normal weather."""
    return outcomes.weather_death_odds(Register.open(spark, data_dir))


def frequent_fatal_circumstances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent combinations of circumstances in fatal accidents, with a minimum support of 5%."""
    return outcomes.frequent_fatal_circumstances(Register.open(spark, data_dir))


# Territories


def department_ranking_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by accident count per year, with year-over-year changes."""
    return territories.department_ranking_by_year(Register.open(spark, data_dir))


def standardised_deaths_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected deaths per department, standardised by road mix."""
    return territories.standardised_deaths_by_department(Register.open(spark, data_dir))


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly accidents and deaths by department, region and country."""
    register = Register.open(spark, data_dir)
    return territories.regional_rollup(register, register.source(DEPARTMENTS))


def top_communes_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's top five communes by people killed or hospitalised."""
    return territories.top_communes_per_department(Register.open(spark, data_dir))


def street_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank streets by accident count within each commune."""
    return territories.street_ranking(Register.open(spark, data_dir))


# Time series


def accidents_by_weekday_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents and deaths by weekday and hour."""
    return timeline.accidents_by_weekday_and_hour(Register.open(spark, data_dir))


def daily_accidents_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled daily accident counts per department, with rolling seven-day and year-to-date totals."""
    return timeline.daily_accidents_rolling(Register.open(spark, data_dir))


def unusual_accident_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days with anomalously high accident counts compared with the same weekday in recent weeks."""
    return timeline.unusual_accident_days(Register.open(spark, data_dir))


# Geography


def accident_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents and deaths per spatial grid cell, with neighbourhood totals."""
    return geography.accident_density_grid(Register.open(spark, data_dir))


def hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster high-density grid cells into hotspot zones."""
    return geography.hotspot_zones(Register.open(spark, data_dir))


def road_black_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find kilometre markers with a high concentration of accidents."""
    return geography.road_black_spots(Register.open(spark, data_dir))


def probable_duplicate_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accidents within 100 metres and 10 minutes of each other."""
    return geography.probable_duplicate_accidents(Register.open(spark, data_dir))


def duplicate_accident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group probable duplicates into connected components, each with one canonical accident ID."""
    return geography.duplicate_accident_groups(Register.open(spark, data_dir))


# Models


def adjusted_death_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate odds ratios of death for five risk factors, each adjusted for the others."""
    return odds.adjusted_death_odds(Register.open(spark, data_dir))


def severity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict injury severity for each person in 2024 using a model trained on earlier years."""
    return risk.severity_classifier(Register.open(spark, data_dir))


def fatal_accident_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each 2024 accident is fatal using a model trained on earlier years."""
    return risk.fatal_accident_risk(Register.open(spark, data_dir))


def monthly_accident_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly accident counts per department for 2024 from earlier years."""
    return forecast.monthly_accident_forecast(Register.open(spark, data_dir))

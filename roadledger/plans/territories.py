"""Accident rankings and comparisons by street, commune, department and region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.functions.calendar import FIRST_YEAR, LAST_YEAR
from roadledger.functions.text import street_name
from roadledger.operators.ranking import rank_by, rank_many_by, top_n
from roadledger.plans.facts import build_accident_facts
from roadledger.register import Register
from roadledger.sources.workspace import materialize


def department_ranking_by_year(register: Register) -> DataFrame:
    """Rank departments by accident count per year, with the previous rank and year-over-year change."""
    accidents_df = build_accident_facts(
        register, "an", "dep", "nb_tues", having=["nb_victimes"]
    )
    accidents_df = accidents_df.filter(F.col("an").between(FIRST_YEAR, LAST_YEAR))
    ranked_df = rank_by(
        _count_accidents_and_deaths(accidents_df, "an", "dep"),
        "nb_accidents",
        "rang",
        within=["an"],
    )
    previous_year_window = Window.partitionBy("dep").orderBy("an").rangeBetween(-1, -1)
    return ranked_df.withColumns(
        {
            "previous_rang": F.max("rang").over(previous_year_window),
            "accident_change": F.col("nb_accidents")
            - F.max("nb_accidents").over(previous_year_window),
        }
    )


def standardised_deaths_by_department(register: Register) -> DataFrame:
    """Compare observed and expected deaths per department, standardised by road mix.

    Expected deaths apply the national deaths per accident of each stratum (road category, inside or outside
    built-up areas) to the department's accident counts. A `death_ratio` above 1 indicates excess deaths
    that the road mix does not explain.
    """
    accidents_df = build_accident_facts(
        register, "dep", "catr", "agg", "nb_tues", having=["n_locations"]
    )
    stratum_window = Window.partitionBy("catr", "agg")
    national_rate = F.sum("nb_tues").over(stratum_window) / F.sum("nb_accidents").over(
        stratum_window
    )
    strata_df = _count_accidents_and_deaths(accidents_df, "dep", "catr", "agg")
    strata_df = strata_df.withColumn(
        "expected_tues", F.col("nb_accidents") * national_rate
    )
    totals_df = strata_df.groupBy("dep").agg(
        *(F.sum(c).alias(c) for c in ("nb_accidents", "nb_tues", "expected_tues"))
    )
    return totals_df.withColumn("death_ratio", F.try_divide("nb_tues", "expected_tues"))


def regional_rollup(register: Register, departments_df: DataFrame) -> DataFrame:
    """Aggregate yearly accidents, deaths and deaths per million inhabitants by department, region and country.

    An area's population includes departments with no accidents. Accidents in departments missing from
    `departments_df` are excluded.
    """

    def build_geo_level(name: str, area: Column) -> Column:
        return F.struct(
            F.lit(name).alias("geo_level"), area.cast("string").alias("area")
        )

    levels = F.array(
        build_geo_level("dep", F.col("dep")),
        build_geo_level("region", F.col("region")),
        build_geo_level("all", F.lit(None)),
    )
    areas_df = departments_df.select("dep", "population", F.inline(levels))
    areas_df = areas_df.withColumn(
        "population", F.sum("population").over(Window.partitionBy("geo_level", "area"))
    )
    yearly_df = _count_accidents_and_deaths(
        build_accident_facts(register, "an", "dep", "nb_tues"), "an", "dep"
    )
    totals_df = (
        yearly_df.join(areas_df, "dep")
        .groupBy("an", "geo_level", "area")
        .agg(
            F.sum("nb_accidents").alias("nb_accidents"),
            F.sum("nb_tues").alias("nb_tues"),
            F.max("population").alias("population"),
        )
    )
    deaths_per_million = F.when(
        F.col("population") > 0, F.col("nb_tues") * 1e6 / F.col("population")
    )
    return totals_df.withColumn("tues_per_million", deaths_per_million)


def top_communes_per_department(register: Register, n: int = 5) -> DataFrame:
    """Return each department's top `n` communes by people killed or hospitalised, with their share of its total."""
    accidents_df = build_accident_facts(
        register, "dep", "com", "nb_graves", having=["nb_graves"]
    ).dropna()
    communes_df = accidents_df.groupBy("dep", "com").agg(
        F.sum("nb_graves").alias("nb_graves")
    )
    totals_df = communes_df.groupBy("dep").agg(F.sum("nb_graves").alias("dep_graves"))
    top_communes_df = top_n(
        communes_df, [F.desc("nb_graves"), "com"], n, "row_no", within=["dep"]
    )
    share = F.col("nb_graves") / F.col("dep_graves")
    return top_communes_df.join(totals_df, "dep").select(
        "dep", "row_no", "com", "nb_graves", share.alias("dep_share")
    )


def street_ranking(register: Register) -> DataFrame:
    """Rank streets by accident count within each commune, normalising address case and whitespace."""
    addresses_df = register.accidents("com", "adr").filter(F.col("com").isNotNull())
    street = street_name(F.col("adr")).alias("street")
    streets_df = addresses_df.groupBy("com", street).agg(
        F.count("*").alias("nb_accidents")
    )
    ranked_df = rank_many_by(
        materialize(streets_df.dropna(subset="street")),
        "nb_accidents",
        "rang",
        within=["com"],
    )
    return ranked_df.withColumn("rang", F.col("rang").cast("int"))


def _count_accidents_and_deaths(accidents_df: DataFrame, *keys: str) -> DataFrame:
    return accidents_df.groupBy(*keys).agg(
        F.count("*").alias("nb_accidents"), F.sum("nb_tues").alias("nb_tues")
    )

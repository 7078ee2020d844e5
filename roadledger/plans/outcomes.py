"""Injury outcomes by road user, vehicle and accident circumstances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.codes import KILLED, NO_EQUIPMENT, NORMAL_WEATHER, OCCUPANTS, PEDESTRIAN
from roadledger.functions.numbers import total, within
from roadledger.plans.facts import (
    casualty_measures,
    build_accident_facts,
    build_person_facts,
)
from roadledger.register import Register
from roadledger.tables import VEHICLES

_Z_95 = 1.96
_PLAUSIBLE_SPEED_LIMITS = (10, 130)
_EQUIPMENT = ("secu1", "secu2", "secu3")
_AGE_QUANTILES = {"age_p10": 0.1, "age_p50": 0.5, "age_p90": 0.9}
# Sorted alphabetically, as this determines the item order within an itemset.
_CIRCUMSTANCES = ("agg", "atm", "catr", "col", "inter", "lum", "plan", "surf")


def severity_by_age_and_sex(register: Register) -> DataFrame:
    """Count people of each severity by ten-year age band (null if unknown), sex and road user category."""
    age_band = (F.floor(F.col("age") / 10) * 10).cast("int")
    grouped = build_person_facts(register, "age", "sexe", "catu", "grav").groupBy(
        age_band.alias("age_band"), "sexe", "catu"
    )
    return grouped.agg(
        *casualty_measures("nb_indemnes", "nb_tues", "nb_hospitalises", "nb_legers")
    )


def age_quantiles(register: Register) -> DataFrame:
    """Compute the 10th, 50th and 90th age percentiles by severity and road user category.

    There are only 111 possible ages, so a histogram is as compact as a sketch and gives exact quantiles.
    """
    people = build_person_facts(register, "grav", "catu", "age").filter(
        F.col("age").isNotNull()
    )
    window = Window.partitionBy("grav", "catu")
    cumulative_share = F.sum("count").over(window.orderBy("age")) / F.sum("count").over(
        window
    )
    histogram = (
        people.groupBy("grav", "catu", "age")
        .count()
        .withColumn("share", cumulative_share)
    )
    quantiles = [
        F.min(F.when(F.col("share") >= q, F.col("age"))).alias(name)
        for name, q in _AGE_QUANTILES.items()
    ]
    return histogram.groupBy("grav", "catu").agg(
        F.sum("count").alias("n_people"), *quantiles
    )


def severity_by_vehicle_category(register: Register) -> DataFrame:
    """Count occupants, struck pedestrians and the deaths among each by vehicle category."""
    count_cols = (
        "n_occupants",
        "occupants_killed",
        "n_pedestrians",
        "pedestrians_killed",
    )
    sums = (total(name).alias(name) for name in count_cols)
    category_totals = (
        _vehicles_with_people(register)
        .groupBy("catv")
        .agg(F.count("*").alias("n_vehicles"), *sums)
    )
    return category_totals.withColumn(
        "occupant_death_share", F.try_divide("occupants_killed", "n_occupants")
    )


def collision_matrix(register: Register) -> DataFrame:
    """Count occupants and deaths in two-vehicle accidents by own and opposing vehicle category.

    The two vehicles are selected with min and max per accident instead of a self-join, so the cost
    stays linear even for accidents with very many vehicles.
    """
    vehicle = F.struct("catv", "n_occupants", "occupants_killed")
    by_accident = _vehicles_with_people(register).groupBy("num_acc")
    pairs = by_accident.agg(
        F.count("*").alias("n"), F.min(vehicle).alias("a"), F.max(vehicle).alias("b")
    ).filter("n = 2")
    directed_pairs = (
        F.struct(f"{own}.*", F.col(f"{other}.catv").alias("other_catv"))
        for own, other in ("ab", "ba")
    )
    return (
        pairs.select(F.inline(F.array(*directed_pairs)))
        .groupBy("catv", "other_catv")
        .agg(
            F.count("*").alias("n_vehicles"),
            total("n_occupants").alias("n_occupants"),
            total("occupants_killed").alias("nb_tues"),
        )
    )


def safety_equipment_outcomes(register: Register) -> DataFrame:
    """Count occupant deaths and hospitalisations, once for each type of safety equipment used.

    `equipment` is 0 for people reported to have used none, and null if nothing was reported.
    """
    measures = ("nb_victimes", "nb_tues", "nb_hospitalises")
    occupants = register.people("catu", "grav", *_EQUIPMENT).filter(
        F.col("catu").isin(*OCCUPANTS)
    )
    combinations = occupants.groupBy("catu", *_EQUIPMENT).agg(
        *casualty_measures(*measures)
    )
    reported_codes = F.array(*_EQUIPMENT)
    used_codes = F.array_distinct(F.filter(reported_codes, lambda code: code > 0))
    fallback = F.when(F.array_contains(reported_codes, NO_EQUIPMENT), NO_EQUIPMENT)
    exploded = combinations.withColumn(
        "equipment",
        F.explode(
            F.when(F.size(used_codes) > 0, used_codes).otherwise(F.array(fallback))
        ),
    )
    totals = exploded.groupBy("catu", "equipment").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return totals.withColumn(
        "severe_share",
        (F.col("nb_tues") + F.col("nb_hospitalises")) / F.col("nb_victimes"),
    )


def deaths_by_speed_limit(register: Register) -> DataFrame:
    """Compute deaths per 100 accidents by road category and speed limit (null if the limit is implausible)."""
    accidents = build_accident_facts(
        register, "catr", "vma", "nb_tues", having=["n_locations"]
    )
    totals = accidents.groupBy(
        "catr", within(F.col("vma"), *_PLAUSIBLE_SPEED_LIMITS).alias("speed_limit")
    ).agg(
        F.count("*").alias("nb_accidents"),
        F.count_if(F.col("nb_tues") > 0).alias("nb_mortels"),
        F.sum("nb_tues").alias("nb_tues"),
    )
    return totals.withColumn(
        "deaths_per_100", 100 * F.col("nb_tues") / F.col("nb_accidents")
    )


def weather_death_odds(register: Register) -> DataFrame:
    """Compute the odds ratio of death for each weather condition versus normal weather.

    The 95% confidence interval uses Woolf's method. The ratio and interval are null if any cell of the
    2 x 2 contingency table is 0.
    """
    accidents = build_accident_facts(
        register, "atm", "nb_victimes", "nb_tues", having=["nb_victimes"]
    )
    weather_totals = (
        accidents.filter(F.col("atm") >= NORMAL_WEATHER)
        .groupBy("atm")
        .agg(
            F.sum("nb_tues").alias("nb_tues"),
            F.sum(F.col("nb_victimes") - F.col("nb_tues")).alias("nb_survivants"),
        )
    )

    def get_baseline_count(column: str) -> Column:
        return F.max(F.when(F.col("atm") == NORMAL_WEATHER, F.col(column))).over(
            Window.partitionBy()
        )

    outcome_cols = ("nb_tues", "nb_survivants")
    a, b = (F.nullif(name, F.lit(0)) for name in outcome_cols)
    c, d = (F.nullif(get_baseline_count(name), F.lit(0)) for name in outcome_cols)
    odds_ratio = (a / b) / (c / d)
    margin = _Z_95 * F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
    odds_cols = {
        "odds_ratio": odds_ratio,
        "ci_low": odds_ratio * F.exp(-margin),
        "ci_high": odds_ratio * F.exp(margin),
    }
    return weather_totals.withColumns(odds_cols).filter(F.col("atm") > NORMAL_WEATHER)


def frequent_fatal_circumstances(register: Register, min_percent: int = 5) -> DataFrame:
    """Find frequent itemsets of circumstances with at least `min_percent` % support among fatal accidents.

    An accident has at most one value for each of eight circumstances, so level-wise mining is unnecessary.
    Accidents are counted per distinct profile, and each profile is exploded into at most 256 subsets.
    """
    fatal_accidents = build_accident_facts(
        register, *_CIRCUMSTANCES, having=["nb_tues"]
    )
    known_codes = (
        F.when(F.col(name) > 0, F.col(name)).alias(name) for name in _CIRCUMSTANCES
    )
    subsets = profiles = fatal_accidents.groupBy(*known_codes).count()
    for name in _CIRCUMSTANCES:
        value_and_null = F.array_distinct(F.array(F.col(name), F.lit(None)))
        subsets = subsets.withColumn(name, F.explode(value_and_null))
    counts = subsets.groupBy(*_CIRCUMSTANCES).agg(F.sum("count").alias("nb_accidents"))

    items = F.array_compact(
        F.array(*(F.concat(F.lit(f"{name}="), F.col(name)) for name in _CIRCUMSTANCES))
    )
    counts = counts.withColumn("n_fatal", profiles.agg(F.sum("count")).scalar())
    frequent_itemsets = counts.filter(
        100 * F.col("nb_accidents") >= min_percent * F.col("n_fatal")
    )
    return frequent_itemsets.select(
        F.array_join(items, ",").alias("circumstances"),
        F.size(items).alias("n_items"),
        "nb_accidents",
        (F.col("nb_accidents") / F.col("n_fatal")).alias("support"),
    ).filter(F.col("n_items") > 0)


def _vehicles_with_people(register: Register) -> DataFrame:
    """Return every vehicle with its occupant and pedestrian counts, which are null if no people match."""
    is_occupant = F.col("catu").isin(*OCCUPANTS)
    is_pedestrian = F.col("catu") == PEDESTRIAN
    is_killed = F.col("grav") == KILLED
    by_vehicle = register.people("id_vehicule", "catu", "grav").groupBy(*VEHICLES.key)
    counts = by_vehicle.agg(
        F.count_if(is_occupant).alias("n_occupants"),
        F.count_if(is_occupant & is_killed).alias("occupants_killed"),
        F.count_if(is_pedestrian).alias("n_pedestrians"),
        F.count_if(is_pedestrian & is_killed).alias("pedestrians_killed"),
    )
    return register.vehicles("catv").join(counts, list(VEHICLES.key), "left")

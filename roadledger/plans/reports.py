"""The published reports.

All reports aggregate per-accident metrics. Each accepts either a `Register`, reading only the tables it
needs, or the pre-aggregated output of `tally`, which lets all reports share one pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.codes import NORMAL_WEATHER
from roadledger.functions.numbers import rate_per, total
from roadledger.operators.frames import union_all
from roadledger.operators.joins import Strategy
from roadledger.operators.ranking import rank_by, top_n
from roadledger.plans.facts import around_deaths, build_accident_facts
from roadledger.register import Register

Source = Register | DataFrame

_DIMENSIONS = ("dep", "mois", "lum", "atm", "catr")
_MEASURES = ("nb_victimes", "nb_tues", "grav_sum")

# Additive per-accident metrics, each mapped to its input counts and SQL expression.
# A metric is positive if and only if all of its inputs are.
_DERIVED_METRICS = {
    "with_people": (("nb_victimes",), "least(nb_victimes, 1)"),
    "death_vehicle_pairs": (
        ("nb_tues", "n_vehicles", "n_locations"),
        "nb_tues * n_vehicles * n_locations",
    ),
}
_AGGREGATE_COLUMNS = (*_MEASURES, "n_locations", *_DERIVED_METRICS)


def tally(register: Register) -> DataFrame:
    """Pre-aggregate all report metrics by all report dimensions."""
    return (
        _select_facts(register, *_DIMENSIONS, *_AGGREGATE_COLUMNS)
        .groupBy(*_DIMENSIONS)
        .agg(*_sums(*_AGGREGATE_COLUMNS))
    )


def merge_aggregates(
    to_add: Sequence[DataFrame], to_subtract: Sequence[DataFrame] = ()
) -> DataFrame:
    """Sum the `to_add` aggregates, subtract `to_subtract`, and drop groups with no positive metric."""
    negated = (
        df.withColumns({name: -F.col(name) for name in _AGGREGATE_COLUMNS})
        for df in to_subtract
    )
    totals = (
        union_all([*to_add, *negated])
        .groupBy(*_DIMENSIONS)
        .agg(*_sums(*_AGGREGATE_COLUMNS))
    )
    return totals.filter(F.greatest(*_AGGREGATE_COLUMNS) > 0)


def severity_by_weather(source: Source) -> DataFrame:
    """Report people involved, mean severity code and deaths by weather condition.

    `nb_victimes` includes unharmed people. The severity codes are not ordinal, so a
    higher `gravite_moyenne` does not mean worse injuries.
    """
    totals = (
        _select_facts(source, "atm", *_MEASURES, having="nb_victimes")
        .groupBy("atm")
        .agg(*_sums(*_MEASURES))
    )
    mean_severity = F.round(F.col("grav_sum") / F.col("nb_victimes"), 2)
    return totals.select(
        "atm", "nb_victimes", mean_severity.alias("gravite_moyenne"), "nb_tues"
    )


def deaths_by_road_and_light(source: Source) -> DataFrame:
    """Report deaths by road category and lighting, counting each death once per vehicle in the accident.

    This follows the published definition: the number of fatality rows after joining all four tables on
    accident number. The fan-out overstates deaths; `deaths_by_road_and_light_per_person` does not.
    The count is computed as deaths times vehicles, without generating the joined rows.
    """
    source = around_deaths(source) if isinstance(source, Register) else source
    pair_counts = _select_facts(
        source, "catr", "lum", "death_vehicle_pairs", having="death_vehicle_pairs"
    )
    return pair_counts.groupBy("catr", "lum").agg(
        F.sum("death_vehicle_pairs").alias("nb_tues")
    )


def deaths_by_road_and_light_per_person(register: Register) -> DataFrame:
    """Count deaths (once per person) and fatal accidents by road category and lighting."""
    fatal_accidents = build_accident_facts(
        around_deaths(register),
        "catr",
        "lum",
        "nb_tues",
        having=["nb_tues", "n_locations"],
    )
    return fatal_accidents.groupBy("catr", "lum").agg(
        *_sums("nb_tues"), F.count("*").alias("nb_accidents")
    )


def department_ranking(source: Source) -> DataFrame:
    """Rank departments by their number of accidents involving at least one person.

    `taux_mortalite` is deaths per 100 accidents and can exceed 100.
    """
    accidents = _select_facts(
        source, "dep", "with_people", "nb_tues", having="with_people"
    )
    totals = accidents.groupBy("dep").agg(
        F.sum("with_people").alias("nb_accidents"), *_sums("nb_tues")
    )
    fatality_rate = F.round(rate_per(F.col("nb_tues"), F.col("nb_accidents")), 2)
    return rank_by(totals, "nb_accidents", "rang").withColumn(
        "taux_mortalite", fatality_rate
    )


def top_departments(source: Source, n: int = 15) -> DataFrame:
    """Return the top `n` departments with row numbers. Ties at the cutoff do not add rows."""
    top_rows = top_n(department_ranking(source), ["rang", "dep"], n, "row_no")
    return top_rows.select("row_no", "dep", "nb_accidents", "nb_tues", "rang")


def accidents_by_department_and_road(
    source: Source, strategy: Strategy = "auto"
) -> DataFrame:
    """Count accidents that have a location by department and road category.

    `strategy` sets the join strategy for locations and does not affect the result.
    """
    accidents = _select_facts(
        source,
        "dep",
        "catr",
        "n_locations",
        having="n_locations",
        location_join=strategy,
    )
    return accidents.groupBy("dep", "catr").agg(F.sum("n_locations").alias("nb"))


def casualties_by_department_and_month(source: Source) -> DataFrame:
    """Count people involved and deaths by department and calendar month, across all years."""
    accidents = _select_facts(
        source, "dep", "mois", "nb_victimes", "nb_tues", having="nb_victimes"
    )
    return accidents.groupBy("dep", "mois").agg(*_sums("nb_victimes", "nb_tues"))


def headline_counts(source: Source) -> DataFrame:
    """Return one row with total deaths and people involved in normal weather, computed in a single pass."""
    normal_weather_count = F.when(F.col("atm") == NORMAL_WEATHER, F.col("nb_victimes"))
    accidents = _select_facts(
        source, "atm", "nb_victimes", "nb_tues", having="nb_victimes"
    )
    return accidents.agg(
        total("nb_tues").alias("nb_tues"),
        total(normal_weather_count).alias("nb_atm_normale"),
    )


def _select_facts(
    source: Source,
    *names: str,
    having: str | None = None,
    location_join: Strategy = "auto",
) -> DataFrame:
    """Select the named dimensions and metrics, per accident or pre-aggregated, where `having` is positive."""
    if isinstance(source, DataFrame):
        return (source.filter(F.col(having) > 0) if having else source).select(*names)
    positive_cols = _required_facts([having] if having else [])
    accidents = build_accident_facts(
        source,
        *_required_facts(names),
        having=positive_cols,
        location_join=location_join,
    )
    return accidents.selectExpr(
        *(
            (
                f"{_DERIVED_METRICS[name][1]} AS {name}"
                if name in _DERIVED_METRICS
                else name
            )
            for name in names
        )
    )


def _required_facts(names: Sequence[str]) -> list[str]:
    return list(
        dict.fromkeys(
            fact
            for name in names
            for fact in (
                _DERIVED_METRICS[name][0] if name in _DERIVED_METRICS else [name]
            )
        )
    )


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]

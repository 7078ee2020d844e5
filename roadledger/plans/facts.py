"""Fact tables at the two grains used by the analyses: one row per accident and one row per person.

Callers specify the facts they need, and only the tables that supply those facts are read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger import codes
from roadledger.functions.calendar import age_at_accident
from roadledger.operators.bloom import BloomFilter
from roadledger.operators.cleaning import TableSpec
from roadledger.operators.frames import is_auto_broadcast
from roadledger.operators.joins import Strategy, join_on_key
from roadledger.register import Register
from roadledger.tables import ACCIDENTS, LOCATIONS, PEOPLE, VEHICLES

# Maps each casualty measure to the severity codes it includes.
# grav_sum sums the severity codes; the others count people.
CASUALTY_MEASURES = {
    "nb_victimes": codes.SEVERITIES,
    "nb_indemnes": (codes.UNHARMED,),
    "nb_tues": (codes.KILLED,),
    "nb_hospitalises": (codes.HOSPITALISED,),
    "nb_legers": (codes.SLIGHTLY_INJURED,),
    "nb_graves": (codes.KILLED, codes.HOSPITALISED),
    "grav_sum": codes.SEVERITIES,
}

# Maps each per-accident vehicle count to its input column and predicate.
VEHICLE_COUNTS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "n_vehicles": ("num_acc", F.isnotnull),
    "n_bicycles": ("catv", lambda catv: catv.isin(*codes.BICYCLES)),
    "n_motorcycles": ("catv", lambda catv: catv.isin(*codes.MOTORCYCLES)),
    "n_heavy_vehicles": ("catv", lambda catv: catv.isin(*codes.HEAVY_VEHICLES)),
    "n_personal_transporters": (
        "catv",
        lambda catv: catv.isin(*codes.PERSONAL_TRANSPORTERS),
    ),
    "n_hit_obstacle": ("obs", lambda obs: obs > 0),
    "n_hit_pedestrian": ("obsm", lambda obsm: obsm == codes.HIT_PEDESTRIAN),
}


def casualty_measures(*names: str) -> list[Column]:
    """Return aggregate expressions over the people table for the named `CASUALTY_MEASURES`."""
    grav = F.col("grav")
    return [
        (
            F.sum(grav)
            if name == "grav_sum"
            else F.count_if(grav.isin(*CASUALTY_MEASURES[name]))
        ).alias(name)
        for name in names
    ]


def casualties(register: Register, *measures: str) -> DataFrame:
    """Aggregate the casualty measures by accident number, omitting accidents with no matching people.

    Severities that no measure includes are filtered out first. Counting deaths therefore shuffles only
    fatality rows and reads only their Silver partition.
    """
    severities = sorted(
        {severity for name in measures for severity in CASUALTY_MEASURES[name]}
    )
    people = register.people("grav").filter(F.col("grav").isin(severities))
    return people.groupBy("num_acc").agg(*casualty_measures(*measures))


def vehicle_counts(register: Register, *names: str) -> DataFrame:
    """Compute the named `VEHICLE_COUNTS` for each accident number with at least one vehicle."""
    count_specs = {name: VEHICLE_COUNTS[name] for name in names}
    vehicles = register.vehicles(*(column for column, _ in count_specs.values()))
    counts = (
        F.count_if(predicate(F.col(column))).alias(name)
        for name, (column, predicate) in count_specs.items()
    )
    return vehicles.groupBy("num_acc").agg(*counts)


def around_deaths(register: Register) -> Register:
    """Prefilter the register to drop nearly all accident, location and vehicle rows of non-fatal accidents.

    Few accidents are fatal, so a Bloom filter on their numbers removes most rows before the cleaning and
    join shuffles. It is built from the source fatality rows, a superset of the cleaned ones. The filter
    is skipped if the tables are already cleaned and Spark would auto-broadcast the fatality rows.
    """
    fatalities = (
        register.source(PEOPLE).filter(F.col("grav") == codes.KILLED).select("num_acc")
    )
    if register.cleaned and is_auto_broadcast(fatalities):
        return register
    bloom_filter = BloomFilter.of(fatalities, ["num_acc"])
    return register.narrowed(
        lambda spec, df: (
            df if register.cleaned and spec is PEOPLE else bloom_filter.passing(df)
        )
    )


def build_accident_facts(
    register: Register,
    *facts: str,
    having: Sequence[str] = (),
    location_join: Strategy = "auto",
) -> DataFrame:
    """Return one row per cleaned accident, with `num_acc` and the requested facts.

    A fact is an accident column, a location column (null if there is no location), or a count that
    defaults to 0: `n_locations`, one of the `VEHICLE_COUNTS` or one of the `CASUALTY_MEASURES`.
    `having` lists counts that must be positive, which turns their left joins into inner joins.

    Vehicles and people are pre-aggregated to one row per accident, so every join is one-to-one.
    This avoids both fan-out and join skew from catch-all accident numbers.
    """

    def join_facts(
        left: DataFrame,
        right: DataFrame,
        count_cols: list[str],
        strategy: Strategy = "auto",
    ) -> DataFrame:
        positive_cols = [name for name in count_cols if name in having]
        for name in positive_cols:
            right = right.filter(F.col(name) > 0)
        joined = join_on_key(
            left,
            right,
            ["num_acc"],
            "inner" if positive_cols else "left",
            strategy=strategy,
        )
        return joined if positive_cols else joined.fillna(0, count_cols)

    required_facts = list(dict.fromkeys([*facts, *having]))
    df = register.accidents(*_fact_columns(ACCIDENTS, facts))
    for definitions, aggregate in (
        (CASUALTY_MEASURES, casualties),
        (VEHICLE_COUNTS, vehicle_counts),
    ):
        if names := [name for name in required_facts if name in definitions]:
            df = join_facts(df, aggregate(register, *names), names)
    if _fact_columns(LOCATIONS, facts) or "n_locations" in required_facts:
        locations = register.locations(*_fact_columns(LOCATIONS, facts)).withColumn(
            "n_locations", F.lit(1)
        )
        df = join_facts(df, locations, ["n_locations"], location_join)
    return df.select("num_acc", *facts)


def build_person_facts(register: Register, *facts: str) -> DataFrame:
    """Return one row per cleaned person with a matching accident, with the person key and requested facts.

    A fact is a person column, `age`, a column of the person's vehicle (null if there is no vehicle),
    or any fact supported by `build_accident_facts`. Hot accident and vehicle keys are salted to reduce skew.
    """
    input_cols = [name for name in facts if name != "age"] + (
        ["an", "an_nais"] if "age" in facts else []
    )
    input_cols = list(dict.fromkeys(input_cols))
    person_cols = _fact_columns(PEOPLE, input_cols)
    vehicle_cols = [
        name for name in _fact_columns(VEHICLES, input_cols) if name not in person_cols
    ]
    accident_cols = [
        name for name in input_cols if name not in person_cols + vehicle_cols
    ]

    df = register.people(*person_cols, *(["id_vehicule"] if vehicle_cols else []))
    if vehicle_cols:
        hot_keys = register.hot_keys(PEOPLE, *VEHICLES.key)
        df = join_on_key(
            df,
            register.vehicles(*vehicle_cols),
            VEHICLES.key,
            "left",
            left_hot=hot_keys,
        )
    accidents = build_accident_facts(register, *accident_cols)
    df = join_on_key(
        df, accidents, ["num_acc"], left_hot=register.hot_keys(PEOPLE, "num_acc")
    )
    if "age" in facts:
        df = df.withColumn("age", age_at_accident())
    return df.select(*PEOPLE.key, *facts)


def _fact_columns(spec: TableSpec, facts: Sequence[str]) -> list[str]:
    return [
        name for name in facts if name in spec.clean_columns and name not in spec.key
    ]

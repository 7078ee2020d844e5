"""Row-level extracts, comparable in size to their source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.codes import HOSPITALISED, KILLED, SLIGHTLY_INJURED, UNHARMED
from roadledger.operators.dedupe import dedupe_with_counts
from roadledger.operators.joins import HOT_PAIRING_ROWS, Strategy, join_on_key
from roadledger.operators.ranking import number_rows, rank_many_by
from roadledger.plans.facts import casualties, build_accident_facts, build_person_facts
from roadledger.register import Register
from roadledger.tables import LOCATIONS, PEOPLE, VEHICLES

_HASH_RANGE = 2**64


def join_accidents_people(register: Register) -> DataFrame:
    """Join each person to the attributes of their accident."""
    return build_person_facts(
        register, "catu", "grav", "an", "mois", "dep", "lum", "atm"
    )


def join_accidents_locations(
    register: Register, strategy: Strategy = "auto"
) -> DataFrame:
    """Inner-join accidents to their road locations. Both tables grow, so neither is assumed to be small."""
    accidents_df = register.accidents("dep", "com", "lum", "atm")
    return join_on_key(
        accidents_df,
        register.locations("catr", "voie", "surf", "vma"),
        ["num_acc"],
        strategy=strategy,
    )


def join_four_tables(register: Register) -> DataFrame:
    """Return the Cartesian product of vehicles and people within each accident that has a location.

    Accidents with many vehicles, many people or both are salted to mitigate skew.
    """
    accidents_df = register.accidents("dep", "lum").join(
        register.locations("catr"), "num_acc"
    )
    people_df = register.people("id_vehicule", "grav").withColumnRenamed(
        "id_vehicule", "usager_id_vehicule"
    )
    vehicle_hot_keys = register.hot_keys(VEHICLES, "num_acc", hot_rows=HOT_PAIRING_ROWS)
    people_hot_keys = register.hot_keys(PEOPLE, "num_acc", hot_rows=HOT_PAIRING_ROWS)
    vehicles_df = join_on_key(
        register.vehicles("catv"), accidents_df, ["num_acc"], left_hot=vehicle_hot_keys
    )
    pairs_df = join_on_key(
        people_df,
        vehicles_df,
        ["num_acc"],
        left_hot=people_hot_keys,
        right_hot=vehicle_hot_keys,
    )
    return pairs_df.select(
        "num_acc",
        "id_vehicule",
        "id_usager",
        "usager_id_vehicule",
        "dep",
        "lum",
        "catr",
        "catv",
        "grav",
    )


def accident_summary(register: Register) -> DataFrame:
    """Return one row per accident with its road category, vehicle count, casualty counts and worst injury severity."""
    summary_cols = (
        "dep",
        "catr",
        "n_vehicles",
        "nb_victimes",
        "nb_tues",
        "nb_hospitalises",
    )
    worst_severity = (
        F.when(F.col("nb_tues") > 0, KILLED)
        .when(F.col("nb_hospitalises") > 0, HOSPITALISED)
        .when(F.col("nb_legers") > 0, SLIGHTLY_INJURED)
        .when(F.col("nb_victimes") > 0, UNHARMED)
    )
    return build_accident_facts(register, *summary_cols, "nb_legers").select(
        "num_acc", *summary_cols, worst_severity.alias("worst_grav")
    )


def person_detail(register: Register) -> DataFrame:
    """Return one row per person with their age and their accident, road and vehicle attributes."""
    return build_person_facts(
        register, "catu", "grav", "age", "dep", "lum", "atm", "catr", "vma", "catv"
    )


def killed_people(register: Register) -> DataFrame:
    """Return the people killed. On Silver, partition pruning limits the scan to one partition."""
    return register.people("id_vehicule", "catu", "grav", "sexe", "an_nais").filter(
        F.col("grav") == KILLED
    )


def rank_accidents_by_people(register: Register) -> DataFrame:
    """Rank the accident IDs that have person records by the number of people involved."""
    return rank_many_by(
        casualties(register, "nb_victimes", "nb_tues"), "nb_victimes", "rang"
    )


def sort_accidents_by_time(register: Register) -> DataFrame:
    """Sort accidents by date, time string and accident ID, nulls first, and add a row number."""
    sort_cols = ["an", "mois", "jour", "hrmn"]
    numbered_df = number_rows(
        register.accidents(*sort_cols, "dep"), [*sort_cols, "num_acc"], "row_no"
    )
    return numbered_df.select("num_acc", "row_no", *sort_cols, "dep")


def fastest_road_per_accident(register: Register) -> DataFrame:
    """Return each accident's valid raw location with the highest speed limit, and its number of valid locations."""
    locations_df = register.raw(LOCATIONS).filter(LOCATIONS.is_valid())
    return dedupe_with_counts(
        locations_df,
        LOCATIONS.key,
        "n_rows",
        prefer_least=[-F.col("vma").cast("bigint")],
    )


def stratified_accident_sample(
    register: Register, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Sample all fatal accidents with weight 1, and one in `one_in` of the rest with weight `one_in`.

    Sampling uses a hash of the accident ID, so it is deterministic across reruns and task retries.
    """
    is_fatal = F.col("nb_tues") > 0
    is_sampled = (
        F.xxhash64(F.lit(seed), "num_acc")
        < -_HASH_RANGE // 2 + (_HASH_RANGE - 1) // one_in
    )
    sample_df = build_accident_facts(register, "dep", "mois", "nb_tues").filter(
        is_fatal | is_sampled
    )
    weight = F.when(is_fatal, 1).otherwise(one_in)
    return sample_df.select(
        "num_acc", "dep", "mois", is_fatal.alias("fatal"), weight.alias("weight")
    )

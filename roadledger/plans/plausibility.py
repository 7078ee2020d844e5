"""Plausibility and consistency checks on cleaned accidents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger import codes
from roadledger.functions.calendar import accident_date, is_valid_time
from roadledger.functions.geo import is_valid_position
from roadledger.functions.text import department_of_commune, tidy_department
from roadledger.operators.joins import join_on_key
from roadledger.plans.facts import build_accident_facts
from roadledger.register import Register
from roadledger.tables import VEHICLES


def implausible_accidents(register: Register, departments: DataFrame) -> DataFrame:
    """Find accidents with an invalid date, time, position or department. Nulls count as invalid."""
    accidents = register.accidents("an", "mois", "jour", "hrmn", "dep", "lat", "lon")
    dep_lookup = departments.select("dep", F.lit(True).alias("known_dep"))
    checks = {
        "bad_date": accident_date().isNotNull(),
        "bad_time": is_valid_time(F.col("hrmn")),
        "bad_position": is_valid_position(F.col("lat"), F.col("lon")),
        "bad_dep": F.col("known_dep"),
    }
    violations = {name: ~is_valid.eqNullSafe(True) for name, is_valid in checks.items()}
    return _filter_flagged(
        join_on_key(accidents, dep_lookup, ["dep"], "left", strategy="broadcast"),
        violations,
    )


def contradictory_accidents(register: Register) -> DataFrame:
    """Find accidents with inconsistent accident, vehicle and person records.

    `too_few_vehicles`: the collision type requires more vehicles than are listed.
    `nobody_hurt`: everyone is unharmed, although only injury accidents are registered.
    `unstruck_pedestrian`: a pedestrian is listed, but no vehicle hit one.
    `shared_wheel`: a vehicle has more than one driver.

    Missing vehicle or people data is left to `orphan_audit`: a check can only fail if both sides have rows.
    """
    catu = F.col("catu")
    vehicle_flags = (
        register.people("id_vehicule", "catu", "grav")
        .groupBy(*VEHICLES.key)
        .agg(
            F.bool_and(F.col("grav") == codes.UNHARMED).alias("unharmed"),
            F.bool_or(catu == codes.PEDESTRIAN).alias("pedestrian"),
            (
                F.count_if((catu == codes.DRIVER) & F.col("id_vehicule").isNotNull())
                > 1
            ).alias("shared"),
        )
    )
    accident_flags = vehicle_flags.groupBy("num_acc").agg(
        F.bool_and("unharmed").alias("unharmed"),
        F.bool_or("pedestrian").alias("pedestrian"),
        F.bool_or("shared").alias("shared"),
    )
    accidents = build_accident_facts(
        register, "col", "n_vehicles", "n_hit_pedestrian"
    ).join(accident_flags, "num_acc", "left")

    collision_type = F.col("col")
    n_vehicles = F.nullif("n_vehicles", F.lit(0))
    min_vehicles = F.when(collision_type.isin(*codes.TWO_VEHICLE_COLLISIONS), 2)
    min_vehicles = min_vehicles.when(
        collision_type.isin(*codes.MULTI_VEHICLE_COLLISIONS), 3
    )
    violations = {
        "too_few_vehicles": n_vehicles < min_vehicles,
        "nobody_hurt": F.col("unharmed"),
        "unstruck_pedestrian": F.col("pedestrian")
        & n_vehicles.isNotNull()
        & (F.col("n_hit_pedestrian") == 0),
        "shared_wheel": F.col("shared"),
    }
    return _filter_flagged(
        accidents,
        {name: violation.eqNullSafe(True) for name, violation in violations.items()},
    )


def department_code_repairs(register: Register, departments: DataFrame) -> DataFrame:
    """Suggest corrections for department codes that are missing or not in the lookup table.

    The reports do not normalise codes, so `1` and `01` are ranked separately. `repaired_dep` is the
    normalised code if it is in the lookup (`evidence` is `spelling`), else the commune's department if that
    is in the lookup (`commune`), else null. `nb_accidents` counts the accidents a correction would affect.
    """
    dep_lookup = departments.select("dep")
    commune_dep = department_of_commune(F.col("com")).alias("commune")
    unmatched = (
        register.accidents("dep", "com")
        .groupBy("dep", commune_dep)
        .count()
        .join(dep_lookup, "dep", "left_anti")
    )
    candidates = unmatched.join(
        dep_lookup.toDF("by_spelling"),
        tidy_department(F.col("dep")) == F.col("by_spelling"),
        "left",
    )
    candidates = candidates.join(
        dep_lookup.toDF("by_commune"), F.col("commune") == F.col("by_commune"), "left"
    )
    evidence = F.when(F.col("by_spelling").isNotNull(), "spelling").when(
        F.col("by_commune").isNotNull(), "commune"
    )
    repaired_dep = F.coalesce("by_spelling", "by_commune")
    repairs = candidates.groupBy(
        "dep", repaired_dep.alias("repaired_dep"), evidence.alias("evidence")
    )
    return repairs.agg(F.sum("count").alias("nb_accidents"))


def _filter_flagged(accidents: DataFrame, flags: Mapping[str, Column]) -> DataFrame:
    return (
        accidents.withColumns(dict(flags))
        .select("num_acc", *flags)
        .filter(F.greatest(*flags))
    )

"""Spatial analyses: accident density, hotspots, road black spots and duplicate detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.codes import NUMBERED_ROADS
from roadledger.functions.calendar import accident_time, to_minutes
from roadledger.functions.geo import grid_index, is_valid_position
from roadledger.functions.text import kilometre_of
from roadledger.operators.components import connected_components
from roadledger.operators.joins import with_group_totals
from roadledger.operators.proximity import (
    ProximityThreshold,
    cluster_nearby_events,
    find_nearby_pairs,
)
from roadledger.plans.facts import build_accident_facts
from roadledger.register import Register
from roadledger.sources.workspace import materialize

# Two reports within this distance and time probably describe the same accident.
DUPLICATE_THRESHOLD = ProximityThreshold(metres=100, minutes=10)

_NEIGHBOURHOOD_OFFSETS = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]


def accident_density_grid(register: Register) -> DataFrame:
    """Count accidents and deaths per 0.01-degree grid cell, plus accidents in its 3 x 3 neighbourhood.

    Each cell's count is exploded to its neighbours and summed by target cell, which avoids a self-join.
    """
    cells = _aggregate_by_cell(
        build_accident_facts(register, "lat", "lon", "nb_tues"),
        F.sum("nb_tues").alias("nb_tues"),
    )
    exploded = cells.withColumn("to", _explode_neighbour_cells(_NEIGHBOURHOOD_OFFSETS))
    is_centre = F.col("to") == F.col("cell")
    totals = exploded.groupBy("to").agg(
        *(
            F.max(F.when(is_centre, F.col(name))).alias(name)
            for name in ("nb_accidents", "nb_tues")
        ),
        F.sum("nb_accidents").alias("nb_around"),
    )
    return totals.filter(F.col("nb_accidents").isNotNull()).select(
        "to.*", "nb_accidents", "nb_tues", "nb_around"
    )


def hotspot_zones(register: Register, density_factor: int = 2) -> DataFrame:
    """Cluster dense grid cells that share an edge or a corner into zones.

    A cell is dense if its count is at least `density_factor` times the mean of the non-empty cells. Each
    zone is identified by its minimum cell.
    """
    cells = materialize(_aggregate_by_cell(register.accidents("lat", "lon")))
    threshold = cells.agg(
        F.expr(
            f"({density_factor} * sum(nb_accidents) + count(*) - 1) div nullif(count(*), 0)"
        )
    )
    dense_cells = cells.filter(F.col("nb_accidents") >= F.lit(threshold.first()[0]))
    forward_offsets = [offset for offset in _NEIGHBOURHOOD_OFFSETS if offset >= (0, 0)]
    edges = dense_cells.select(
        F.col("cell").alias("a"), _explode_neighbour_cells(forward_offsets).alias("b")
    )
    edges = edges.join(dense_cells.select(F.col("cell").alias("b")), "b", "left_semi")
    zone_cells = materialize(
        dense_cells.join(connected_components(edges).toDF("cell", "zone"), "cell")
    )
    zone_aggs = F.min("cell").alias("least"), F.sum("nb_accidents").alias(
        "zone_accidents"
    )
    zone_cells = with_group_totals(zone_cells, "zone", *zone_aggs)
    zone_id_cols = (F.col(f"least.cell_{axis}").alias(f"zone_{axis}") for axis in "yx")
    return zone_cells.select("cell.*", "nb_accidents", *zone_id_cols, "zone_accidents")


def road_black_spots(register: Register, min_accidents: int = 3) -> DataFrame:
    """Find kilometre markers on numbered roads with at least `min_accidents` accidents within 1 km either way."""
    road_key = ["dep", "catr", "voie"]
    accidents = build_accident_facts(register, *road_key, "pr").filter(
        F.col("catr").isin(*NUMBERED_ROADS)
    )
    markers = accidents.select(
        *road_key, kilometre_of(F.col("pr")).alias("km")
    ).dropna()
    counts = markers.groupBy(*road_key, "km").agg(F.count("*").alias("nb_accidents"))
    nearby_count = F.sum("nb_accidents").over(
        Window.partitionBy(*road_key).orderBy("km").rangeBetween(-1, 1)
    )
    return counts.withColumn("nb_nearby", nearby_count).filter(
        F.col("nb_nearby") >= min_accidents
    )


def probable_duplicate_accidents(
    register: Register, reach: ProximityThreshold = DUPLICATE_THRESHOLD
) -> DataFrame:
    """Find pairs of accidents close enough in time and location to be probable duplicates."""
    return find_nearby_pairs(_accident_events(register), "num_acc", reach)


def duplicate_accident_groups(
    register: Register, reach: ProximityThreshold = DUPLICATE_THRESHOLD
) -> DataFrame:
    """Group probable duplicates transitively, adding each group's size and canonical (minimum) accident number."""
    members = materialize(
        cluster_nearby_events(_accident_events(register), "num_acc", reach)
    )
    groups = with_group_totals(
        members,
        "group",
        F.min("num_acc").alias("group_acc"),
        F.count("*").alias("group_size"),
    )
    return groups.drop("group")


def _filter_valid_coordinates(accidents: DataFrame) -> DataFrame:
    return accidents.filter(is_valid_position(F.col("lat"), F.col("lon")))


def _aggregate_by_cell(accidents: DataFrame, *measures: Column) -> DataFrame:
    cell_cols = {"cell_y": grid_index(F.col("lat")), "cell_x": grid_index(F.col("lon"))}
    cells = (
        _filter_valid_coordinates(accidents)
        .withColumns(cell_cols)
        .groupBy(*cell_cols)
        .agg(F.count("*").alias("nb_accidents"), *measures)
    )
    return cells.withColumn("cell", F.struct(*cell_cols)).drop(*cell_cols)


def _explode_neighbour_cells(offsets: list[tuple[int, int]]) -> Column:
    y, x = F.col("cell.cell_y"), F.col("cell.cell_x")
    return F.explode(
        F.array(
            *(
                F.struct((y + dy).alias("cell_y"), (x + dx).alias("cell_x"))
                for dy, dx in offsets
            )
        )
    )


def _accident_events(register: Register) -> DataFrame:
    accidents = _filter_valid_coordinates(
        register.accidents("an", "mois", "jour", "hrmn", "lat", "lon")
    )
    return accidents.select(
        "num_acc", "lat", "lon", to_minutes(accident_time()).alias("minute")
    ).dropna()

"""Find events that are close in both space and time using equi-joins on a grid.

Events have `lat`, `lon` and `minute` columns. The grid uses Earth-centred (ECEF) coordinates and time, so it
needs no special case for the poles, the date line or midnight.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.functions.geo import EARTH_RADIUS_METRES, to_ecef, great_circle_metres
from roadledger.operators.components import connected_components
from roadledger.operators.frames import union_all
from roadledger.operators.joins import HOT_PAIRING_ROWS, find_hot_keys, join_on_key
from roadledger.sources.workspace import materialize

_SPATIAL_AXES = ("x", "y", "z")
_AXES = ("minute", *_SPATIAL_AXES)
# Cells are joined on flat columns, which Spark sorts much faster than a struct.
_CELL_COLUMNS = [f"cell_{axis}" for axis in _AXES]

# Cell size per axis as a multiple of the threshold. Each event is copied to 1.25 ** 4 = 2.4 cells on average.
_CELL_SIZE_FACTOR = 4
_SPLIT_FACTOR = 4
_TOLERANCE_METRES = 0.0002


@dataclass(frozen=True)
class ProximityThreshold:
    """Maximum distance and time difference for two events to count as nearby."""

    metres: float
    minutes: int

    def along(self, axis: str) -> float:
        return self.metres if axis in _SPATIAL_AXES else self.minutes

    @property
    def chord_metres(self) -> float:
        """The chord length corresponding to a great-circle distance of `metres`."""
        return (
            2 * EARTH_RADIUS_METRES * math.sin(self.metres / (2 * EARTH_RADIUS_METRES))
        )


def find_nearby_pairs(
    events_df: DataFrame, key: str, reach: ProximityThreshold
) -> DataFrame:
    """Return each pair of nearby events once, as `key` < `other_<key>`, with `minutes_apart` and `metres_apart`.

    Only events that share a grid cell are compared, and hot cells are salted across tasks.
    """
    events_df = materialize(events_df.select(key, "lat", "lon", "minute"))
    grid_df = _explode_to_grid_cells(
        _with_cartesian_coordinates(events_df), reach, F.col, F.col
    ).select(*events_df.columns, *_CELL_COLUMNS, "shifted")
    hot_cells = find_hot_keys(grid_df, _CELL_COLUMNS, HOT_PAIRING_ROWS)
    pairs_df = join_on_key(
        grid_df,
        _add_other_prefix(grid_df),
        _CELL_COLUMNS,
        left_hot=hot_cells,
        right_hot=hot_cells,
    )
    minutes = F.abs(F.col("minute") - F.col("other_minute"))
    metres = great_circle_metres(*map(F.col, ("lat", "lon", "other_lat", "other_lon")))
    is_nearby = (minutes <= reach.minutes) & (metres <= reach.metres)
    return pairs_df.filter(
        _is_first_shared_cell() & (F.col(key) < F.col(f"other_{key}")) & is_nearby
    ).select(
        key,
        f"other_{key}",
        minutes.cast("int").alias("minutes_apart"),
        metres.alias("metres_apart"),
    )


def cluster_nearby_events(
    events_df: DataFrame, key: str, reach: ProximityThreshold
) -> DataFrame:
    """Label each connected component of nearby events with a `group`, omitting isolated events.

    Event pairs are not enumerated, because a thousand duplicates of a report would produce half a million.
    Instead, space and time are divided into blocks small enough that all events in a block are nearby, and
    whole blocks are linked. A block has a bounded number of neighbours regardless of its event count.
    """
    points_df = _with_cartesian_coordinates(
        events_df.select(key, "lat", "lon", "minute")
    )
    points_df = materialize(
        points_df.withColumn("block", _box_id(reach, 0)).select(key, "block", *_AXES)
    )
    labels_df = connected_components(_find_linked_blocks(points_df, reach)).toDF(
        "block", "group"
    )
    members_df = join_on_key(
        points_df.select(key, "block"),
        labels_df,
        ["block"],
        left_hot=find_hot_keys(points_df, ["block"]),
    )
    return members_df.select(key, "group")


def _find_linked_blocks(points_df: DataFrame, reach: ProximityThreshold) -> DataFrame:
    """Return the edges (`a`, `b`) between blocks linked by at least one pair of nearby events.

    Bounding boxes resolve most pairs: either their minimum distance exceeds the threshold or their
    maximum distance is within it. The remaining pairs are refined with progressively smaller boxes,
    stopping as soon as one pair of boxes confirms a link.
    """
    blocks_df = _bounding_boxes(points_df, "block")
    grid_df = _explode_to_grid_cells(
        blocks_df,
        reach,
        lambda axis: F.col(f"low_{axis}"),
        lambda axis: F.col(f"high_{axis}"),
    )
    is_same_block = F.col("block") == F.col("other_block")
    is_canonical_pair = (F.col("block") < F.col("other_block")) | (
        is_same_block & (F.least("events", "other_events") > 1)
    )
    candidates_df = grid_df.join(_add_other_prefix(grid_df), _CELL_COLUMNS).filter(
        _is_first_shared_cell() & is_canonical_pair
    )
    candidates_df = candidates_df.withColumns(
        {"box": F.col("block"), "other_box": F.col("other_block")}
    )

    edge_dfs, level = [], 0
    while True:
        is_within_tolerance = (
            _box_side(reach, "x", level) < _TOLERANCE_METRES
            and _box_side(reach, "minute", level) <= 1
        )
        is_linked = (
            is_same_block
            | _is_within_threshold(reach, _max_axis_distance)
            | F.lit(is_within_tolerance)
        )
        evaluated_df = candidates_df.filter(
            _is_within_threshold(reach, _min_axis_distance)
        )
        evaluated_df = materialize(
            evaluated_df.select(
                "block", "other_block", "box", "other_box", is_linked.alias("linked")
            )
        )
        edge_dfs.append(evaluated_df.filter("linked").select("block", "other_block"))
        unresolved_df = evaluated_df.join(
            edge_dfs[-1], ["block", "other_block"], "left_anti"
        ).select("box", "other_box")
        if unresolved_df.isEmpty():
            return union_all(edge_dfs).toDF("a", "b")
        parent_ids_df = unresolved_df.select(
            F.explode(F.array("box", "other_box")).alias("parent")
        )
        remaining_points_df = points_df.withColumn(
            "parent", _box_id(reach, level)
        ).join(parent_ids_df, "parent", "left_semi")
        level += 1
        boxes_df = _bounding_boxes(
            remaining_points_df, "block", "parent", _box_id(reach, level).alias("box")
        )
        parent_pairs_df = unresolved_df.toDF("parent", "other_parent")
        candidates_df = parent_pairs_df.join(boxes_df, "parent").join(
            _add_other_prefix(boxes_df), "other_parent"
        )


def _with_cartesian_coordinates(events_df: DataFrame) -> DataFrame:
    return events_df.withColumns(to_ecef(F.col("lat"), F.col("lon")))


def _explode_to_grid_cells(
    rows: DataFrame,
    reach: ProximityThreshold,
    low: Callable[[str], Column],
    high: Callable[[str], Column],
) -> DataFrame:
    """Replicate each box to every grid cell it overlaps after extending its upper bounds by `reach`.

    Any two boxes within the threshold then share a cell. `shifted` is a bitmask of the axes on which
    a copy lies beyond the cell containing the box's lower corner.
    """
    shifted_mask = F.lit(0)
    for bit, (axis, cell_col) in enumerate(zip(_AXES, _CELL_COLUMNS)):
        cell_size = _CELL_SIZE_FACTOR * max(reach.along(axis), 1)
        first_cell = F.floor(low(axis) / cell_size)
        last_cell = F.floor((high(axis) + reach.along(axis)) / cell_size)
        rows = rows.withColumn(cell_col, F.explode(F.sequence(first_cell, last_cell)))
        shifted_mask += F.when(F.col(cell_col) > first_cell, 1 << bit).otherwise(0)
    return rows.withColumn("shifted", shifted_mask)


def _is_first_shared_cell() -> Column:
    """Return a predicate that is true in exactly one of the cells two boxes share, avoiding a `distinct`."""
    return F.col("shifted").bitwiseAND(F.col("other_shifted")) == 0


def _add_other_prefix(rows: DataFrame) -> DataFrame:
    return rows.withColumnsRenamed(
        {name: f"other_{name}" for name in rows.columns if name not in _CELL_COLUMNS}
    )


def _box_side(reach: ProximityThreshold, axis: str, level: int) -> float:
    """Return the box side length at `level`. Level 0 is the largest at which any two events in a box are nearby."""
    base_side = (
        reach.chord_metres / math.sqrt(len(_SPATIAL_AXES))
        if axis in _SPATIAL_AXES
        else reach.minutes + 1
    )
    return base_side / _SPLIT_FACTOR**level


def _box_id(reach: ProximityThreshold, level: int) -> Column:
    return F.struct(
        *(
            F.floor(F.col(axis) / _box_side(reach, axis, level)).alias(axis)
            for axis in _AXES
        )
    )


def _bounding_boxes(points_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute the bounding box and event count for each group of points."""
    lower_bounds = (F.min(axis).alias(f"low_{axis}") for axis in _AXES)
    upper_bounds = (F.max(axis).alias(f"high_{axis}") for axis in _AXES)
    return points_df.groupBy(*group_cols).agg(
        F.count("*").alias("events"), *lower_bounds, *upper_bounds
    )


def _min_axis_distance(axis: str) -> Column:
    return F.expr(
        f"greatest(low_{axis} - other_high_{axis}, other_low_{axis} - high_{axis}, 0)"
    )


def _max_axis_distance(axis: str) -> Column:
    return F.expr(
        f"greatest(high_{axis} - other_low_{axis}, other_high_{axis} - low_{axis})"
    )


def _is_within_threshold(
    reach: ProximityThreshold, axis_distance: Callable[[str], Column]
) -> Column:
    squared_metres = reduce(
        operator.add, (F.pow(axis_distance(axis), 2) for axis in _SPATIAL_AXES)
    )
    return (axis_distance("minute") <= reach.minutes) & (
        squared_metres <= reach.chord_metres**2
    )

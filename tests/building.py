"""Builders for small test inputs. Each row is a dict, and omitted columns are null.

All accidents, people and addresses here are synthetic, and many are deliberately malformed.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from roadledger import Register
from roadledger.operators.cleaning import TableSpec
from roadledger.sources.parquet import to_ddl_schema
from roadledger.tables import (
    ACCIDENTS,
    DEPARTMENTS,
    LOCATIONS,
    PEOPLE,
    REGISTER_TABLES,
    REVISIONS,
    VEHICLES,
)

Rows = Sequence[Mapping[str, object]]

ALL_TABLES = (*REGISTER_TABLES, REVISIONS, DEPARTMENTS)
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones.
CLUSTER_PLAN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_rows(column_names: str, *values: Sequence[object]) -> list[dict]:
    """Build row dicts from space-separated column names and one tuple per row."""
    return [dict(zip(column_names.split(), row, strict=True)) for row in values]


def make_arrow_table(columns: Mapping[str, str], rows: Rows) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()]),
    )


def make_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Rows | Sequence[tuple]
) -> DataFrame:
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        make_arrow_table(columns, row_dicts), to_ddl_schema(columns)
    )


def make_register(spark: SparkSession, **tables: Rows) -> Register:
    frames = {
        spec.name: make_df(spark, spec.columns, tables.get(spec.name, ()))
        for spec in ALL_TABLES
    }
    return Register.from_frames(frames)


def write_tables(output_dir: Path, **tables: Rows) -> str:
    """Write the typed raw tables as Parquet and return the directory. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for spec in ALL_TABLES:
        pq.write_table(
            make_arrow_table(spec.columns, tables.get(spec.name, ())),
            output_dir / f"{spec.name}.parquet",
        )
    return str(output_dir)


def write_csv(path: Path, spec: TableSpec, rows: Rows) -> str:
    def format_field(value: object) -> str:
        return "" if value is None else f'"{value}"'

    lines = [
        ";".join(spec.columns),
        *(
            ";".join(format_field(row.get(name)) for name in spec.columns)
            for row in rows
        ),
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def make_edge_case_tables(seed: int, accidents: int = 400) -> dict[str, list[dict]]:
    """Generate low-cardinality tables with duplicate keys, tied rows and every kind of invalid value.

    The keys are skewed: one accident number has a third of the people, and one person a third of the revisions.
    """
    rng = random.Random(seed)
    accident_ids = [f"A{i}" for i in range(accidents)] + [
        "",
        " A1",
        "a1",
        "é",
        "\N{GRINNING FACE}",
        "Ａ",
    ]
    common_values = {
        "num_acc": accident_ids,
        "jour": [1, 1, 8, 15, 22, 29, 31],
        "mois": [1, 2, 2, 3, 12],
        "an": [2020, 2022, 2023, 2024, 2024],
        "hrmn": ["00:00", "00:05", "00:10", "00:11", "01:10", "23:55"],
        "dep": ["01", "2A", "75", "75", "75"],
        "com": ["01001", "75001", "75001", "75002"],
        "adr": [
            "12 rue  haute",
            "RUE HAUTE ",
            "rue\xa0haute",
            "3 4 Allée d'Été",
            "12",
            "12bis Quai; Sud",
            " ",
        ],
        "lat": [48.85, 48.85, 48.8504, 48.8511, 48.86, 48.87, 45.0, 89.9999, -0.005],
        "lon": [2.35, 2.35, 2.3506, 2.36, 179.9997, -179.9997, 0.0],
        "voie": ["7", "7", " 7", "N7"],
        "pr": ["1", "2", "02", "3", "5"],
        "vma": [9, 10, 50, 130, 131],
        "id_vehicule": ["V1", "V1", "V2", "V\xa03"],
        "id_usager": [f"U{i}" for i in range(6)],
        "catv": [1, 7, 7, 33],
        "grav": [1, 2, 3, 4],
        "an_nais": [1912, 1914, 1950, 1990, 2020, 2024, 2071],
        "op": ["U", "U", "U", "D"],
        "revised_at": [
            datetime(2024, 12, 31, 23, 58) + timedelta(seconds=20 * i)
            for i in range(24)
        ],
    }
    edge_values_by_column = {
        "jour": [0, 30, 32],
        "mois": [0, 13],
        "an": [24, 1999, 2100, 0],
        "hrmn": "7:45|0745|07h45|xx:45|24:00|:45| 07:45|07:45:10|-3:00|+7 :1|\t8:00|07:45\n".split(
            "|"
        ),
        "dep": ["1", "2a", " 75", "99"],
        "lat": [0.0, -0.0, 90.5, float("nan"), float("inf")],
        "lon": [-0.0, 180.5, float("nan"), -1e30],
        "pr": ["(1)", " -1", "1234567", "1\n", "٣"],
        "op": ["X", "u"],
    }
    edge_values_by_type = {
        "int": [-1, 0, 5, INT_MIN, INT_MAX],
        "string": ["", " -1", "-1"],
    }

    def generate_value(name: str, dtype: str) -> object:
        roll = rng.random()
        if roll < 0.04:
            return None
        if roll < 0.12 and (
            choices := edge_values_by_column.get(name, [])
            + edge_values_by_type.get(dtype, [])
        ):
            return rng.choice(choices)
        return rng.choice(
            common_values.get(name) or ([1, 1, 2, 3] if dtype == "int" else ["x", "y"])
        )

    def generate_rows(spec: TableSpec, size: int) -> list[dict]:
        rows = [
            {name: generate_value(name, dtype) for name, dtype in spec.columns.items()}
            for _ in range(size)
        ]
        for row in rng.sample(rows, size // 4):
            changed_column = rng.choice(spec.value_columns)
            rows.append(
                {
                    **row,
                    changed_column: generate_value(
                        changed_column, spec.columns[changed_column]
                    ),
                }
            )
        return rows

    tables = {
        spec.name: generate_rows(spec, 2 * accidents)
        for spec in (ACCIDENTS, LOCATIONS, VEHICLES)
    }
    people = generate_rows(PEOPLE, 4 * accidents)
    revisions = generate_rows(REVISIONS, 2 * accidents)
    for row in people[::3]:
        row.update(
            num_acc="A0", id_usager=rng.choice([None, f"U{rng.randrange(accidents)}"])
        )
    for row in revisions[::3]:
        row.update(num_acc="A0", id_usager=None)
    for row, revision_id in zip(revisions, rng.sample(range(10**6), len(revisions))):
        row["revision_id"] = revision_id
    tables[ACCIDENTS.name].append(
        {"num_acc": "A0", "jour": 1, "mois": 1, "an": 2022, "dep": "75", "atm": 2}
    )
    tables.update({PEOPLE.name: people, REVISIONS.name: revisions})
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
    tables[DEPARTMENTS.name] = make_rows(
        "dep region population",
        ("01", "R1", 600_000),
        ("02", "R1", 500_000),
        ("2A", None, None),
        ("75", "R2", 2_000_000),
        ("99", "R3", 0),
    )
    return tables


def make_example_tables() -> dict[str, list[dict]]:
    """Build four tables small enough to calculate every report by hand."""
    return {
        ACCIDENTS.name: make_rows(
            "num_acc jour mois hrmn lum dep atm",
            ("A1", 5, 1, "07:45", 1, "75", 1),
            ("A1", 5, 1, "07:45", 1, "75", 1),
            ("A2", 31, 2, "23:10", 3, "75", 2),  # 31 February passes validation
            (
                "A3",
                0,
                12,
                "00:05",
                1,
                "2A",
                1,
            ),  # invalid; deduplication must not pick it over the next row
            ("A3", 1, 12, "00:05", 1, "2A", 1),
            ("A4", 9, 12, "xx:10", 1, "2A", None),
            ("A5", 2, 3, "12:00", 1, "01", 2),  # no vehicle
            ("A6", 2, 3, "25:00", 1, "01", 1),  # no valid person and no location
            ("A7", 2, 13, "12:00", 1, "75", 1),
            ("A8", None, 3, "12:00", 1, "75", 1),
            (None, 2, 3, "12:00", 1, "75", 1),
        ),
        LOCATIONS.name: make_rows(
            "num_acc catr",
            *[
                ("A1", 4),
                ("A1", 3),
                ("A2", 3),
                ("A3", 4),
                ("A4", 4),
                ("A5", 3),
                (None, 1),
            ],
        ),
        VEHICLES.name: make_rows(
            "num_acc id_vehicule",
            *[
                ("A1", "V1"),
                ("A1", "V2"),
                ("A1", "V2"),
                ("A2", "V1"),
                ("A3", "V1"),
                ("A4", "V1"),
                (None, "V1"),
            ],
        ),
        PEOPLE.name: make_rows(
            "num_acc id_usager id_vehicule grav",
            ("A1", "U1", "V1", 2),
            ("A1", "U2", "V2", 1),
            ("A1", "U2", "V2", 1),
            ("A2", "U1", "V1", 2),
            ("A3", "U1", "V1", 4),
            ("A4", None, "V1", 3),  # null IDs deduplicate to one person
            ("A4", None, "V1", 4),
            ("A5", "U1", "V1", 2),
            ("A5", "U2", "V1", 2),
            ("A6", "U1", "V1", -1),
            ("A6", "U2", "V1", None),
            ("A7", "U1", "V1", 2),  # valid, but references an invalid accident
            (None, "U1", "V1", 2),
        ),
    }

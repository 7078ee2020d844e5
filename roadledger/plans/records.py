"""Record lookup by accident number across all register tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.codes import KILLED, UPDATE
from roadledger.operators.cleaning import TableSpec
from roadledger.operators.frames import union_all
from roadledger.register import Register
from roadledger.sources.workspace import materialize
from roadledger.tables import MAIN_CODES, REGISTER_TABLES

# DuckDB query for the records of `numbers_revised_to_fatal`, using the cleaned tables in `roadledger.statements`.
RECORDS_REVISED_TO_FATAL = """
SELECT num_acc, table_name, child_id, code, record::VARCHAR AS record
FROM (SELECT DISTINCT num_acc FROM usagers_revisions WHERE op = 'U' AND grav = 2 AND num_acc IS NOT NULL)
LEFT JOIN (
    SELECT num_acc, 'caract' AS table_name, NULL AS child_id, atm AS code, to_json(t) AS record FROM accidents t
    UNION ALL SELECT num_acc, 'lieux', NULL, catr, to_json(t) FROM locations t
    UNION ALL SELECT num_acc, 'vehicules', id_vehicule, catv, to_json(t) FROM vehicles t
    UNION ALL SELECT num_acc, 'usagers', id_usager, grav, to_json(t) FROM people t
) USING (num_acc)
"""


def accident_records(register: Register, accident_numbers: DataFrame) -> DataFrame:
    """Return the rows of all four tables whose `num_acc` is in `accident_numbers`, which can be any size.

    Each row has its `table_name`, `child_id` (vehicle or person ID), main `code` and full `record` as JSON.
    Accident numbers are deduplicated, and an unmatched number yields one row with nulls in these columns.
    Silver files are skipped unless their key range contains a requested number.
    """
    lookup_keys = materialize(accident_numbers.select("num_acc").dropna().distinct())
    filtered_register = register.of_accidents(lookup_keys)

    def select_records(spec: TableSpec) -> DataFrame:
        code = F.col(MAIN_CODES[spec]).alias("code")
        record = F.to_json(F.struct(*spec.columns)).alias("record")
        return filtered_register.table(spec).select(*spec.row_names(), code, record)

    matched = union_all(map(select_records, REGISTER_TABLES))
    return union_all(
        [
            lookup_keys.join(
                matched.select("num_acc").distinct(), "num_acc", "left_anti"
            ),
            matched,
        ]
    )


def numbers_revised_to_fatal(revisions: DataFrame) -> DataFrame:
    """Return the `num_acc` of every update that marks a person as killed, including superseded updates."""
    return revisions.filter((F.col("op") == UPDATE) & (F.col("grav") == KILLED)).select(
        "num_acc"
    )

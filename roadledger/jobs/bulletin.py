"""Render the three main reports as one Markdown document, with labels next to the codes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.codes import LABELS
from roadledger.jobs.gold import (
    DEPARTMENT_RANKS,
    ROAD_AND_LIGHT,
    WEATHER,
    GoldTable,
    unpivot_report,
)
from roadledger.operators.frames import union_all
from roadledger.plans.reports import tally
from roadledger.register import Register
from roadledger.sources.files import write_lines
from roadledger.sources.workspace import materialize

Labels = Mapping[str, Mapping[object, str]]

_TITLES = {
    WEATHER: "Severity by weather",
    ROAD_AND_LIGHT: "Deaths by road category and light",
    DEPARTMENT_RANKS: "Departments by accidents",
}


def publish_labelled_report(
    register: Register, path: str, labels: Labels = LABELS
) -> DataFrame:
    """Write the reports as Markdown tables to the file `path` and return their labelled metrics.

    `labels` holds a code-to-label mapping for each coded column. Rows with unmapped codes are kept without a label.
    """
    aggregate_df = materialize(tally(register))
    report_dfs = {table: table.report(aggregate_df) for table in _TITLES}
    lines = (
        line
        for table, report_df in report_dfs.items()
        for line in _render_section(table, report_df, labels)
    )
    write_lines(aggregate_df.sparkSession, path, lines)

    def unpivot_with_labels(table: GoldTable, report_df: DataFrame) -> DataFrame:
        label_cols = [
            _lookup_label(f"key_{i}", labels.get(key, {}))
            for i, key in enumerate([*table.key, None][:2], 1)
        ]
        metrics_df = unpivot_report(table.report.__name__, report_df, table.key)
        return metrics_df.select(
            "report",
            "key_1",
            "key_2",
            label_cols[0].alias("label_1"),
            label_cols[1].alias("label_2"),
            "measure",
            "value",
        )

    return union_all(
        unpivot_with_labels(table, report_df) for table, report_df in report_dfs.items()
    )


def _lookup_label(code_col: str, labels_by_code: Mapping[object, str]) -> Column:
    map_args = [
        F.lit(text)
        for code, label in labels_by_code.items()
        for text in (str(code), label)
    ]
    return (
        F.try_element_at(F.create_map(*map_args), F.col(code_col).cast("string"))
        if map_args
        else F.lit(None).cast("string")
    )


def _render_section(
    table: GoldTable, report_df: DataFrame, labels: Labels
) -> list[str]:
    """Render a report as Markdown lines. With one row per code or code pair, it is safe to collect to the driver."""

    def format_cell(col_name: str) -> Column:
        text = F.concat_ws(
            " ",
            F.col(col_name).cast("string"),
            _lookup_label(col_name, labels.get(col_name, {})),
        )
        return F.regexp_replace(text, r"[|\r\n]", " ")

    table_rows = [
        report_df.columns,
        ["---"] * len(report_df.columns),
        *table.in_order(report_df)
        .select(*map(format_cell, report_df.columns))
        .collect(),
    ]
    return [
        f"## {_TITLES[table]}",
        "",
        *(f"| {' | '.join(row)} |" for row in table_rows),
        "",
    ]

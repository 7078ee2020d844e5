"""Write-audit-publish for Silver: validate a new load against the current one before committing it.

A load can lose data silently: a year's files are missing, a file is truncated, or the delimiter has changed
and every row is dropped. Without this check, the only symptom would be fewer deaths in the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.codes import KILLED
from roadledger.functions.numbers import total
from roadledger.jobs.silver import build_silver
from roadledger.operators.frames import union_all
from roadledger.register import Register
from roadledger.sources.commits import TableFolder
from roadledger.sources.workspace import materialize
from roadledger.tables import REGISTER_TABLES

# Relative and absolute tolerances for a drop in a metric, since corrections can lower counts. The larger applies.
MOST_LOSS, FEW_ROWS = 0.05, 10

_MEASURES = ("accidents", "locations", "vehicles", "people", "deaths")


class LoadRefused(RuntimeError):
    """Raised when a load fails its audit and is not committed. `findings` holds the `compare_loads` result."""

    def __init__(self, findings: DataFrame, n_violations: int) -> None:
        super().__init__(
            f"the load was refused, as {n_violations} yearly figures fell too far; Silver is unchanged"
        )
        self.findings = findings


def load_with_audit(
    spark: SparkSession,
    raw: Register,
    silver_dir: str,
    most_loss: float = MOST_LOSS,
    few_rows: int = FEW_ROWS,
    buckets: int | None = None,
) -> DataFrame:
    """Run `build_silver` and return the audit findings, or raise `LoadRefused` if a drop exceeds tolerance.

    The audit runs on the staged tables, so the raw files are still read only once and the audited rows are
    exactly the rows that are committed. If any of the four tables is missing from `silver_dir`, there is
    no baseline and any load is accepted.
    """
    folder, findings_df = TableFolder(spark, silver_dir), None
    baseline = (
        Register.from_silver(spark, silver_dir)
        if all(map(folder.holds, REGISTER_TABLES))
        else None
    )

    def validate_load(candidate: Register) -> None:
        nonlocal findings_df
        findings_df = materialize(
            compare_loads(baseline, candidate, most_loss, few_rows)
        )
        if n_violations := findings_df.filter("fell_too_far").count():
            raise LoadRefused(findings_df, n_violations)

    build_silver(spark, raw, silver_dir, buckets, audit=validate_load)
    return findings_df


def compare_loads(
    baseline: Register | None,
    candidate: Register,
    most_loss: float = MOST_LOSS,
    few_rows: int = FEW_ROWS,
) -> DataFrame:
    """Compare the yearly metrics of the baseline (`n_stored`) and candidate (`n_offered`) loads.

    `fell_too_far` flags drops that exceed both the fraction `most_loss` and the count `few_rows`. Years are
    compared separately so that a new year cannot mask a missing one.
    """
    metric_dfs = [
        compute_yearly_metrics(candidate).select(
            "an", "measure", F.lit(0).alias("n_stored"), F.col("n").alias("n_offered")
        )
    ]
    if baseline is not None:
        metric_dfs.append(
            compute_yearly_metrics(baseline).withColumnRenamed("n", "n_stored")
        )
    comparison_df = (
        union_all(metric_dfs)
        .groupBy("an", "measure")
        .agg(*(total(name).alias(name) for name in ("n_stored", "n_offered")))
    )
    tolerance = F.greatest(most_loss * F.col("n_stored"), F.lit(few_rows))
    return comparison_df.withColumn(
        "fell_too_far", F.col("n_stored") - F.col("n_offered") > tolerance
    )


def compute_yearly_metrics(register: Register) -> DataFrame:
    """Return the count `n` of each `measure` (rows per table, and deaths) for each year `an`.

    Orphan rows, and rows whose accident has no year in 2000-2099, are counted under a null year. The tables are
    unioned and aggregated per accident rather than joined, so a skewed placeholder ID is reduced map-side.
    """
    one = F.lit(1)
    year = F.when(F.col("an").between(2000, 2099), F.col("an")).alias("an")
    death_flag = (F.col("grav") == KILLED).cast("int").alias("deaths")
    combined_df = union_all(
        [
            register.accidents("an").select("num_acc", year, one.alias("accidents")),
            register.locations().select("num_acc", one.alias("locations")),
            register.vehicles().select("num_acc", one.alias("vehicles")),
            register.people("grav").select("num_acc", one.alias("people"), death_flag),
        ]
    )
    sum_exprs = [total(name).alias(name) for name in _MEASURES]
    per_accident_df = combined_df.groupBy("num_acc").agg(
        F.max("an").alias("an"), *sum_exprs
    )
    return (
        per_accident_df.groupBy("an")
        .agg(*sum_exprs)
        .unpivot("an", list(_MEASURES), "measure", "n")
    )

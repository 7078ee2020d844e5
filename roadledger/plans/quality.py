"""Data quality checks on a load: profiling, rows dropped by cleaning, and referential integrity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadledger.codes import NOT_SPECIFIED
from roadledger.functions.numbers import total
from roadledger.operators.cleaning import TableSpec, find_duplicate_candidates
from roadledger.operators.frames import create_literal_df, run_concurrently, union_all
from roadledger.plans.facts import build_accident_facts
from roadledger.register import CSV_PATTERN, Register, csv_glob
from roadledger.sources.delimited import LENIENT, STRICT, Dialect, scan_fields
from roadledger.sources.sizing import bounded_plans
from roadledger.sources.workspace import materialize
from roadledger.tables import (
    ACCIDENTS,
    LOCATIONS,
    NULL_KEY,
    PEOPLE,
    REGISTER_TABLES,
    VEHICLES,
)

_ORPHAN_CHECKS = (
    (LOCATIONS, ACCIDENTS),
    (VEHICLES, ACCIDENTS),
    (PEOPLE, ACCIDENTS),
    (ACCIDENTS, LOCATIONS),
    (ACCIDENTS, VEHICLES),
    (ACCIDENTS, PEOPLE),
)

# `_PROFILE_SLOTS` maps each SQL type to the column that holds its values in the unpivoted profile rows.
_SKETCH_GROUPS = 1024
_PROFILE_SLOTS = {"int": "whole", "float": "real", "string": "text"}


def cleaning_audit(register: Register) -> DataFrame:
    """Count each table's rows before and after cleaning, with dropped rows broken down by reason."""

    def audit_table(spec: TableSpec) -> DataFrame:
        # Null out the keys of rejected rows so they aggregate to one row per reason before the shuffle.
        keys = [F.when(spec.is_valid(), F.col(name)).alias(name) for name in spec.key]
        key_counts = (
            register.raw(spec)
            .groupBy(spec.rejection_reason().alias("reason"), *keys)
            .count()
        )
        reason = F.col("reason")
        row_count = F.col("count")
        return key_counts.agg(
            F.lit(spec.name).alias("table_name"),
            total(row_count).alias("raw_rows"),
            total(F.when(reason == NULL_KEY, row_count)).alias("null_key_rows"),
            total(F.when(reason != NULL_KEY, row_count)).alias("invalid_rows"),
            total(F.when(reason.isNull(), row_count - 1)).alias("duplicate_rows"),
            F.count_if(reason.isNull()).alias("clean_rows"),
        )

    audits = union_all(map(audit_table, REGISTER_TABLES))
    return audits.withColumn("dropped_rows", F.col("raw_rows") - F.col("clean_rows"))


def orphan_audit(register: Register) -> DataFrame:
    """Count the cleaned rows that an inner join would silently drop, for seven table relationships.

    Instead of running seven anti joins, the tables are unioned and aggregated by vehicle, then by accident.
    The result is computed eagerly, in tasks of bounded size.
    """

    def read_with_indicator(spec: TableSpec, *columns: str) -> DataFrame:
        return register.table(spec, columns).withColumn(spec.name, F.lit(1))

    def sum_columns(*names: str) -> list[Column]:
        return [total(name).alias(name) for name in names]

    by_vehicle = union_all(
        [read_with_indicator(VEHICLES), read_with_indicator(PEOPLE, "id_vehicule")]
    ).groupBy(*VEHICLES.key)
    no_vehicle = F.col("id_vehicule").isNull() | (F.col(VEHICLES.name) == 0)
    vehicle_totals = by_vehicle.agg(*sum_columns(VEHICLES.name, PEOPLE.name))
    vehicle_totals = vehicle_totals.withColumn(
        "stranded", F.when(no_vehicle, F.col(PEOPLE.name))
    )
    by_accident = union_all(
        [read_with_indicator(ACCIDENTS), read_with_indicator(LOCATIONS), vehicle_totals]
    ).groupBy("num_acc")
    accident_totals = by_accident.agg(
        *sum_columns(*(spec.name for spec in REGISTER_TABLES), "stranded")
    )

    def build_check(
        table: TableSpec, referenced: TableSpec, orphan_count: Column
    ) -> Column:
        return F.struct(
            F.lit(f"{table.name}_without_{referenced.name}").alias("check_name"),
            total(table.name).alias("n_checked"),
            total(orphan_count).alias("n_failed"),
        )

    checks = [
        build_check(table, ref, F.when(F.col(ref.name) == 0, F.col(table.name)))
        for table, ref in _ORPHAN_CHECKS
    ]
    checks.append(build_check(PEOPLE, VEHICLES, F.col("stranded")))
    with bounded_plans(
        accident_totals.sparkSession, *map(register.source, REGISTER_TABLES)
    ):
        return materialize(
            accident_totals.agg(F.array(*checks).alias("checks")).select(
                F.inline("checks")
            )
        )


def duplicate_conflicts(register: Register) -> DataFrame:
    """Count duplicate keys with conflicting values in each column, to show what deduplication discards."""

    def count_conflicts(spec: TableSpec) -> DataFrame:
        columns = spec.value_columns
        conflict_flags = [
            F.expr(
                f"min(`{name}`) != max(`{name}`) OR count(`{name}`) BETWEEN 1 AND count(*) - 1 AS `{name}`"
            )
            for name in columns
        ]
        by_key = find_duplicate_candidates(register.raw(spec), spec).groupBy(*spec.key)
        duplicate_keys = by_key.agg(
            F.count("*").alias("_rows"), *conflict_flags
        ).filter("_rows > 1")
        conflict_counts = (f"count_if(`{name}`) AS `{name}`" for name in columns)
        totals = duplicate_keys.selectExpr(
            "count(*) AS repeated_keys", *conflict_counts
        )
        return totals.unpivot(
            "repeated_keys", columns, "column_name", "conflicting_keys"
        ).select(
            F.lit(spec.name).alias("table_name"),
            "column_name",
            "repeated_keys",
            "conflicting_keys",
        )

    spark = register.raw(ACCIDENTS).sparkSession
    with bounded_plans(spark, *map(register.raw, REGISTER_TABLES)):
        return materialize(
            union_all(run_concurrently(spark, count_conflicts, REGISTER_TABLES))
        )


def location_choice_bounds(register: Register) -> DataFrame:
    """Compute lower and upper bounds on the deaths attributable to each road category.

    An accident at a junction has several roads, and cleaning keeps only one. The bounds hold whichever
    is kept, so their range shows how sensitive a report by road category is to that choice.
    """
    fatal_accidents = build_accident_facts(register, "nb_tues", having=["nb_tues"])
    candidates = (
        register.raw(LOCATIONS)
        .select("num_acc", "catr")
        .distinct()
        .join(fatal_accidents, "num_acc")
    )
    candidates = candidates.withColumn(
        "forced", F.count("*").over(Window.partitionBy("num_acc")) == 1
    )
    return candidates.groupBy("catr").agg(
        total(F.when(F.col("forced"), F.col("nb_tues"))).alias("min_tues"),
        F.sum("nb_tues").alias("max_tues"),
    )


def column_profile(register: Register) -> DataFrame:
    """Profile every raw column: null count, unknown-code count, exact distinct count and integer range.

    Each table is scanned once, unpivoted and counted by column and value. Categorical columns aggregate
    to a few rows per task, so only identifiers and free text are shuffled in bulk.
    """
    fields = [
        (spec.name, name, sql_type)
        for spec in REGISTER_TABLES
        for name, sql_type in spec.columns.items()
    ]

    def unpivot_table(spec: TableSpec) -> DataFrame:
        stack_args = [
            _profile_cell(i, name, sql_type)
            for i, (table, name, sql_type) in enumerate(fields)
            if table == spec.name
        ]
        return register.raw(spec).selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (no, whole, real, text)"
        )

    value_counts = (
        union_all(map(unpivot_table, REGISTER_TABLES))
        .groupBy("no", *_PROFILE_SLOTS.values())
        .count()
    )
    is_null = F.col("whole").isNull() & F.col("real").isNull() & F.col("text").isNull()
    is_unknown = (F.col("whole") == NOT_SPECIFIED) | (
        F.trim("text") == str(NOT_SPECIFIED)
    )
    field_lookup = create_literal_df(
        value_counts.sparkSession,
        [(i, table, name) for i, (table, name, _) in enumerate(fields)],
        {"no": "int", "table_name": "string", "column_name": "string"},
    )
    profile = value_counts.groupBy("no").agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.when(is_null, F.col("count"))).alias("n_null"),
        F.sum(F.when(is_unknown, F.col("count"))).alias("n_unknown"),
        F.count_if(~is_null).alias("n_distinct"),
        F.min("whole").alias("min_int"),
        F.max("whole").alias("max_int"),
    )
    return (
        field_lookup.join(profile, "no", "left")
        .drop("no")
        .fillna(0, ["n_rows", "n_null", "n_unknown", "n_distinct"])
    )


def csv_field_losses(
    spark: SparkSession,
    raw_dir: str,
    pattern: str = CSV_PATTERN,
    dialect: Dialect = STRICT,
) -> DataFrame:
    """Count the populated fields in each numeric CSV column, and those that strict parsing turns into null.

    These parse failures are silent, so a source that switches to decimal commas is only detected here.
    `n_recoverable` is the part of `n_lost` that the lenient dialect can parse.
    """

    def build_parse_counts(name: str, sql_type: str) -> Column:
        field = F.col(name)
        parse_failed = field.isNotNull() & STRICT.parse(field, sql_type).isNull()
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(field).alias("n_filled"),
            F.count_if(parse_failed).alias("n_lost"),
            F.count_if(parse_failed & LENIENT.parse(field, sql_type).isNotNull()).alias(
                "n_recoverable"
            ),
        )

    def count_parse_failures(spec: TableSpec) -> DataFrame:
        fields = scan_fields(
            spark, csv_glob(spec, raw_dir, pattern), spec.columns, dialect
        )
        counts = F.array(
            *(
                build_parse_counts(name, sql_type)
                for name, sql_type in spec.columns.items()
                if sql_type != "string"
            )
        )
        return fields.agg(counts.alias("counts")).select(
            F.lit(spec.name).alias("table_name"), F.inline("counts")
        )

    return union_all(map(count_parse_failures, REGISTER_TABLES))


def approx_distinct_accidents(register: Register) -> DataFrame:
    """Count raw rows and estimate distinct accidents by department and year, with subtotals.

    This is a quick sanity check on a load: only HyperLogLog sketches are shuffled, never accident numbers,
    and the subtotals merge those sketches. The standard error is below 1%.
    """
    accidents = register.raw(ACCIDENTS).filter(F.col("num_acc").isNotNull())
    # Hash first so that an empty accident number is counted; the sketch would otherwise skip it.
    sketch = F.hll_sketch_agg(F.xxhash64("num_acc"), 14)
    sketches = accidents.groupBy("dep", "an").agg(
        F.count("*").alias("n_rows"), sketch.alias("sketch")
    )

    def roll_up(level: str, *keys: str) -> DataFrame:
        estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
        totals = sketches.groupBy(*keys).agg(
            total("n_rows").alias("n_rows"), estimate.alias("approx_accidents")
        )
        return totals.select(F.lit(level).alias("grouping_level"), "*")

    return union_all(
        [roll_up("dep_an", "dep", "an"), roll_up("dep", "dep"), roll_up("all")]
    )


def catch_all_accident_numbers(
    register: Register, min_share: float = 0.01
) -> DataFrame:
    """Find accident numbers that account for at least `min_share` of a raw table and would distort every report.

    A single pass per table builds a fixed-size frequent-items sketch, with an error below a tenth of
    `min_share`. The reporting threshold is 75% of `min_share` to avoid false negatives.
    Partial sketches are merged in two stages so that no single task receives them all.
    """
    threshold = 0.75 * min_share
    max_items_tracked = int(40 / min_share)
    sketch = F.expr(f"approx_top_k_accumulate(num_acc, {max_items_tracked})")
    estimate = F.expr(f"approx_top_k_estimate(sketch, {int(2 / min_share)})")

    def find_heavy_hitters(spec: TableSpec) -> DataFrame:
        keys = register.raw(spec).filter(F.col("num_acc").isNotNull())
        keys = keys.select(
            "num_acc", (F.spark_partition_id() % _SKETCH_GROUPS).alias("group")
        )
        partial_sketches = keys.groupBy("group").agg(
            F.count("*").alias("n_rows"), sketch.alias("sketch")
        )
        combined_sketch = F.expr(
            f"approx_top_k_combine(sketch, {max_items_tracked})"
        ).alias("sketch")
        # Without a grouping key, Spark would try to emit a sketch for an empty partition and fail.
        merged = partial_sketches.groupBy(F.col("n_rows") > 0).agg(
            F.sum("n_rows").alias("table_rows"), combined_sketch
        )
        top_k = merged.select("table_rows", estimate.alias("top"))
        heavy_hitters = top_k.select("table_rows", F.inline("top")).filter(
            F.col("count") >= threshold * F.col("table_rows")
        )
        return heavy_hitters.select(
            F.lit(spec.name).alias("table_name"),
            F.col("item").alias("num_acc"),
            "table_rows",
            F.col("count").alias("approx_rows"),
        )

    return union_all(map(find_heavy_hitters, REGISTER_TABLES))


def _profile_cell(field_index: int, name: str, sql_type: str) -> str:
    value_exprs = (
        f"`{name}`" if slot_type == sql_type else f"CAST(NULL AS {slot_type})"
        for slot_type in _PROFILE_SLOTS
    )
    return f"{field_index}, {', '.join(value_exprs)}"

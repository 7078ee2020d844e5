"""Tests that broadcasts, tasks and shuffles stay small for large, highly compressed tables. All data is synthetic."""

import uuid
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from roadledger import Register
from roadledger.jobs import gold, silver
from roadledger.jobs.silver import build_silver
from roadledger.operators import dedupe
from roadledger.operators.cleaning import find_duplicate_candidates
from roadledger.operators.frames import is_auto_broadcast
from roadledger.operators.preceding import with_preceding
from roadledger.plans import quality
from roadledger.sources import merge, ranges, sizing
from roadledger.sources.merge import KeyedTable
from roadledger.sources.sizing import bounded_plans
from roadledger.sources.workspace import materialize
from roadledger.streaming.run import StreamRun
from roadledger.tables import REGISTER_TABLES, VEHICLES
from tests.building import make_register, make_rows
from tests.comparing import assert_same_rows, get_final_plan

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module")
def many_numbers(spark):
    """Return over 30 MB of accident IDs whose compressed files are below the broadcast threshold."""
    ids_df = materialize(
        spark.range(1_000_000).select(
            F.format_string("2024%09d", "id").alias("num_acc")
        )
    )
    assert is_auto_broadcast(ids_df)
    return ids_df


@pytest.fixture
def one_accident(spark):
    accidents = make_rows("num_acc jour mois an", ("A1", 1, 1, 2024))
    return make_register(
        spark, caract=accidents, usagers=make_rows("num_acc grav", ("A1", 2))
    )


def spy_on(monkeypatch, target, name, probe):
    """Patch a function to run `probe` before each call and return the list that collects the probe results."""
    results, original = [], getattr(target, name)
    monkeypatch.setattr(
        target,
        name,
        lambda *args, **kwargs: (results.append(probe()), original(*args, **kwargs))[1],
    )
    return results


@contextmanager
def stages_run(spark):
    """Yield a list, filled on exit with metrics for stages run in the block by this thread and its worker threads."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        sid
        for job in tracker.getJobIdsForGroup(job_group)
        for sid in tracker.getJobInfo(job).stageIds
    }
    stages += [
        stage
        for stage in map(store.lastStageAttempt, stage_ids)
        if stage.numCompleteTasks()
    ]


def sum_shuffle_records(stages):
    return sum(stage.shuffleWriteRecords() for stage in stages)


@pytest.mark.parametrize("threshold", ["20MB", "-1"])
def test_conf_is_restored_when_last_overlapping_context_exits(
    spark, settings, threshold
):
    settings({BROADCAST_THRESHOLD_KEY: threshold})
    original_conf = spark.conf.getAll
    first_context = bounded_plans(spark)
    second_context = bounded_plans(spark)
    first_context.__enter__()
    with pytest.raises(KeyError), second_context:
        first_context.__exit__(None, None, None)
        assert (
            spark.conf.get(BROADCAST_THRESHOLD_KEY)
            == {"20MB": "655360", "-1": "-1"}[threshold]
        )
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_orphan_audit_task_count_scales_with_input_size(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(sizing, "BYTES_PER_PARTITION", 16 * 1024)
    monkeypatch.setattr(sizing, "SHUFFLE_READ_BYTES", 1024)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    with stages_run(spark) as stages:
        assert (
            quality.orphan_audit(Register.from_parquet(session, sample_dir)).count()
            == 7
        )
    assert max(stage.numTasks() for stage in stages if stage.shuffleReadRecords()) > 32


def vehicles(spark, n):
    """Generate `n` vehicles, one per accident; every hundredth has a duplicate row with a lower `catv`."""
    base_df = (
        spark.range(n)
        .selectExpr("id", "2 AS catv")
        .union(spark.range(0, n, 100).selectExpr("id", "1"))
    )
    overrides = {"num_acc": F.col("id").cast("string"), "catv": F.col("catv")}
    columns = (
        overrides.get(name, F.lit(None)).cast(dtype).alias(name)
        for name, dtype in VEHICLES.columns.items()
    )
    return base_df.select(*columns)


def test_duplicate_candidates_are_found_without_shuffling_rows(spark, as_on_a_cluster):
    candidates_df = find_duplicate_candidates(vehicles(spark, 20_000), VEHICLES)
    with stages_run(spark) as stages:
        keys = [int(row.num_acc) for row in candidates_df.collect()]
    assert (
        sorted(n for n in keys if n % 100 == 0) == sorted(2 * [*range(0, 20_000, 100)])
        and len(keys) < 1000
    )
    assert sum_shuffle_records(stages) == 0


def replace_vehicles(register, vehicles_df):
    return register.narrowed(
        lambda spec, source_df: vehicles_df if spec is VEHICLES else source_df
    )


def test_silver_load_shuffles_full_rows_once(
    spark, tmp_path, monkeypatch, one_accident
):
    monkeypatch.setattr(dedupe, "SMALL_TABLE_BYTES", 10_000)
    with stages_run(spark) as stages:
        counts = build_silver(
            spark,
            replace_vehicles(one_accident, vehicles(spark, 50_000)),
            str(tmp_path),
        ).collect()
    full_row_stages = [
        stage
        for stage in stages
        if stage.shuffleWriteBytes() > 14 * stage.shuffleWriteRecords()
    ]
    assert sum_shuffle_records(full_row_stages) < 55_000 and tuple(counts[2]) == (
        "vehicules",
        50_500,
        50_000,
        500,
    )
    stored_df = Register.from_silver(spark, str(tmp_path)).vehicles("catv")
    assert_same_rows(stored_df.groupBy("catv").count(), [(1, 500), (2, 49_500)])


def test_silver_load_with_duplicate_detection_writes_cleaned_rows(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(dedupe, "SMALL_TABLE_BYTES", 0)
    raw = Register.from_parquet(spark, awkward_dir)
    build_silver(spark, raw, str(tmp_path))
    for spec in REGISTER_TABLES:
        assert_same_rows(
            Register.from_silver(spark, str(tmp_path)).table(spec), raw.table(spec)
        )


def test_audit_receives_cleaned_rows_and_prunes_unused_columns(
    spark, tmp_path, one_accident
):
    results = []

    def audit(staged):
        results.extend(
            [
                staged.vehicles().count(),
                staged.source(VEHICLES).count(),
                get_final_plan(staged.vehicles()),
            ]
        )

    build_silver(
        spark,
        replace_vehicles(one_accident, vehicles(spark, 1000)),
        str(tmp_path),
        audit=audit,
    )
    assert results[:2] == [1000, 1000] and "catv" not in results[2]


def test_bucket_count_targets_one_million_people_per_bucket(monkeypatch, one_accident):
    n_people, bytes_per_row = 30_000_000, 9
    monkeypatch.setattr(silver, "estimated_bytes", lambda df: n_people * bytes_per_row)
    assert 500_000 < n_people / silver.estimate_bucket_count(one_accident) < 1_500_000


def test_write_silver_table_shuffles_full_rows_once(
    spark, tmp_path, monkeypatch, one_accident
):
    monkeypatch.setattr(dedupe, "SMALL_TABLE_BYTES", 10_000)
    raw = replace_vehicles(one_accident, vehicles(spark, 50_000))
    with stages_run(spark) as stages:
        stored_df = silver.write_silver_table(raw, VEHICLES, str(tmp_path))
    full_row_stages = [
        stage
        for stage in stages
        if stage.shuffleWriteBytes() > 14 * stage.shuffleWriteRecords()
    ]
    assert sum_shuffle_records(full_row_stages) < 55_000
    assert_same_rows(stored_df, raw.table(VEHICLES))


@pytest.fixture
def numbered(spark, tmp_path, as_on_a_cluster):
    table = KeyedTable(spark, f"{tmp_path}/t", {"id": "bigint", "value": "int"}, ["id"])
    table.replace(spark.range(40_000).selectExpr("id", "0 AS value"))
    return table


def test_merge_shuffles_rewritten_file_once(spark, numbered, monkeypatch):
    stages, rewrite = [], KeyedTable._new_versions

    def rewrite_with_metrics(*args):
        with stages_run(spark) as rewrite_stages:
            result = rewrite(*args)
        stages.extend(rewrite_stages)
        return result

    monkeypatch.setattr(KeyedTable, "_new_versions", rewrite_with_metrics)
    numbered.merge(
        spark.range(0, 40_000, 20).selectExpr(
            "id", "1 AS value", "id % 40 = 0 AS deleted"
        )
    )
    assert sum_shuffle_records(stages) == 42_000
    assert_same_rows(numbered.rows().groupBy("value").count(), [(0, 38_000), (1, 1000)])


def test_sparse_key_lookup_shuffles_few_unmatched_rows(spark, numbered, monkeypatch):
    monkeypatch.setattr(ranges, "FILTERED_ROWS", 10_000)
    matched_df = numbered.matching(
        spark.range(0, 41_000, 20).selectExpr("int(id) AS id")
    )
    with stages_run(spark) as stages:
        assert sorted(row.id for row in matched_df.collect()) == [*range(0, 40_000, 20)]
    assert sum_shuffle_records(stages) < 6000


def test_as_of_join_on_large_compressed_input_uses_multiple_tasks(spark, many_numbers):
    lookup_df = materialize(many_numbers.limit(1))
    with with_preceding(many_numbers, F.col("num_acc"), lookup_df, "mark") as joined_df:
        assert (
            joined_df.groupBy(F.spark_partition_id()).agg(F.count("mark")).count() > 1
        )


def test_micro_batch_does_not_broadcast_large_compressed_table(
    spark, tmp_path, many_numbers
):
    spark.range(1).write.parquet(f"{tmp_path}/inbox")
    stream_df = spark.readStream.schema("id bigint").parquet(f"{tmp_path}/inbox")
    broadcast_flags = []
    run = StreamRun(f"{tmp_path}/progress")
    run.for_each_batch(
        stream_df, lambda *_: broadcast_flags.append(is_auto_broadcast(many_numbers))
    ).awaitTermination()
    assert broadcast_flags == [False] and is_auto_broadcast(many_numbers)


def test_lookup_in_empty_table_does_not_sort_keys(spark, tmp_path, many_numbers):
    table = KeyedTable(spark, f"{tmp_path}/t", {"num_acc": "string"}, ["num_acc"])
    with stages_run(spark) as stages:
        assert table.matching(many_numbers).isEmpty()
    assert sum_shuffle_records(stages) < 100


def test_large_insert_is_written_by_multiple_tasks(spark, numbered, monkeypatch):
    monkeypatch.setattr(merge, "NEW_FILE_ROWS", 1000)
    numbered.merge(spark.range(40_000, 45_000).selectExpr("id", "1 AS value"))
    assert (
        numbered.ranges().filter("low.id >= 40000").count() == 5
        and numbered.rows().count() == 45_000
    )


def sum_shuffle_bytes(stages):
    return sum(stage.shuffleWriteBytes() for stage in stages)


def generate_coded_vehicles(spark, count, seed):
    code_columns = [name for name, dtype in VEHICLES.columns.items() if dtype == "int"]
    return spark.range(count).selectExpr(
        "format_string('2024%09d', id DIV 2) AS num_acc",
        "string(id) AS id_vehicule",
        "'A01' AS num_veh",
        *(f"pmod(hash(id, '{name}', {seed}), 8) AS {name}" for name in code_columns),
    )


def test_large_load_and_dense_merge_keep_shuffle_bytes_close_to_table_size(
    spark, tmp_path, one_accident
):
    raw = replace_vehicles(
        one_accident, generate_coded_vehicles(spark, 700_000, seed=0)
    )
    with stages_run(spark) as load_stages:
        silver.write_silver_table(raw, VEHICLES, str(tmp_path))
    table = KeyedTable(
        spark, f"{tmp_path}/{VEHICLES.name}", VEHICLES.clean_columns, VEHICLES.key
    )
    updates_df = generate_coded_vehicles(spark, 700_000, seed=1).filter(
        "id_vehicule LIKE '%00'"
    )
    with stages_run(spark) as merge_stages:
        table.merge(updates_df)
        table.fold()
    table_bytes = table.listing().agg(F.sum("bytes")).first()[0]
    assert (
        sum_shuffle_bytes(load_stages) < 1.5 * table_bytes
        and sum_shuffle_bytes(merge_stages) < 2 * table_bytes
    )
    expected_df = (
        raw.source(VEHICLES).filter("id_vehicule NOT LIKE '%00'").union(updates_df)
    )
    assert (
        table.rows().exceptAll(expected_df).isEmpty()
        and table.rows().count() == 700_000
    )


def test_as_of_join_with_small_table_does_not_shuffle_large_side(spark, many_numbers):
    small_df = materialize(
        spark.createDataFrame(
            [(None,), ("2024000000010",), ("2024000500000x",)], "num_acc string"
        )
    )
    with stages_run(spark) as stages:
        with with_preceding(
            many_numbers, F.col("num_acc"), small_df, "mark"
        ) as joined_df:
            match_counts = (
                joined_df.groupBy("mark.num_acc").agg(F.count("mark")).collect()
            )
        with with_preceding(
            small_df, F.col("num_acc"), many_numbers, "mark"
        ) as joined_df:
            matches = joined_df.select("num_acc", "mark.num_acc").collect()
    assert_same_rows(
        match_counts,
        [(None, 10), ("2024000000010", 499_991), ("2024000500000x", 499_999)],
    )
    assert_same_rows(
        matches,
        [(None, None), ("2024000000010",) * 2, ("2024000500000x", "2024000500000")],
    )
    assert sum_shuffle_records(stages) < 100

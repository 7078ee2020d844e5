"""Tests for streaming jobs, covering restarts between input batches and replay of processed micro-batches."""

import itertools
import os
import random
from collections import Counter
from datetime import date, datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roadledger import Register
from roadledger.jobs.gold import WEATHER, read_gold_metrics
from roadledger.jobs.refresh import run_csv_to_gold
from roadledger.operators.cleaning import clean
from roadledger.sources.merge import KeyedTable
from roadledger.sources.parquet import scan_table, to_ddl_schema
from roadledger.statements import load_statement
from roadledger.streaming import alerts, bursts, counts, gold, severity, silver, weather
from roadledger.streaming.run import StreamRun
from roadledger.tables import ACCIDENTS, PEOPLE, REGISTER_TABLES, REVISIONS
from tests.building import (
    make_arrow_table,
    make_edge_case_tables,
    make_df,
    make_rows,
    write_csv,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows, sum_plan_metric

TABLES = make_edge_case_tables(seed=5, accidents=120)


@pytest.fixture(autouse=True)
def few_state_partitions(settings):
    settings({"spark.sql.shuffle.partitions": 2})


class StreamInputFolder:
    """A streaming source directory that tests add Parquet files to."""

    def __init__(self, spark, base_dir, spec):
        self.folder = base_dir / spec.name
        self.spec = spec
        self.numbers = itertools.count()
        self.folder.mkdir()
        self.stream = spark.readStream.schema(to_ddl_schema(spec.columns)).parquet(
            str(self.folder)
        )

    def deliver(self, rows):
        pq.write_table(
            make_arrow_table(self.spec.columns, rows),
            self.folder / f"{next(self.numbers)}.parquet",
        )


class FailingBatchRunner(StreamRun):
    """Processes a micro-batch, then fails before Spark commits it to the checkpoint."""

    def for_each_batch(self, rows, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        return super().for_each_batch(rows, process_then_fail)


def run_incrementally_with_failure(base_dir, write_batch, batches, start_query):
    for batch_index, batch in enumerate(batches):
        write_batch(batch)
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                start_query(
                    FailingBatchRunner(f"{base_dir}/progress")
                ).awaitTermination()
        start_query(StreamRun(f"{base_dir}/progress")).awaitTermination()


def overlapping_thirds(rows):
    rows = random.Random(0).sample(rows, len(rows))
    return [rows[0::3], rows[1::3] + rows[:30], rows[2::3]]


def parse_accident_date(row):
    try:
        return (
            date(row["an"], row["mois"], row["jour"])
            if 2000 <= row["an"] <= 2099
            else None
        )
    except (KeyError, TypeError, ValueError):
        return None


@pytest.mark.parametrize("spec", [ACCIDENTS, PEOPLE], ids=lambda spec: spec.name)
def test_streamed_silver_matches_full_load(spark, tmp_path, spec):
    rows = [row for row in TABLES[spec.name] if "\n" not in (row.get("hrmn") or "")]
    csv_paths = (
        tmp_path / "raw" / f"{spec.name}-{index}.csv" for index in itertools.count()
    )
    run_incrementally_with_failure(
        tmp_path,
        lambda batch: write_csv(next(csv_paths), spec, batch),
        overlapping_thirds(rows),
        lambda run: silver.stream_csv_to_silver(
            spark, f"{tmp_path}/raw/{spec.name}*", f"{tmp_path}/silver", run, spec
        ),
    )
    stored_df = Register.from_silver(spark, f"{tmp_path}/silver").table(spec)
    assert_same_rows(stored_df, Register.from_csv(spark, f"{tmp_path}/raw").table(spec))


def test_file_with_old_modification_time_is_ingested(spark, tmp_path):
    for num_acc, age_in_days in (("new", 0), ("old", 400)):
        path = write_csv(
            tmp_path / "raw" / f"{num_acc}.csv",
            ACCIDENTS,
            [{"num_acc": num_acc, "jour": 1, "mois": 1}],
        )
        mtime = (datetime.now() - timedelta(days=age_in_days)).timestamp()
        os.utime(path, (mtime, mtime))
        run = StreamRun(f"{tmp_path}/progress")
        silver.stream_csv_to_silver(
            spark, f"{tmp_path}/raw", f"{tmp_path}/silver", run
        ).awaitTermination()
    assert_same_rows(
        Register.from_silver(spark, f"{tmp_path}/silver").accidents(),
        [("new",), ("old",)],
    )


def test_daily_counts_include_late_and_duplicate_reports_exactly_once(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path, ACCIDENTS)
    path = f"{tmp_path}/counts"
    start_query = partial(counts.stream_daily_accidents, source.stream, path)
    run_incrementally_with_failure(
        tmp_path, source.deliver, overlapping_thirds(TABLES["caract"]), start_query
    )
    reports = {
        (row["num_acc"], row["dep"], parse_accident_date(row))
        for row in TABLES["caract"]
    }
    expected = Counter(
        (dep, day) for num_acc, dep, day in reports if num_acc is not None and day
    )
    stored_df = counts.daily_counts_table(spark, path).current().drop("an")
    assert_same_rows(stored_df, [(*key, n) for key, n in expected.items()])


def test_weather_report_retracts_superseded_person_records(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path, PEOPLE)
    accidents_df = clean(
        make_df(spark, ACCIDENTS.columns, TABLES["caract"]), ACCIDENTS, ["atm"]
    )
    run_incrementally_with_failure(
        tmp_path,
        source.deliver,
        [*overlapping_thirds(TABLES["usagers"]), []],
        lambda run: weather.stream_severity_by_weather(
            source.stream, accidents_df, f"{tmp_path}/gold", run
        ),
    )
    report_df = scan_table(spark, f"{tmp_path}/gold/{WEATHER.name}")
    assert_matches_sql(
        report_df,
        write_tables(tmp_path / "all", **TABLES),
        load_statement("severity_by_weather"),
    )


def test_emits_one_alert_per_death_regardless_of_arrival_order(spark, tmp_path):
    accidents = StreamInputFolder(spark, tmp_path, ACCIDENTS)
    people = StreamInputFolder(spark, tmp_path, PEOPLE)
    path = f"{tmp_path}/alerts"
    reports, deaths = set(), set()
    for accident_rows, people_rows in zip(
        *map(overlapping_thirds, (TABLES["caract"], TABLES["usagers"]))
    ):
        accidents.deliver(accident_rows)
        people.deliver(people_rows)
        run = StreamRun(f"{tmp_path}/progress")
        alerts.stream_death_alerts(
            accidents.stream, people.stream, path, run
        ).awaitTermination()
        # Delete the latest commit file so that Spark replays that micro-batch.
        latest_commit = max(
            (tmp_path / "progress/checkpoint/commits").glob("[0-9]*"),
            key=lambda file: int(file.name),
        )
        for file in (
            latest_commit,
            latest_commit.with_name(f".{latest_commit.name}.crc"),
        ):
            file.unlink(missing_ok=True)
        alerts.stream_death_alerts(
            accidents.stream, people.stream, path, run
        ).awaitTermination()
        valid_rows = [
            row
            for row in accident_rows
            if row["mois"] in range(1, 13) and row["jour"] in range(1, 32)
        ]
        reports |= {(row["num_acc"], row["dep"]) for row in valid_rows}
        deaths |= {
            (r["num_acc"], r["id_usager"])
            for r in people_rows
            if r["grav"] == 2 and r["num_acc"] is not None
        }
        expected = [
            (*death, dep)
            for death in deaths
            for num_acc, dep in reports
            if num_acc == death[0]
        ]
        assert expected
        assert_same_rows(scan_table(spark, path, alerts.ALERT_COLUMNS), expected)


def test_older_revision_does_not_overwrite_newer_revision(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path, REVISIONS)
    path = f"{tmp_path}/severity"
    start_query = partial(severity.stream_current_severity, source.stream, path)
    run_incrementally_with_failure(
        tmp_path,
        source.deliver,
        overlapping_thirds(TABLES[REVISIONS.name]),
        start_query,
    )
    revisions_by_person = {}
    for row in TABLES[REVISIONS.name]:
        is_delete = row["op"] == "D"
        is_update = row["op"] == "U" and row["grav"] in range(1, 5)
        if (
            row["num_acc"] is not None
            and row["revised_at"]
            and (is_delete or is_update)
        ):
            revision = (
                row["revised_at"],
                row["revision_id"],
                is_delete,
                row["grav"] if is_update else None,
            )
            revisions_by_person.setdefault(
                (row["num_acc"], row["id_usager"]), set()
            ).add(revision)
    stored_df = severity.current_severity_table(spark, path).current()
    assert_same_rows(
        stored_df.select(
            *PEOPLE.key, "revised_at", "revision_id", "withdrawn", "grav", "n_revisions"
        ),
        [
            (*person_key, *max(revisions), len(revisions))
            for person_key, revisions in revisions_by_person.items()
        ],
    )


def test_late_report_merges_two_bursts_across_year_boundary(spark, tmp_path):
    start_time = datetime(2023, 12, 31, 22, 30)

    def time_at(minutes):
        return start_time + timedelta(minutes=minutes)

    def make_reports(com, **minute_offsets):
        event_times = (
            (num_acc, time_at(offset)) for num_acc, offset in minute_offsets.items()
        )
        rows = (
            (num_acc, com, t.year, t.month, t.day, f"{t:%H:%M}")
            for num_acc, t in event_times
        )
        return make_rows("num_acc com an mois jour hrmn", *rows)

    (isolated,) = make_reports("z", alone=0)
    ignored = [
        isolated,
        isolated,
        {**isolated, "num_acc": None},
        {**isolated, "hrmn": "2231"},
        *make_reports(None, h=0, i=1),
    ]
    batches = [
        make_reports("x", a=0, b=10, c=130, d=130, e=191) + make_reports("y", f=0, g=5),
        make_reports("x", late=70, a=0) + ignored,
        make_reports("y", earlier=-60),
    ]
    source = StreamInputFolder(spark, tmp_path, ACCIDENTS)
    path = f"{tmp_path}/bursts"
    run_incrementally_with_failure(
        tmp_path,
        source.deliver,
        batches,
        partial(bursts.stream_accident_bursts, source.stream, path),
    )
    assert_same_rows(
        bursts.bursts_table(spark, path).current().drop("an"),
        [("x", time_at(0), time_at(130), 5), ("y", time_at(-60), time_at(5), 3)],
    )


def test_running_query_ingests_new_files_and_preserves_session_conf(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path, ACCIDENTS)
    path = f"{tmp_path}/counts"
    original_conf = spark.conf.getAll
    run = StreamRun(
        f"{tmp_path}/progress", interval="100 milliseconds", state_partitions=3
    )
    query = counts.stream_daily_accidents(source.stream, path, run)
    try:
        for num_acc in ("A", "B"):
            source.deliver([{"num_acc": num_acc, "an": 2024, "mois": 1, "jour": 2}])
            query.processAllAvailable()
        state = query.lastProgress.stateOperators[0]
        assert state.numShufflePartitions == 3 and any(
            name.startswith("rocksdb") for name in state.customMetrics
        )
    finally:
        query.stop()
    assert_same_rows(
        counts.daily_counts_table(spark, path).current(),
        [(None, date(2024, 1, 2), 2, 2024)],
    )
    assert spark.conf.getAll == original_conf


def test_stream_preserves_rows_with_special_file_names_and_malformed_lines(
    spark, tmp_path
):
    # Synthetic, deliberately malformed input: a blank first line, a very wide line and doubled quotes.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a [1] 50%*.csv").write_text(
        "\nA;1;1" + ";" * 70_000 + '\n"B ""x;y""";2;2\n'
    )
    run = StreamRun(f"{tmp_path}/progress")
    silver.stream_csv_to_silver(
        spark, f"{tmp_path}/in", f"{tmp_path}/silver", run
    ).awaitTermination()
    assert_same_rows(
        Register.from_silver(spark, f"{tmp_path}/silver").accidents("jour"),
        [("A", 1), ('B "x;y"', 2)],
    )


def test_inserting_people_does_not_read_or_rewrite_existing_files(
    spark, tmp_path, settings
):
    source = StreamInputFolder(spark, tmp_path, PEOPLE)
    progress_dir = tmp_path / "progress"
    accidents_df = make_df(
        spark, {"num_acc": "string", "atm": "int"}, [(f"{n:02}", 1) for n in range(5)]
    )
    for n in range(5):
        source.deliver(
            [
                {"num_acc": f"{n:02}", "id_usager": str(person_id), "grav": 2}
                for person_id in range(10)
            ]
        )
        weather.stream_severity_by_weather(
            source.stream,
            accidents_df,
            f"{tmp_path}/gold",
            StreamRun(str(progress_dir)),
        ).awaitTermination()
    assert_same_rows(
        scan_table(spark, f"{tmp_path}/gold/{WEATHER.name}"), [(1, 50, 2.0, 50)]
    )
    assert (
        len(list((progress_dir / "totals").iterdir())) == 2
        and len(list(progress_dir.glob("people/*.parquet"))) == 5
    )

    settings({"spark.sql.adaptive.enabled": False})
    people_table = KeyedTable(
        spark, f"{progress_dir}/people", dict.fromkeys(PEOPLE.key, "string"), PEOPLE.key
    )
    pruned_df = people_table.rows(
        accidents_df.filter("num_acc = '04'").select("num_acc")
    )
    assert sum_plan_metric(pruned_df, "numFiles") == 1 and pruned_df.count() == 10


def test_streamed_gold_matches_full_rebuild_when_accidents_arrive_late(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    silver_dir = f"{tmp_path}/silver"
    gold_dir = f"{tmp_path}/gold"

    def write_batch(specs):
        for spec in specs:
            write_csv(
                raw_dir / f"{spec.name}-{len(specs)}.csv",
                spec,
                TABLES[spec.name][len(specs) % 2 :: 2],
            )

    start_query = partial(
        gold.stream_csv_to_gold, spark, str(raw_dir), silver_dir, gold_dir
    )
    run_incrementally_with_failure(
        tmp_path, write_batch, [REGISTER_TABLES[1:], REGISTER_TABLES], start_query
    )
    run_csv_to_gold(spark, str(raw_dir), f"{tmp_path}/loaded", f"{tmp_path}/rebuilt")
    assert_same_rows(
        read_gold_metrics(spark, gold_dir),
        read_gold_metrics(spark, f"{tmp_path}/rebuilt"),
    )

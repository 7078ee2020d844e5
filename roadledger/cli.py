"""The command line: `python -m roadledger <command>`, or `spark-submit` on `roadledger/__main__.py`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from roadledger import queries
from roadledger.jobs import (
    audit,
    catalog,
    gold,
    incremental,
    quarantine,
    refresh,
    silver,
    updates,
)
from roadledger.operators.frames import create_literal_df
from roadledger.operators.ranking import preview
from roadledger.plans import quality
from roadledger.plans.drift import delivery_drift
from roadledger.plans.records import accident_records
from roadledger.plans.senders import sender_scorecard
from roadledger.register import CSV_PATTERN, Register
from roadledger.session import build_session
from roadledger.sources.commits import TableFolder
from roadledger.sources.delimited import Dialect, scan_delimited
from roadledger.sources.parquet import scan_table
from roadledger.streaming.gold import stream_csv_to_gold
from roadledger.streaming.run import StreamRun
from roadledger.streaming.silver import stream_csv_to_silver
from roadledger.tables import ACCIDENTS, REGISTER_TABLES, REVISIONS

_DIR_ARG_HELP = {
    "raw": "folder of raw CSV files",
    "silver": "folder of the cleaned tables",
    "gold": "folder of the reports",
    "quarantine": "folder for the rejected rows",
    "files": "file, folder or glob of accident CSV files",
    "revisions": "Parquet table of revision messages",
    "progress": "folder where the stream keeps its progress",
    "data": "Silver folder, or folder of typed raw tables named <table>.parquet",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.command(build_session(args.local), args)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """load the CSV files into Silver and publish all reports"""
    folders = args.raw, args.silver, args.gold
    result = refresh.run_csv_to_gold(
        spark, *folders, args.pattern, _build_dialect(args), args.buckets
    )
    _show("Rows before and after cleaning", result.row_counts, args)
    for table, rows in result.gold.items():
        _show(table.name, table.in_order(rows), args)
    _show("Headline figures", result.headlines, args)


def _silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """load the CSV files into Silver"""
    row_counts = silver.build_silver(
        spark, _read_csv_files(spark, args), args.silver, args.buckets
    )
    _show("Rows before and after cleaning", row_counts, args)


def _reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """load the CSV files into Silver, unless they lack much of a year that it holds"""
    try:
        findings = audit.load_with_audit(
            spark,
            _read_csv_files(spark, args),
            args.silver,
            args.most_loss,
            buckets=args.buckets,
        )
    except audit.LoadRefused as refusal:
        _show(
            "Figures that fell too far",
            refusal.findings.filter("fell_too_far").orderBy("an", "measure"),
            args,
        )
        raise SystemExit(str(refusal)) from None
    _show(
        "Yearly figures before and after",
        findings.orderBy("an", "measure", ascending=[False, True]),
        args,
    )


def _accept(spark: SparkSession, args: argparse.Namespace) -> None:
    """make Silver readable as it is, after a stopped change that cannot be run again"""
    folder = TableFolder(spark, args.silver)
    print(f"Accepted unfinished: {', '.join(folder.unfinished_changes()) or 'nothing'}")
    for spec in filter(folder.holds, REGISTER_TABLES):
        folder.table(spec)
    folder.accept_changes()


def _gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """publish all reports from Silver"""
    stored = gold.build_gold(spark, Register.from_silver(spark, args.silver), args.gold)
    _show("Control totals", gold.compute_control_totals(stored), args)


def _look(spark: SparkSession, args: argparse.Namespace) -> None:
    """look into the CSV files without storing anything"""
    raw = _read_csv_files(spark, args)
    for spec in REGISTER_TABLES:
        _show(spec.name, preview(raw.source(spec)), args)
    _show("Rows that cleaning would drop", quality.cleaning_audit(raw), args)
    losses = quality.csv_field_losses(
        spark, args.raw, args.pattern, _build_dialect(args)
    )
    _show(
        "Fields that cannot be parsed", losses.orderBy("n_lost", ascending=False), args
    )


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """store the rows of the CSV files that cleaning drops"""
    rejected = quarantine.quarantine_rejected_rows(
        spark, _read_csv_files(spark, args), args.quarantine
    )
    _show(
        "Rejected rows",
        rejected.groupBy("table_name", "reason")
        .sum("n_rows")
        .orderBy("table_name", "reason"),
        args,
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """merge a delivery of accident files into Silver"""
    delivery = scan_delimited(
        spark, args.files, ACCIDENTS.columns, _build_dialect(args)
    )
    stored = updates.merge_delivery(spark, delivery, args.silver, args.gold)
    _show("Stored accidents", stored.groupBy("origin").count(), args)


def _revise(spark: SparkSession, args: argparse.Namespace) -> None:
    """apply revision messages to the people in Silver"""
    revisions = scan_table(spark, args.revisions, REVISIONS.columns)
    people = updates.apply_revisions(spark, revisions, args.silver, args.gold)
    _show("Stored people", people.groupBy("grav").count().orderBy("grav"), args)


def _deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """merge CSV files of all four tables into Silver and update the reports from what changed"""
    updates.merge_files(spark, _read_csv_files(spark, args), args.silver, args.gold)
    _show(
        "Control totals",
        gold.compute_control_totals(gold.read_gold(spark, args.gold)),
        args,
    )


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """take delivered files back out of Silver and the reports"""
    names = create_literal_df(
        spark, [(name,) for name in args.names], {"file_name": "string"}
    )
    changed = updates.withdraw_files(spark, names, args.silver, args.gold)
    _show(
        "Changed rows",
        changed.groupBy("table_name", "outcome")
        .count()
        .orderBy("table_name", "outcome"),
        args,
    )


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """bring the reports in line with Silver and list the figures that were wrong"""
    wrong = incremental.reconcile_gold(spark, args.silver, args.gold)
    _show(f"{wrong.count()} figures corrected", wrong.orderBy(wrong.columns), args)


def _catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """make Silver ready for other tools and describe its columns"""
    _show("Catalog", catalog.publish_catalog(spark, args.silver, args.gold), args)


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """show all that Silver holds on some accidents"""
    numbers = create_literal_df(
        spark, [(number,) for number in args.numbers], {"num_acc": "string"}
    )
    records = accident_records(Register.from_silver(spark, args.silver), numbers)
    _show("Records", records.orderBy("num_acc", "table_name", "child_id"), args)


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """show Silver's version and figures, and whether the reports are behind it"""
    figures = silver.compute_load_metrics(Register.from_silver(spark, args.silver))
    _show(
        f"Silver version {gold.get_silver_version(spark, args.silver)}", figures, args
    )
    print(
        "Gold is behind Silver"
        if incremental.is_stale(spark, args.silver, args.gold)
        else "Gold is up to date"
    )


def _drift(spark: SparkSession, args: argparse.Namespace) -> None:
    """compare the CSV files with Silver before merging them"""
    drift = delivery_drift(
        Register.from_silver(spark, args.silver), _read_csv_files(spark, args)
    )
    _show("Columns that moved most", drift.orderBy("distance", ascending=False), args)


def _senders(spark: SparkSession, args: argparse.Namespace) -> None:
    """count the rejected and corrected rows of each CSV file and sender"""
    scores = sender_scorecard(spark, args.raw, args.pattern, _build_dialect(args))
    _show(
        "Files and senders with most faults",
        scores.orderBy("fault_share", ascending=False),
        args,
    )


def _reissue(spark: SparkSession, args: argparse.Namespace) -> None:
    """replace one year in Silver by its reissued CSV files"""
    reissued = updates.replace_year(
        spark, _read_csv_files(spark, args), args.year, args.silver, args.gold
    )
    print(f"{reissued.count()} accidents reissued")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """write pending changes into Silver's tables and gather the small files that merges and streams leave"""
    updates.compact_silver(spark, args.silver, args.gold)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """keep the accidents in Silver current as files arrive"""
    run = StreamRun(args.progress, args.interval)
    dialect = _build_dialect(args)
    stream_csv_to_silver(
        spark, args.files, args.silver, run, dialect=dialect, gold_dir=args.gold
    ).awaitTermination()


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """keep all of Silver and all reports current as files of the four tables arrive"""
    run = StreamRun(args.progress, args.interval)
    stream_csv_to_gold(
        spark, args.raw, args.silver, args.gold, run, args.pattern, _build_dialect(args)
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """run one named analysis"""
    rows = _discover_queries()[args.name](spark, args.data)
    if args.output:
        rows.write.parquet(args.output)
    else:
        _show(args.name, rows, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roadledger", description="Clean and analyse road-accident records."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine; 0 uses all its cores",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=15,
        help="rows to print per table (default: %(default)s)",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[SparkSession, argparse.Namespace], None], *folders: str
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        for folder in folders:
            sub.add_argument(folder, help=_DIR_ARG_HELP[folder])
        if "raw" in folders:
            sub.add_argument(
                "--pattern",
                default=CSV_PATTERN,
                help="glob of a table's files (default: %(default)s)",
            )
        if "raw" in folders or "files" in folders:
            sub.add_argument(
                "--sep",
                default=Dialect.sep,
                help="field separator (default: %(default)s)",
            )
            sub.add_argument(
                "--encoding",
                default=Dialect.encoding,
                help="text encoding (default: %(default)s)",
            )
            sub.add_argument(
                "--lenient",
                action="store_true",
                help="accept padded integers and decimal commas",
            )
        return sub

    def add_change(command: Callable, *folders: str) -> argparse.ArgumentParser:
        sub = add(command, *folders)
        sub.add_argument("--gold", help="also update the reports in this folder")
        return sub

    audited = add(_reload, "raw", "silver")
    audited.add_argument(
        "--most-loss",
        type=float,
        default=audit.MOST_LOSS,
        help="share by which a figure may fall",
    )
    for load in (
        add(_run, "raw", "silver", "gold"),
        add(_silver, "raw", "silver"),
        audited,
    ):
        load.add_argument(
            "--buckets",
            type=int,
            help="cut Silver into this many buckets, for joins without a shuffle",
        )
    add(_gold, "silver", "gold")
    add(_status, "silver", "gold")
    add(_reconcile, "silver", "gold")
    add(_accept, "silver")
    add(_look, "raw")
    add(_quarantine, "raw", "quarantine")
    add(_senders, "raw")
    add(_drift, "raw", "silver")
    add(_deliver, "raw", "silver", "gold")
    add(_withdraw, "silver", "gold").add_argument(
        "names", nargs="+", help="names of files given to deliver"
    )
    add_change(_merge, "files", "silver")
    add_change(_revise, "revisions", "silver")
    add_change(_reissue, "raw", "silver").add_argument(
        "year", type=int, help="the year to replace"
    )
    add_change(_compact, "silver")
    add_change(_catalog, "silver")
    add(_fetch, "silver").add_argument("numbers", nargs="+", help="accident numbers")
    streams = add_change(_stream, "files", "silver", "progress"), add(
        _follow, "raw", "silver", "gold", "progress"
    )
    for stream in streams:
        stream.add_argument(
            "--interval",
            help="keep running and look for files this often, such as '1 minute'",
        )
    query = add(_query, "data")
    query.add_argument(
        "name", choices=_discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument(
        "--output",
        help="store the result in this new folder instead of printing its head",
    )
    return parser


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    functions = inspect.getmembers(queries, inspect.isfunction)
    return {
        name: query
        for name, query in functions
        if query.__module__ == queries.__name__ and name[0] != "_"
    }


def _build_dialect(args: argparse.Namespace) -> Dialect:
    return Dialect(args.sep, args.encoding, args.lenient)


def _read_csv_files(spark: SparkSession, args: argparse.Namespace) -> Register:
    return Register.from_csv(spark, args.raw, args.pattern, _build_dialect(args))


def _show(title: str, rows: DataFrame, args: argparse.Namespace) -> None:
    print(title)
    rows.show(args.rows, truncate=False)

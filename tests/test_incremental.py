"""Tests for reissued years, data drift, sender scorecards and the labelled report."""

from roadledger.jobs.bulletin import publish_labelled_report
from roadledger.jobs.silver import build_silver
from roadledger.plans.drift import delivery_drift
from roadledger.plans.senders import sender_scorecard
from tests.building import make_register, make_rows
from tests.comparing import assert_same_rows


def test_drift_compares_distributions_and_counts_unseen_values(spark):
    baseline = make_register(
        spark,
        lieux=make_rows(
            "num_acc vma", ("a", 50), ("b", 50), ("c", 90), ("d", None), ("d", None)
        ),
    )
    incoming = make_register(
        spark,
        lieux=make_rows("num_acc vma", ("x", 50), ("y", 80)),
        usagers=[{"num_acc": "x", "grav": 1}],
    )
    drift = {row[:2]: row[2:] for row in delivery_drift(baseline, incoming).collect()}
    assert (
        len(drift) == 37
        and drift["lieux", "vma"] == (4, 2, 0.5, -0.25, 1)
        and drift["lieux", "catr"] == (4, 2, 0, 0, 0)
    )
    assert drift["usagers", "grav"] == (0, 1, None, None, 1) and drift[
        "caract", "atm"
    ] == (0, 0, None, None, 0)


def test_report_labels_known_codes_and_preserves_unknown_codes(spark, tmp_path):
    accidents = make_rows(
        "num_acc jour mois atm dep",
        ("a", 1, 1, 2, "75"),
        ("b", 1, 1, 8, "75"),
        ("c", 1, 1, None, "2A"),
    )
    people = make_rows("num_acc grav", ("a", 2), ("b", 1), ("c", 4))
    report_df = publish_labelled_report(
        make_register(spark, caract=accidents, usagers=people), f"{tmp_path}/report.md"
    )
    assert_same_rows(
        report_df.filter("measure = 'nb_tues'").select(
            "key_1", "label_1", "label_2", "value"
        ),
        [
            ("2", "pluie légère", None, 1.0),
            ("8", None, None, 0.0),
            (None, None, None, 0.0),
            ("75", "Paris", None, 1.0),
            ("2A", None, None, 0.0),
        ],
    )
    text = (tmp_path / "report.md").read_text("utf-8")
    assert (
        "| 2 pluie légère | 1 | 2.0 | 1 |\n| 8 | 1 | 1.0 | 0 |" in text
        and text.index("75 Paris") < text.index("2A")
    )


def test_senders_are_scored_by_rejected_and_later_corrected_rows(spark, tmp_path):
    # Synthetic input files. The second file starts with a blank line.
    files = {
        "caract-2024-1.csv": "header\nA;1;1\nA;1;1\nB;0;1\nC;1;1\n;1;1\nD;1;1\nD;2;1\nD;1;1\n",
        "caract-2024-2.csv": "\nB;2;1\nC;1;13\nB;3;1\nA;1;1\n",
        "lieux-2024-1.csv": "header\nA;1;D1\nA;2;D2\n",
        "vehicules+ 1.csv": "header\n",
        "usagers-2024-2.csv": "header\nA;p\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    assert_same_rows(
        sender_scorecard(spark, str(tmp_path)),
        [
            ("1", "caract-2024-1.csv", 8, 2, 3, 0.5),
            ("1", "lieux-2024-1.csv", 2, 0, 0, 0.0),
            ("1", None, 10, 2, 3, 0.4),
            ("2", "caract-2024-2.csv", 4, 1, 1, 0.5),
            ("2", "usagers-2024-2.csv", 1, 1, 0, 1.0),
            ("2", None, 5, 2, 1, 0.6),
            (None, "vehicules+ 1.csv", 0, 0, 0, None),
            (None, None, 0, 0, 0, None),
        ],
    )

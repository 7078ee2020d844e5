import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from roadledger import Register, queries
from roadledger.models import forecast, odds, risk
from roadledger.statements import with_cleaned_table_ctes
from roadledger.tables import ACCIDENTS, PEOPLE, REGISTER_TABLES
from tests.building import make_register, make_rows
from tests.comparing import assert_same_rows, run_sql

PERSON_FEATURES_SQL = """
    SELECT
        true, atm BETWEEN 2 AND 9, lum BETWEEN 3 AND 5, agg = 1, catu = 3, an::BIGINT - an_nais BETWEEN 65 AND 110,
        grav = 2
    FROM accidents JOIN people USING (num_acc)
"""


def cleaned(data_dir, sql):
    return run_sql(data_dir, with_cleaned_table_ctes(sql))[1]


def replace_table(raw, spec, df):
    return Register.from_frames(
        {**{table.name: raw.source(table) for table in REGISTER_TABLES}, spec.name: df}
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_adjusted_odds_fit_has_zero_gradient_on_full_dataset(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    people = np.array(
        [
            [bool(value) for value in row]
            for row in cleaned(data_dir, PERSON_FEATURES_SQL)
        ],
        dtype=float,
    )
    x, killed = people[:, :-1], people[:, -1]
    fitted = queries.adjusted_death_odds(spark, data_dir).collect()
    assert [row.term for row in fitted] == [
        "intercept",
        "bad_weather",
        "night",
        "rural",
        "pedestrian",
        "senior",
    ]
    assert [row.n_people for row in fitted] == x.sum(axis=0).tolist()
    beta = np.log([row.odds_ratio for row in fitted])
    gradient = x.T @ (killed - 1 / (1 + np.exp(-x @ beta))) - np.concatenate(
        [[0], beta[1:]]
    )
    assert np.abs(gradient).max() < 1e-7


def test_logistic_fit_converges_on_large_separable_counts():
    x = np.array([[1, 0], [1, 1]])
    trials = np.array([10**12, 10**9])
    killed = np.array([1, 10**9])
    beta = odds.fit_grouped_logistic(x, trials, killed)
    gradient = x.T @ (killed - trials / (1 + np.exp(-x @ beta))) - [0, beta[1]]
    assert np.abs(gradient).max() < 1e-4


@pytest.mark.parametrize("severities", [[], [1, 4], [2]])
def test_adjusted_odds_are_empty_unless_both_classes_are_present(spark, severities):
    people = [
        {"num_acc": "A", "id_usager": str(grav), "grav": grav} for grav in severities
    ]
    raw = make_register(
        spark, caract=[{"num_acc": "A", "jour": 1, "mois": 1}], usagers=people
    )
    assert odds.adjusted_death_odds(raw).count() == 0


@pytest.mark.parametrize("tables", ["small_sample_dir", "sample_dir"])
def test_severity_classifier_beats_class_prior_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = "SELECT num_acc, id_usager, grav, an FROM people JOIN accidents USING (num_acc) WHERE an >= 2000"
    people = cleaned(data_dir, sql)
    class_counts = Counter(row[2] for row in people if row[3] < 2024)
    predictions = queries.severity_classifier(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in predictions], [row[:3] for row in people if row[3] == 2024]
    )
    assert all(
        min(row[3:]) > 0 and math.isclose(sum(row[3:]), 1) for row in predictions
    )
    log_loss = -sum(math.log(row[2 + row.grav]) for row in predictions)
    assert log_loss < 0.95 * -sum(
        math.log(class_counts[row.grav] / class_counts.total()) for row in predictions
    )


def test_fatal_accidents_score_higher_and_scores_are_calibrated(spark, sample_dir):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    predictions = queries.fatal_accident_risk(spark, sample_dir).collect()
    labels_sql = "SELECT num_acc, n_killed NOTNULL FROM accidents LEFT JOIN deaths USING (num_acc) WHERE an = 2024"
    assert_same_rows([row[:2] for row in predictions], cleaned(sample_dir, labels_sql))
    fatal_scores, nonfatal_scores = (
        np.array([row.p_fatal for row in predictions if row.fatal == label])
        for label in (True, False)
    )
    assert (fatal_scores[:, None] > nonfatal_scores).mean() >= 0.65
    assert (
        1 / 1.5 < (fatal_scores.sum() + nonfatal_scores.sum()) / len(fatal_scores) < 1.5
    )


@pytest.mark.parametrize(
    ("model", "outcome"),
    [(risk.severity_classifier, "grav"), (risk.fatal_accident_risk, "fatal")],
)
def test_holdout_year_labels_do_not_leak_into_predictions(
    spark, awkward_dir, model, outcome
):
    raw = Register.from_parquet(spark, awkward_dir)
    holdout_df = (
        raw.accidents("an")
        .filter("an = 2024")
        .select("num_acc", F.lit(2).alias("rewritten"))
    )
    people_df = raw.table(PEOPLE).join(holdout_df, "num_acc", "left")
    relabelled = replace_table(
        raw, PEOPLE, people_df.withColumn("grav", F.coalesce("rewritten", "grav"))
    )
    expected, actual = (
        sorted(model(source).drop(outcome).collect(), key=repr)
        for source in (raw, relabelled)
    )
    assert expected and actual == [
        pytest.approx(tuple(row), abs=1e-6) for row in expected
    ]


@pytest.mark.parametrize("history", [[], [4], [1, 4]])
def test_unseen_severity_classes_have_nonzero_probability(spark, history):
    accidents = make_rows(
        "num_acc jour mois an", ("old", 1, 1, 2023), ("new", 1, 1, 2024)
    )
    people = make_rows(
        "num_acc id_usager grav",
        ("new", None, 2),
        *(("old", str(grav), grav) for grav in history),
    )
    (row,) = risk.severity_classifier(
        make_register(spark, caract=accidents, usagers=people)
    ).collect()
    assert (
        row[:3] == ("new", None, 2)
        and min(row[3:]) > 0
        and math.isclose(sum(row[3:]), 1)
    )


@pytest.mark.parametrize("tables", ["small_sample_dir", "sample_dir", "awkward_dir"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = "SELECT dep, mois, an FROM accidents WHERE dep NOTNULL AND an BETWEEN 2020 AND 2024"
    counts = Counter(cleaned(data_dir, sql))
    departments = {dep for dep, _, an in counts if an < 2024}
    rows = queries.monthly_accident_forecast(spark, data_dir).collect()
    keys = [(dep, mois) for dep in departments for mois in range(1, 13)]
    expected = [(*key, counts[(*key, 2024)], counts[(*key, 2023)]) for key in keys]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row.forecast < math.inf for row in rows)
    naive_error = sum((row.previous_year - row.actual) ** 2 for row in rows)
    assert sum((row.forecast - row.actual) ** 2 for row in rows) < naive_error


def test_holdout_year_does_not_leak_into_forecast(spark, awkward_dir):
    raw = Register.from_parquet(spark, awkward_dir)
    without_holdout = replace_table(
        raw, ACCIDENTS, raw.table(ACCIDENTS).filter("an <> 2024")
    )
    assert_same_rows(
        *(
            forecast.monthly_accident_forecast(source).drop("actual")
            for source in (raw, without_holdout)
        )
    )


def forecast_from_counts(spark, counts):
    """Return forecasts keyed by (department, month), given accident counts keyed by (department, year, month)."""
    accidents = [
        {
            "num_acc": f"{dep} {an} {mois} {i}",
            "jour": 1,
            "mois": mois,
            "an": an,
            "dep": dep,
        }
        for (dep, an, mois), n in counts.items()
        for i in range(n)
    ]
    rows = forecast.monthly_accident_forecast(
        make_register(spark, caract=accidents)
    ).collect()
    return {(row.dep, row.mois): row.forecast for row in rows}


def build_constant_counts(dep, n, years=range(2020, 2024)):
    return {(dep, an, mois): n for an in years for mois in range(1, 13)}


def test_forecast_preserves_department_seasonality(spark):
    seasonal_counts = {
        ("coast", 8): 30,
        ("coast", 1): 2,
        ("alps", 8): 2,
        ("alps", 1): 30,
    }
    forecasts = forecast_from_counts(
        spark,
        {
            (dep, an, mois): n
            for (dep, mois), n in seasonal_counts.items()
            for an in range(2020, 2024)
        },
    )
    assert forecasts == pytest.approx(
        {key: seasonal_counts.get(key, 0) for key in forecasts}, abs=1e-6
    )


def test_forecast_is_robust_to_outliers(spark):
    forecasts = forecast_from_counts(
        spark,
        {
            **build_constant_counts("01", 10),
            **build_constant_counts("75", 20),
            ("75", 2022, 3): 5_000,
        },
    )
    assert forecasts == pytest.approx(
        {(dep, mois): 10 if dep == "01" else 20 for dep, mois in forecasts}
    )


def test_forecast_adapts_to_newly_reporting_department(spark):
    forecasts = forecast_from_counts(
        spark,
        {
            **build_constant_counts("01", 100),
            **build_constant_counts("976", 50, years=[2023]),
        },
    )
    assert forecasts == pytest.approx(
        {(dep, mois): 100 if dep == "01" else 50 for dep, mois in forecasts}, rel=0.1
    )


def test_forecast_is_zero_when_history_is_a_single_outlier(spark):
    assert forecast_from_counts(spark, {("01", 2021, 5): 40}) == {
        ("01", mois): 0.0 for mois in range(1, 13)
    }


@pytest.mark.parametrize(
    "model",
    [
        queries.adjusted_death_odds,
        queries.severity_classifier,
        queries.fatal_accident_risk,
        queries.monthly_accident_forecast,
    ],
)
def test_models_return_no_rows_for_empty_tables(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []

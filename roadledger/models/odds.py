"""Odds ratios of death for each risk factor, adjusted for the other factors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger import codes
from roadledger.operators.frames import create_literal_df
from roadledger.plans.facts import casualty_measures, build_person_facts
from roadledger.register import Register

SENIOR_AGE = 65

_RESULT_COLUMNS = {"term": "string", "n_people": "bigint", "odds_ratio": "double"}
_MAX_NEWTON_STEPS = 200
_CONVERGENCE_TOLERANCE = 1e-12


def adjusted_death_odds(register: Register) -> DataFrame:
    """Estimate odds ratios of death by logistic regression, with a unit ridge penalty on all but the intercept.

    Five binary features split people into 32 groups, and the likelihood depends only on the number of
    people and deaths per group. A single aggregation therefore replaces a full scan per iteration, and
    the fit is exact. The result is empty unless the data contains both deaths and survivors.
    """
    terms = _model_terms()
    people = build_person_facts(register, "grav", "catu", "age", "atm", "lum", "agg")
    indicators = (
        term.eqNullSafe(True).cast("int").alias(name) for name, term in terms.items()
    )
    group_counts = people.groupBy(*indicators).agg(
        *casualty_measures("nb_victimes", "nb_tues")
    )
    table = np.array(sorted(group_counts.collect()), dtype=np.int64).reshape(
        -1, len(terms) + 2
    )
    x = table[:, :-2]
    n_people = table[:, -2]
    n_killed = table[:, -1]

    rows = []
    if 0 < n_killed.sum() < n_people.sum():
        odds_ratios = np.exp(fit_grouped_logistic(x, n_people, n_killed))
        rows = list(zip(terms, (n_people @ x).tolist(), odds_ratios.tolist()))
    return create_literal_df(people.sparkSession, rows, _RESULT_COLUMNS)


def fit_grouped_logistic(
    x: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Return coefficients that maximise the penalised binomial likelihood. The first column of `x` is the intercept."""
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    beta = np.zeros(x.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        p = 1 / (1 + np.exp(-x @ beta))
        gradient = x.T @ (successes - trials * p) - penalty @ beta
        step = np.linalg.solve((x.T * (trials * p * (1 - p))) @ x + penalty, gradient)
        # A full Newton step can overshoot far from the optimum, so cap the change in any group's log-odds at 1.
        beta += step / max(1.0, np.abs(x @ step).max())
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
    return beta


def _model_terms() -> dict[str, Column]:
    return {
        "intercept": F.lit(True),
        "bad_weather": F.col("atm").isin(*codes.BAD_WEATHER),
        "night": F.col("lum").isin(*codes.NIGHT),
        "rural": F.col("agg") == codes.RURAL,
        "pedestrian": F.col("catu") == codes.PEDESTRIAN,
        "senior": F.col("age") >= SENIOR_AGE,
    }

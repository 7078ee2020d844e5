import itertools
import random

import pytest
from pyspark.sql import functions as F

from roadledger.operators.history import validity_periods, validity_periods_in_chunks
from tests.building import make_df
from tests.comparing import assert_same_rows


def compute_reference_periods(key, log):
    state_changes = [
        next(run) for _, run in itertools.groupby(log, key=lambda event: event[1])
    ]
    end_times = [time for time, _ in state_changes[1:]] + [None]
    periods = [
        (state, start, end)
        for (start, state), end in zip(state_changes, end_times)
        if state is not None
    ]
    return [(key, version, *period) for version, period in enumerate(periods, 1)]


@pytest.mark.parametrize("chunk_length", [1, 7, 1_000])
def test_validity_periods_are_independent_of_chunk_length(
    spark, as_on_a_cluster, chunk_length
):
    rng, logs = random.Random(chunk_length), {}
    for key in [None, *range(40)]:
        times = [None] * rng.randrange(2) + sorted(
            rng.sample(range(100), rng.choice([0, 1, 3, 60]))
        )
        logs[key] = [(time, rng.choice([None, 1, 1, 1, 2])) for time in times]
    rows = [(key, time, state) for key, log in logs.items() for time, state in log]
    events_df = make_df(
        spark,
        {"key": "int", "time": "int", "state": "int"},
        rng.sample(rows, len(rows)),
    )
    expected = [
        period
        for key, log in logs.items()
        for period in compute_reference_periods(key, log)
    ]
    assert_same_rows(
        validity_periods_in_chunks(
            events_df, ["key"], "time", "state", F.floor(F.col("time") / chunk_length)
        ),
        expected,
    )
    assert_same_rows(validity_periods(events_df, ["key"], "time", "state"), expected)

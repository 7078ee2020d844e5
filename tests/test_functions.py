from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from roadledger.functions import calendar, geo, numbers, text
from tests.building import INT_MAX, INT_MIN, make_df


@pytest.fixture(params=[True, False], ids=["ansi", "not_ansi"], autouse=True)
def ansi_mode(request, settings):
    settings({"spark.sql.ansi.enabled": request.param})


def evaluate_expression(spark, columns, inputs, expression):
    df = make_df(
        spark, columns, [row if isinstance(row, tuple) else (row,) for row in inputs]
    )
    return [row[0] for row in df.select(expression).collect()]


def assert_string_cases(spark, function, cases):
    assert evaluate_expression(
        spark, {"x": "string"}, cases, function(F.col("x"))
    ) == list(cases.values())


def test_to_int_accepts_only_digits_with_optional_sign(spark):
    cases = {"07": 7, "+7": 7, "-1": -1, "2147483647": INT_MAX, "-2147483648": INT_MIN}
    cases |= dict.fromkeys(
        ["2147483648", " -1", "1 ", "1\n", "2.0", "1e3", "N/A", "-", "", "٣", None]
    )
    assert_string_cases(spark, numbers.to_int, cases)


def test_to_float_accepts_only_decimal_and_scientific_notation(spark):
    cases = {"1.5": 1.5, "-.5": -0.5, "2.": 2.0, "3": 3.0, "25e-2": 0.25}
    assert_string_cases(
        spark,
        numbers.to_float,
        cases | dict.fromkeys(["1,5", "NaN", "Infinity", "1.5f", "0x1p3", ".", None]),
    )


def test_hour_of_does_not_validate_range(spark):
    cases = {
        "07:45": 7,
        "7:45": 7,
        "25:00": 25,
        "0745": 745,
        " 07 :45": 7,
        "\t-3:00": -3,
        "07:45:10": 7,
    }
    assert_string_cases(
        spark,
        calendar.hour_of,
        cases | dict.fromkeys(["xx:45", ":45", "07h45", "7.0:45", "99999999999", None]),
    )


def test_clock_hour_accepts_only_valid_hours(spark):
    cases = {"00:00": 0, "7:45": 7, " 23 :1": 23, "9": 9}
    assert_string_cases(
        spark,
        calendar.clock_hour,
        cases | dict.fromkeys(["24:00", "0745", "007:00", "+7:00", ":45", None]),
    )


def test_invalid_dates_and_times_return_null(spark):
    columns = {"an": "int", "mois": "int", "jour": "int", "hrmn": "string"}
    invalid_dates = [
        (2023, 2, 29),
        (24, 1, 1),
        (2100, 1, 1),
        (2024, 13, 1),
        (2024, INT_MAX, INT_MIN),
        (None, 1, 1),
    ]
    rows = [
        (2024, 2, 29, "23:59"),
        (2024, 3, 31, "24:00"),
        *((*date_parts, "12:00") for date_parts in invalid_dates),
    ]
    dates = [date(2024, 2, 29), date(2024, 3, 31)]
    assert (
        evaluate_expression(spark, columns, rows, calendar.accident_date())
        == dates + [None] * 6
    )
    assert (
        evaluate_expression(spark, columns, rows, calendar.accident_time())
        == [datetime(2024, 2, 29, 23, 59)] + [None] * 7
    )


def test_to_minutes_ignores_daylight_saving(spark, settings):
    settings({"spark.sql.session.timeZone": "Europe/Paris"})
    timestamps = [datetime(2024, 3, 31, 1, 55), datetime(2024, 3, 31, 3, 0)]
    before, after = evaluate_expression(
        spark, {"x": "timestamp_ntz"}, timestamps, calendar.to_minutes(F.col("x"))
    )
    assert after - before == 65


def test_out_of_range_ages_return_null(spark):
    rows = [
        (2024, 2024),
        (2024, 1914),
        (2024, 1913),
        (2024, 2025),
        (INT_MAX, INT_MIN),
        (2024, None),
    ]
    assert (
        evaluate_expression(
            spark, {"an": "int", "an_nais": "int"}, rows, calendar.age_at_accident()
        )
        == [0, 110] + [None] * 4
    )


def test_rates_round_half_up_and_are_zero_without_positive_denominator(spark):
    rows = [(31, 4191), (115, 2120), (1, 800), (2, 1), (5, 0), (5, None)]
    rate = F.round(numbers.rate_per(F.col("n"), F.col("base")), 2)
    assert evaluate_expression(
        spark, {"n": "bigint", "base": "bigint"}, rows, rate
    ) == [0.74, 5.42, 0.13, 200.0, 0.0, 0.0]


def test_street_name_normalizes_case_and_whitespace_and_strips_house_number(spark):
    cases = dict.fromkeys([" 12\xa0 rue  de l'Été ", "RUE DE L'ÉTÉ"], "RUE DE L'ÉTÉ")
    cases |= {
        "3 4 quai": "4 QUAI",
        "12bis quai": "12BIS QUAI",
        "12 ": "12",
        "straße": "STRASSE",
        " \xa0": None,
    }
    assert_string_cases(spark, text.street_name, cases)


def test_kilometre_of_accepts_only_digits(spark):
    assert_string_cases(
        spark,
        text.kilometre_of,
        {"007": 7, "999999": 999999} | dict.fromkeys(["(1)", "-1", " 1", "1234567"]),
    )


def test_department_codes_are_normalized_or_derived_from_commune(spark):
    assert_string_cases(
        spark,
        text.tidy_department,
        {"1": "01", " 2a ": "2A", "75": "75", "971": "971", "": "", None: None},
    )
    assert_string_cases(
        spark,
        text.department_of_commune,
        {"01001": "01", "2A004": "2A", "97105": "971", "N/A": None},
    )


def test_coordinate_validation_grid_index_and_distance(spark):
    columns = {"lat": "float", "lon": "float"}
    lat = F.col("lat")
    lon = F.col("lon")
    coordinates = [
        (0.0, 1.0),
        (-90.0, 180.0),
        (0.0, -0.0),
        (90.5, 0.0),
        (float("nan"), 1.0),
    ]
    assert evaluate_expression(
        spark, columns, coordinates, geo.is_valid_position(lat, lon)
    ) == [True, True, False, False, False]
    assert evaluate_expression(
        spark, columns, [(-0.001, 0.0), (48.859, 0.0)], geo.grid_index(lat)
    ) == [-1, 4885]
    distance = geo.great_circle_metres(lat, lon, lat, F.lit(179.5))
    metres = evaluate_expression(spark, columns, [(0.0, -179.5), (0.0, -0.5)], distance)
    assert metres == pytest.approx([111_194.93, 20_015_086.8])

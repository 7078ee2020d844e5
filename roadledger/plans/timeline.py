"""Time series analyses of accidents.

Window functions run over daily counts rather than individual accidents, so each department's partition
is bounded at one row per day of the century, regardless of accident volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadledger.functions.calendar import accident_date, clock_hour
from roadledger.plans.facts import build_accident_facts
from roadledger.register import Register


def accidents_by_weekday_and_hour(register: Register) -> DataFrame:
    """Count accidents and deaths by weekday (1 is Monday) and hour; an invalid date or hour is grouped as null."""
    accidents_df = build_accident_facts(
        register, "an", "mois", "jour", "hrmn", "nb_tues"
    )
    weekday = F.weekday(accident_date()) + 1
    hour = clock_hour(F.col("hrmn"))
    grouped = accidents_df.groupBy(weekday.alias("weekday"), hour.alias("heure"))
    return grouped.agg(
        F.count("*").alias("nb_accidents"), F.sum("nb_tues").alias("nb_tues")
    )


def daily_accidents_rolling(register: Register) -> DataFrame:
    """Return daily accident counts per department, with rolling seven-day and year-to-date totals.

    Missing days are zero-filled across the register's full date range.
    """
    counts_df = _daily_counts(register)
    first_day, last_day = (
        counts_df.agg(F.unix_date(agg_fn("acc_date"))).scalar()
        for agg_fn in (F.min, F.max)
    )
    # Set the partition count explicitly, or Spark would coalesce the few departments into one partition.
    num_partitions = int(
        counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    departments_df = (
        counts_df.select("dep").distinct().repartition(num_partitions, "dep")
    )
    days_df = departments_df.select(
        "dep", F.explode(F.sequence(first_day, last_day)).alias("day")
    )
    calendar_df = days_df.select(
        "dep",
        F.date_from_unix_date("day").alias("acc_date"),
        F.lit(0).alias("nb_accidents"),
    )
    series = (
        calendar_df.unionByName(counts_df)
        .repartition(num_partitions, "dep")
        .groupBy("dep", "acc_date")
    )
    series = series.agg(F.sum("nb_accidents").alias("nb_accidents"))

    seven_day_window = Window.partitionBy("dep").orderBy("acc_date").rowsBetween(-6, 0)
    ytd_window = (
        Window.partitionBy("dep", F.year("acc_date"))
        .orderBy("acc_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return series.withColumns(
        {
            "nb_7_days": F.sum("nb_accidents").over(seven_day_window),
            "nb_year_to_date": F.sum("nb_accidents").over(ytd_window),
        }
    )


def unusual_accident_days(
    register: Register, weeks: int = 8, sigmas: float = 3.0, at_least: int = 3
) -> DataFrame:
    """Detect days with anomalously high accident counts in each department.

    The baseline is the mean count for the same weekday over the previous `weeks` weeks. Counts are assumed
    to be Poisson, so a day is flagged if it exceeds the baseline by more than `sigmas * sqrt(baseline)`
    and has `at_least` or more accidents. Days without a full lookback window are excluded.
    """
    counts_df = _daily_counts(register).withColumn("day", F.unix_date("acc_date"))
    lookback_window = (
        Window.partitionBy("dep", F.weekday("acc_date"))
        .orderBy("day")
        .rangeBetween(-7 * weeks, -7)
    )
    days_df = counts_df.withColumn(
        "baseline",
        F.coalesce(F.sum("nb_accidents").over(lookback_window), F.lit(0)) / weeks,
    )
    count = F.col("nb_accidents")
    baseline = F.col("baseline")
    has_history = F.col("day") >= counts_df.agg(F.min("day")).scalar() + 7 * weeks
    is_anomaly = (count >= at_least) & (count - baseline > sigmas * F.sqrt(baseline))
    return days_df.filter(has_history & is_anomaly).drop("day")


def _daily_counts(register: Register) -> DataFrame:
    accidents_df = register.accidents("an", "mois", "jour", "dep").select(
        "dep", accident_date().alias("acc_date")
    )
    counts_df = (
        accidents_df.dropna()
        .groupBy("dep", "acc_date")
        .agg(F.count("*").alias("nb_accidents"))
    )
    # This always-true filter stops the count column from being pruned, so all downstream branches reuse one shuffle.
    return counts_df.filter(F.col("nb_accidents") > 0)

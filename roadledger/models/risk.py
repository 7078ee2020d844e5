"""Injury risk models, trained on earlier years and scored on a later holdout year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.codes import SEVERITIES
from roadledger.functions.calendar import FIRST_YEAR
from roadledger.plans.facts import (
    VEHICLE_COUNTS,
    build_accident_facts,
    build_person_facts,
)
from roadledger.register import Register
from roadledger.sources.files import temporary_folder
from roadledger.sources.workspace import materialize, get_shared_dir
from roadledger.tables import PEOPLE

SCORED_YEAR = 2024

_ACCIDENT_FEATURES = (
    "lum",
    "agg",
    "inter",
    "atm",
    "col",
    "catr",
    "plan",
    "surf",
    "vma",
)
_PERSON_FEATURES = ("catu", "sexe", "secu1", "secu2", "catv", "obs")

_NUM_HASHED_FEATURES = 2**12
# Precision of the Gaussian prior on each coefficient. The regularisation weakens as the training set grows.
_PRIOR_PRECISION = 5.0
_ITERATIONS = 25


def severity_classifier(register: Register, year: int = SCORED_YEAR) -> DataFrame:
    """Return the actual severity `grav` and predicted probabilities `p_1` to `p_4` for each person in `year`."""
    people = build_person_facts(
        register, "an", "grav", "age", *_ACCIDENT_FEATURES, *_PERSON_FEATURES
    )
    engineered = {
        "age_band": F.floor(F.col("age") / 10),
        # Cross role with vehicle type: for a pedestrian, `catv` is the vehicle that hit them, not one they were in.
        "role_and_vehicle": F.concat_ws("/", "catu", "catv"),
    }
    features = [*_ACCIDENT_FEATURES, *_PERSON_FEATURES, *engineered]
    scored_df = predict_year(
        people.withColumns(engineered), PEOPLE.key, features, "grav", SEVERITIES, year
    )
    return scored_df.select(
        *PEOPLE.key,
        "grav",
        *(F.col("chances")[i].alias(f"p_{g}") for i, g in enumerate(SEVERITIES)),
    )


def fatal_accident_risk(register: Register, year: int = SCORED_YEAR) -> DataFrame:
    """Return the `fatal` label and predicted `p_fatal` per accident in `year`, using only scene and vehicle features."""
    accidents = build_accident_facts(
        register, "an", "nb_tues", *_ACCIDENT_FEATURES, *VEHICLE_COUNTS
    )
    capped_counts = {
        name: F.least(name, F.lit(3 if name == "n_vehicles" else 1))
        for name in VEHICLE_COUNTS
    }
    accidents = accidents.withColumns({**capped_counts, "fatal": F.col("nb_tues") > 0})
    scored_df = predict_year(
        accidents,
        ["num_acc"],
        [*_ACCIDENT_FEATURES, *VEHICLE_COUNTS],
        "fatal",
        (False, True),
        year,
    )
    return scored_df.select("num_acc", "fatal", F.col("chances")[1].alias("p_fatal"))


def predict_year(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    classes: Sequence[object],
    year: int,
) -> DataFrame:
    """Train a logistic regression on earlier years and return the rows of `year` with class probabilities in `chances`.

    Features are categorical and hashed, so no vocabulary is collected and unseen or missing codes are
    tolerated. Laplace smoothing adds one pseudo-observation per class: no probability is ever 0, and an
    unseen class or an empty training set gives a conservative estimate instead of an error.
    """
    df = materialize(
        df.filter(F.col("an").between(FIRST_YEAR, year)).select(
            *keys, "an", label, *features
        )
    )
    train_df = df.filter(F.col("an") < year)
    holdout_df = df.filter(F.col("an") == year)
    class_counts = dict(train_df.groupBy(label).count().collect())
    seen_classes = [value for value in classes if value in class_counts]
    n_train = sum(class_counts.values())

    if len(seen_classes) < 2:
        holdout_df = holdout_df.withColumn("_fitted", F.array(F.lit(1.0)))
    else:
        hasher = FeatureHasher(
            numFeatures=_NUM_HASHED_FEATURES,
            inputCols=list(features),
            categoricalCols=list(features),
            outputCol="features",
        )
        class_index = F.array_position(F.lit(seen_classes), F.col(label)) - 1
        examples = train_df.groupBy(class_index.alias("label"), *features).agg(
            F.count("*").alias("weight")
        )
        model = _fit(hasher.transform(examples), len(seen_classes), n_train)
        holdout_df = model.transform(hasher.transform(holdout_df)).withColumn(
            "_fitted", vector_to_array("probability")
        )

    def smoothed_probability(value: object) -> Column:
        probability = (
            F.col("_fitted")[seen_classes.index(value)]
            if value in seen_classes
            else F.lit(0.0)
        )
        return (n_train * probability + 1) / (n_train + len(classes))

    return holdout_df.select(
        *keys, label, F.array(*map(smoothed_probability, classes)).alias("chances")
    )


def _fit(examples: DataFrame, n_classes: int, n_rows: int) -> LogisticRegressionModel:
    """Fit a logistic regression on weighted distinct examples, whose count plateaus as the register grows."""
    spark = examples.sparkSession
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_PRECISION / n_rows,
        standardization=False,
        maxIter=_ITERATIONS,
    )
    model = estimator.fit(
        examples.withMetadata(
            "label", {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
        )
    )
    # Save and reload the model to drop its training summary. The summary references the session, which
    # Spark 4.1 cannot serialise for tasks once any metric has been observed in it.
    with temporary_folder(spark, get_shared_dir(spark), "model") as folder:
        model.write().session(spark).save(f"{folder}/model")
        return LogisticRegressionModel.read().session(spark).load(f"{folder}/model")

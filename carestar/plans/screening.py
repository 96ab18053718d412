"""How likely each patient has hypertension, learned from the blood pressures of diagnosed patients.

The model is a linear discriminant over a patient's mean systolic and diastolic pressure.  It needs only
counts, sums and products per group of patients, so one aggregate fits it whatever the number
of readings.  Patients are dealt into folds, and each is scored by a model of the other folds.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.plans.marts import HYPERTENSION_CODES

FOLDS = 5
#: Code and plausible range of each kind of reading; values outside count as the nearest bound.
PRESSURES = {"systolic": ("8480-6", 40, 300), "diastolic": ("8462-4", 20, 200)}
MOMENTS = ("patients", "systolic", "diastolic", "systolic_2", "diastolic_2", "product")


class Discriminant(NamedTuple):
    """Log-odds of a diagnosis: ``bias + systolic * a + diastolic * b``, and what stands for a missing mean."""

    bias: float
    weights: tuple[float, float]
    typical: tuple[float, float]


def pressure_profiles(patients: DataFrame, diagnoses: DataFrame, labs: DataFrame) -> DataFrame:
    """``patient_key, diagnosed, fold, systolic, diastolic`` for each known patient with a reading."""
    means = [
        F.avg(F.when(F.col("loinc_code") == code, F.greatest(F.lit(low), F.least(F.lit(high), "reading")))).alias(kind)
        for kind, (code, low, high) in PRESSURES.items()
    ]
    readings = labs.where(F.col("loinc_code").isin([code for code, _, _ in PRESSURES.values()])).select(
        "patient_key", "loinc_code", F.col("numeric_value").cast("double").alias("reading")
    )
    profiles = readings.where("patient_key is not null and reading is not null").groupBy("patient_key").agg(*means)
    known = diagnoses.where(F.col("condition_code").isin(*HYPERTENSION_CODES)).select("patient_key").distinct()
    return (
        profiles.join(patients.select("patient_key"), "patient_key", "left_semi")
        .join(known.withColumn("_known", F.lit(True)), "patient_key", "left")
        .select(
            "patient_key",
            F.col("_known").isNotNull().alias("diagnosed"),
            F.pmod(F.xxhash64("patient_key"), F.lit(FOLDS)).cast("int").alias("fold"),
            *PRESSURES,
        )
    )


def fit_discriminant(undiagnosed: np.ndarray, diagnosed: np.ndarray) -> Discriminant:
    """Fit from the ``MOMENTS`` of both groups; without patients in both, every score is the same."""
    groups = np.array([undiagnosed, diagnosed], float)
    count = groups[:, 0]
    odds = float(np.log((count[1] + 1) / (count[0] + 1)))
    if not count.all():
        return Discriminant(odds, (0.0, 0.0), (0.0, 0.0))
    means = groups[:, 1:3] / count[:, None]
    squares = groups[:, 3:].sum(axis=0)
    spread = np.array([[squares[0], squares[2]], [squares[2], squares[1]]]) - (means.T * count) @ means
    # One mm Hg of variance is added, so that few or equal patients still give a finite answer.
    weights = np.linalg.solve(spread / count.sum() + np.eye(2), means[1] - means[0])
    typical = groups[:, 1:3].sum(axis=0) / count.sum()
    return Discriminant(odds - float(weights @ means.mean(axis=0)), tuple(weights.tolist()), tuple(typical.tolist()))


def fit_folds(profiles: DataFrame) -> Mapping[int, Discriminant]:
    """For each fold, the model of all other folds' patients with both pressures."""
    sums = {
        "patients": F.count(F.lit(1)),
        "systolic": F.sum("systolic"),
        "diastolic": F.sum("diastolic"),
        "systolic_2": F.sum(F.col("systolic") * F.col("systolic")),
        "diastolic_2": F.sum(F.col("diastolic") * F.col("diastolic")),
        "product": F.sum(F.col("systolic") * F.col("diastolic")),
    }
    moments = np.zeros((FOLDS, 2, len(MOMENTS)))
    complete = profiles.where("systolic is not null and diastolic is not null")
    for row in complete.groupBy("fold", "diagnosed").agg(*[sums[m].alias(m) for m in MOMENTS]).collect():
        moments[row.fold, int(row.diagnosed)] = [row[m] for m in MOMENTS]
    return {fold: fit_discriminant(*np.delete(moments, fold, axis=0).sum(axis=0)) for fold in range(FOLDS)}


def hypertension_scores(profiles: DataFrame) -> DataFrame:
    """``patient_key, diagnosed, score``: the likelihood of hypertension, from 0 to 1.

    A patient's own diagnoses never enter their score.  Where one kind of pressure was never measured, the mean
    over the other folds stands for it.
    """
    models = fit_folds(profiles)
    score = F.lit(None).cast("double")
    for fold, model in models.items():
        terms = [
            F.coalesce(kind, F.lit(typical)) * F.lit(weight)
            for kind, weight, typical in zip(PRESSURES, model.weights, model.typical, strict=True)
        ]
        score = F.when(F.col("fold") == fold, 1 / (1 + F.exp(-(F.lit(model.bias) + terms[0] + terms[1])))).otherwise(score)
    return profiles.select("patient_key", "diagnosed", score.alias("score"))

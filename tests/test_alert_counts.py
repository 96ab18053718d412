"""High-risk alert counts equal a count over the materialised alert mart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carestar import jobs
from carestar.plans import marts
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_counts_match_the_pairs(spark, folder):
    path = data_dir(folder)
    x = jobs.Exports(spark, path)
    got = marts.high_risk_alert_counts(
        x.dim_patients("patient_key"), x.prescriptions(), x.allergies()
    ).first()
    alerts = jobs.medication_allergy_safety_alerts(spark, path).distinct()
    high = alerts.where(F.col("alert_severity") == marts.HIGH_RISK)
    brute = high.agg(F.count(F.lit(1)), F.count_distinct("patient_key")).first()
    assert (got.high_risk_alerts, got.patients_with_high_risk) == tuple(brute)
    assert got.high_risk_alerts > 0

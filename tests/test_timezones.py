"""Time windows do not depend on the session time zone (days are 24 hours, dates are UTC)."""

import pytest

from lakeloom.plans import checks, lakehouse, monitoring
from tests.support import normalized

JOBS = [
    lakehouse.landed_sla_report,
    lakehouse.metric_anomalies,
    monitoring.column_drift,
    monitoring.prediction_drift,
    monitoring.model_performance,
    checks.quality_history,
    checks.quality_alerts,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_across_a_daylight_saving_change(spark, odd_dir, job):
    # The windows end on 2024-04-01, right after Central Europe's change on 2024-03-31.
    in_utc = normalized(job(spark, odd_dir).collect())
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        in_berlin = normalized(job(spark, odd_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert in_utc == in_berlin

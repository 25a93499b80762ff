"""Reference SQL for the jobs in this package, by job name."""

from __future__ import annotations

from millrace.plans.signups_sql import REFERENCE_SQL as SIGNUP_SQL
from millrace.plans.steps_sql import REFERENCE_SQL as STEP_SQL
from millrace.plans.trips_sql import REFERENCE_SQL as TRIP_SQL


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SELECT over the input tables registered as views."""
    return {**TRIP_SQL, **SIGNUP_SQL, **STEP_SQL}

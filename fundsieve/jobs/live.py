"""Configure streaming jobs with the rules and static tables they depend on."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from fundsieve.jobs.build import Build
from fundsieve.sources.scratch import materialize
from fundsieve.streaming import alerts, monitors


def _materialize_static_table(build: Build, name: str) -> DataFrame:
    """Materialize a static table to avoid recomputing it for every micro-batch."""
    return materialize(build[name], name)


# Maps each streaming output table to its job and a function that returns the job's static inputs.
STREAMING_TABLES = {
    alerts.THRESHOLD_ALERTS: (
        alerts.raise_threshold_alerts,
        lambda build: [
            build.rules,
            _materialize_static_table(build, "high_risk_countries"),
            _materialize_static_table(build, "owner_risk"),
        ],
    ),
    alerts.STRUCTURING_ALERTS: (alerts.track_structuring, lambda build: [build.rules]),
    alerts.RAPID_MOVEMENT_ALERTS: (
        alerts.track_rapid_movement,
        lambda build: [build.rules],
    ),
    monitors.ACCOUNT_VELOCITY: (monitors.track_account_velocity, lambda build: []),
    monitors.LOAD_QUALITY: (
        monitors.watch_load_quality,
        lambda build: [build["settled_accounts"]],
    ),
}


def create_streaming_job(
    table_name: str, build: Build, trigger_interval: str | None = None
) -> Callable[[DataFrame], None]:
    """Return a function that updates one of the warehouse's `STREAMING_TABLES` from a raw transaction stream."""
    job, get_static_inputs = STREAMING_TABLES[table_name]
    static_inputs = get_static_inputs(build)
    return lambda stream_df: job(
        stream_df, build.warehouse, *static_inputs, every=trigger_interval
    )

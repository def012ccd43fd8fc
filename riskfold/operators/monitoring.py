"""Efficiency of the scheduler's task runs against the rate target and the time limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Records per minute a task is expected to process, and the minutes it may take.
RATE_TARGET_PER_MINUTE = 200
TIME_LIMIT_MINUTES = 15


def run_efficiency(task_runs: DataFrame) -> DataFrame:
    """Per task run: processing rate, rate and time scores, their mean and whether the SLA held.

    A NULL duration or record count makes every derived column NULL.
    """
    m = F.col("execution_time_minutes")
    r = F.col("records_processed").cast("double")
    known = m.isNotNull() & r.isNotNull()
    rate = F.when(m > 0, r / m).otherwise(F.lit(0.0))
    rate_score = F.least(rate / RATE_TARGET_PER_MINUTE, F.lit(2.0))
    time_score = F.lit(float(TIME_LIMIT_MINUTES)) / F.greatest(m, F.lit(1.0))
    overall = (rate_score + time_score) / 2

    def shown(x):
        return F.when(known, F.round(x, 2))

    return task_runs.select(
        "task_run_id",
        "run_id",
        "task_id",
        shown(rate).alias("processing_rate"),
        shown(rate_score).alias("rate_score"),
        shown(time_score).alias("time_score"),
        shown(overall).alias("overall_efficiency"),
        F.when(known, m <= TIME_LIMIT_MINUTES).alias("sla_met"),
    )


def daily_run_summary(task_runs: DataFrame) -> DataFrame:
    """One row per run and step: attempts, total duration, and what the last attempt processed and how it ended."""
    return task_runs.sparkSession.sql(
        """WITH steps AS (
          SELECT run_id, task_id, min(started_at) AS started_at, count(*) AS attempts,
            sum(execution_time_minutes) AS duration_minutes,
            max_by(struct(records_processed, state), struct(try_number, task_run_id)) AS last
          FROM {runs} GROUP BY run_id, task_id)
        SELECT run_id, task_id, min(started_at) OVER (PARTITION BY run_id) AS run_started_at, attempts,
          duration_minutes, last.records_processed, last.state
        FROM steps""",
        runs=task_runs,
    )

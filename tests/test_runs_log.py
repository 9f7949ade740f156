"""Run-log rules on built lines: repeated lines, a null finish counting as
latest, and the last non-blank line of a traceback."""

from __future__ import annotations

import datetime as dt

from coinmill import schemas
from coinmill.operators import runs

T = dt.datetime(2024, 5, 1, 8, 0, 0)


def line(run_id, status, started=T, finished=None, stage="fetch", rows=None, error=None):
    return (run_id, started, finished, "manual", status, stage, 1, rows, "usd", 20, error)


def test_states_restarts_and_daily_health(spark):
    # Made-up log lines, including a repeated line and a multi-line traceback.
    trace = "Traceback (most recent call last):\n  File \"x\", line 1\nValueError: boom  \n\n   \n"
    lines = [
        line(1, "success", finished=T + dt.timedelta(minutes=5), rows=20),
        line(1, "success", finished=T + dt.timedelta(minutes=5), rows=20),
        line(2, "failed", finished=T + dt.timedelta(minutes=1), error=trace),
        line(3, "success", finished=T + dt.timedelta(minutes=2), rows=10),
        line(3, "stopped", finished=None, stage="silver"),
        line(4, "running", started=T + dt.timedelta(days=1), error="  \n "),
        line(5, "Success", started=T + dt.timedelta(days=1), rows=None),
    ]
    df = spark.createDataFrame(lines, schemas.FETCH_RUNS)
    restart = {r["run_id"]: r for r in runs.runs_needing_restart(df).collect()}
    assert set(restart) == {2, 3, 4, 5}
    assert restart[2]["error_line"] == "ValueError: boom"
    assert restart[3]["status"] == "stopped" and restart[3]["stage_reached"] == "silver"
    assert restart[4]["error_line"] is None
    health = {r["day"]: r for r in runs.run_health_daily(df).collect()}
    first = health[T.date()]
    assert (first["runs"], first["succeeded"], first["failed"], first["stopped"]) == (3, 1, 1, 1)
    assert first["rows_fetched"] == 20
    assert first["failure_rate"] == 2 / 3
    second = health[(T + dt.timedelta(days=1)).date()]
    assert (second["runs"], second["succeeded"], second["rows_fetched"]) == (2, 0, 0)

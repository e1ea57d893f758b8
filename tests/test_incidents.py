"""Joins on time against nested loops (all runs, snapshots and log messages are made up)."""

import datetime as dt
import random
from collections import defaultdict

from commitlake import session
from commitlake.operators import incidents

START = dt.datetime(2024, 6, 1, 22, 30)
ERRORS = "container_name string, event_time timestamp, message string"


def moments(pick, count, step):
    return [START + dt.timedelta(minutes=step * pick.randrange(0, 9000 // step)) for _ in range(count)]


def error_rows(pick):
    return [(pick.choice(("a", "b", None)), t, pick.choice(("x", "y"))) for t in moments(pick, 500, 30)] * 2


def naive(row):
    return tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in row)


def test_errors_during_runs_equal_a_nested_loop(spark):
    session.configure(spark)
    pick = random.Random(1)
    errors, runs = error_rows(pick), []
    for k, start in enumerate(moments(pick, 60, 15)):
        length = pick.choice((None, 0, 15, 45, 60, 600, 1440, 5000, -30))
        runs.append((f"r{k}", "e", "FINISHED", start, None if length is None else start + dt.timedelta(minutes=length)))
    want = {}
    for run, experiment, status, start, end in runs:
        groups = defaultdict(list)
        for container, at, message in errors:
            if start <= at and (end is None or at <= end):
                groups[container].append((at, message))
        want |= {(run, c): (run, c, experiment, status, len(g), *min(g)) for c, g in groups.items()}
    frame = spark.createDataFrame(runs, "run_uuid string, experiment string, status string, start_time timestamp, end_time timestamp")
    got = {(r[0], r[1]): naive(r) for r in incidents.errors_during_runs(frame, spark.createDataFrame(errors, ERRORS)).collect()}
    assert got == want and len(want) > 80
    assert incidents.errors_during_runs(frame, spark.createDataFrame([], ERRORS)).count() == 0


def test_errors_after_landing_equal_a_sorted_scan(spark):
    session.configure(spark)
    pick = random.Random(2)
    errors = error_rows(pick)
    landed = {f"s{k:02d}": t + dt.timedelta(hours=5) for k, t in enumerate(moments(pick, 40, 30))}
    docs = [(s, t - dt.timedelta(minutes=m)) for s, t in landed.items() for m in (0, 0, 90)]
    groups = defaultdict(list)
    for container, at, _ in errors:
        before = [(t, s) for s, t in landed.items() if t <= at]
        if before:
            groups[(*max(before), container)].append(at)
    want = {(s, c, t, len(g), min(g)) for (t, s, c), g in groups.items()}
    frame = spark.createDataFrame(docs, "snapshot_object string, object_modified_at timestamp")
    assert {naive(r) for r in incidents.errors_after_landing(frame, spark.createDataFrame(errors, ERRORS)).collect()} == want
    assert incidents.errors_after_landing(frame.limit(0), spark.createDataFrame(errors, ERRORS)).count() == 0

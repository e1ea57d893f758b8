"""Reports on hand-worked rows. All people, addresses, messages and log lines are made up for the tests."""

import datetime as dt
import random

from commitlake.operators import drift, erasure, history, monitoring, tracking, transform
from tests.builders import AS_OF, doc, docs_frame

UTC = dt.timezone.utc


def day(number, month=1, **more):
    return dt.datetime(2024, month, number, tzinfo=UTC, **more)


def raw(spark, rows, *keep):
    return transform.transform_commits(docs_frame(spark, rows), AS_OF, keep=keep)


def tuples(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_periods_skip_unchanged_landings_and_reopen_for_returned_content(spark):
    rows = [doc(comments=c, modified=day(k), snapshot=f"s{k}") for k, c in ((1, 3), (2, 3), (3, 4), (5, 3))]
    rows += [rows[0], doc(sha="b" * 40, message=None), doc(sha=None)]
    versions = raw(spark, rows, "snapshot_object", "object_modified_at")
    got = history.commit_version_periods(versions)
    assert tuples(got.selectExpr("left(commit_sha, 1)", "version", "comment_count", "day(valid_from)", "day(valid_to)")) == [
        ("a", 1, 3, 1, 3), ("a", 2, 4, 3, 5), ("a", 3, 3, 5, None), ("b", 1, 3, 2, None),
    ]
    current = history.commit_history_upsert(versions)
    shared = [c for c in got.columns if c in current.columns]
    assert tuples(got.where("valid_to is null").select(shared)) == tuples(current.select(shared))


def test_reverts_are_linked_to_what_they_undo(spark):
    a, b, gone = "a" * 40, "b" * 40, "c" * 40
    note = "This reverts commit "
    rows = [
        doc(sha=a, date="2024-03-01T00:00:00Z"),
        doc(sha=b, date="2024-03-01T00:01:30Z", message=f"Undo\n\n{note}{a}.\n{note}{a}. {note}{gone}"),
        doc(sha="d" * 40, date=None, message=f"{note}{b}"),
        doc(sha="e" * 40, message=f"{note}{a}0 this reverts commit {a}"),
        doc(sha="f" * 40, message=None),
    ]
    got = history.reverted_commits(raw(spark, rows, "snapshot_object", "object_modified_at"))
    assert tuples(got) == [
        (b, a, "org/repo", True, "ines@kolar.example", 90),
        (b, gone, "org/repo", False, None, None),
        ("d" * 40, b, "org/repo", True, "ines@kolar.example", None),
    ]


def test_erasure_removes_one_domain_only_and_is_stable(spark):
    rows = [
        doc(email=" Ana@Gone.example\n", message="Fix\nSigned-off-by: Ana <ana@GONE.example>\n\nend", committer=("Bo", "bo@stay.example", "d")),
        doc(email="x@sub.gone.example", message="x@gone.example"),
        doc(email=None, message=None),
        (None, None, None, None, None, None, None),
    ]
    docs = docs_frame(spark, rows)
    once = erasure.erase_contributors(docs, "gone.example")
    assert once.schema.simpleString() == docs.schema.simpleString()
    got, before = once.collect(), docs.collect()
    assert tuple(got[0]["commit"]["author"]) == (None, None, "2024-03-06T21:40:00Z") and got[0]["commit"]["committer"]["name"] == "Bo"
    assert got[0]["commit"]["message"] == "Fix\n\nend"
    assert got[1]["commit"]["message"] == "" and got[1]["commit"]["author"] == before[1]["commit"]["author"]
    assert got[2:] == before[2:] and erasure.erase_contributors(once, "gone.example").collect() == got
    assert erasure.changed_documents(docs, "gone.example").count() == 2


def entries(spark, rows):
    return spark.createDataFrame(rows, "container_name string, level string, event_time timestamp, message string")


def test_error_signatures_hide_numbers(spark):
    rows = [
        ("web", "Error", day(3), "req=4f0a took 12.5 ms\nat line 3"),
        ("web", None, day(1), "req=77 took 1.25 ms"),
        ("web", "ERROR", day(2), "req=b2 took 0.1 ms"),
        (None, "info", day(1), "ERROR abc x9y é1"),
        ("web", "info", day(1), "error 5"),
        ("web", "error", day(1), None),
    ]
    got = monitoring.log_error_signatures(entries(spark, rows)).selectExpr("container_name", "signature", "entries", "day(first_seen)", "day(last_seen)")
    assert tuples(got) == [("web", "req=# took #.# ms", 2, 2, 3), ("web", None, 1, 1, 1), (None, "ERROR abc # é#", 1, 1, 1)]


def test_training_trend_takes_latest_values_of_finished_runs(spark):
    runs = [("a", "x", day(1), day(1, second=10), "FINISHED"), ("b", "x", day(1), None, "FINISHED"), ("c", "x", day(1), day(2), "FAILED"), ("d", None, day(2), day(2), "RUNNING")]
    metrics = [("a", "test_f1", 0, day(9), 0.1), ("a", "test_f1", 1, day(1), 0.5), ("b", "test_f1", 0, day(1), 0.7), ("b", "test_accuracy", 0, day(1), 0.5),
               ("b", "test_accuracy", 0, day(1), float("nan")), ("c", "test_f1", 0, day(1), 0.9), ("z", "test_f1", 0, day(1), 0.9)]
    got = tracking.training_trend_daily(
        spark.createDataFrame(runs, "run_uuid string, experiment string, start_time timestamp, end_time timestamp, status string"),
        spark.createDataFrame(metrics, "run_uuid string, key string, step long, logged_at timestamp, value double"),
    )
    assert tuples(got) == [("x", dt.date(2024, 1, 1), 3, 2, 10.0, None, 0.6), (None, dt.date(2024, 1, 2), 1, 0, None, None, None)]


def test_drift_equals_the_greatest_distance_of_shares(spark):
    pick = random.Random(5)
    rows = [(day(pick.choice([1, 1, 2, 3])), pick.choice([None, 0, 1, 5, 9]), pick.random() if k % 3 else -1.5) for k in range(90)]
    got = drift.feature_drift_daily(spark.createDataFrame(rows, "object_modified_at timestamp, p int, q double"), ["p", "q"]).collect()
    assert len(got) == 6
    for row in got:
        at = 1 + "pq".index(row["feature"])
        every = [r[at] or 0 for r in rows]
        mine = [r[at] or 0 for r in rows if r[0].date() == row["day"]]
        gap = max(abs(sum(v <= x for v in mine) / len(mine) - sum(v <= x for v in every) / len(every)) for x in every)
        assert row["rows"] == len(mine) and abs(row["drift"] - gap) < 1e-12
        assert abs(row["mean_value"] - sum(mine) / len(mine)) < 1e-9 and abs(row["overall_mean"] - sum(every) / len(every)) < 1e-9


def test_landing_delay_and_rebase_gaps(spark):
    person = ("Bo", "bo@stay.example", "2024-03-31T00:00:00Z")
    rows = [
        doc(date="2024-01-01T00:00:00Z", ingested="2024-01-01T12:00:00.000000"),
        doc(date="2024-02-10T00:00:00Z", ingested="2024-02-20T00:00:00.000000", committer=person),
        doc(date=None, repo=None),
    ]
    assert tuples(monitoring.landing_delay_by_repo(raw(spark, rows))) == [("org/repo", 2, 2, 126.0, 240.0, 1), *tuples(monitoring.landing_delay_by_repo(raw(spark, rows[2:])))]
    assert {r["source_repository"]: tuple(r)[1:] for r in monitoring.rebased_commits(raw(spark, rows)).collect()}["org/repo"] == (2, 1, 50.0)


def test_bot_share_and_error_rate(spark):
    rows = [doc(email=e) for e in ("dep[bot]@x.example", "DEP[bot]@x.example ", "other[bot]@x.example", "bo@stay.example")]
    assert tuples(monitoring.bot_commit_share(raw(spark, rows))) == [("org/repo", 4, 3, 75.0, 2)]
    lines = entries(spark, [("web", "ERROR", day(1), "a"), ("web", None, day(1), "b"), ("web", "info", day(2), "c")])
    assert tuples(monitoring.log_error_rate(lines)) == [("web", dt.date(2024, 1, 1), 2, 1, 50.0), ("web", dt.date(2024, 1, 2), 1, 0, 0.0)]


def test_relanding_and_retention(spark):
    rows = [doc(comments=1, snapshot="s1"), doc(comments=2, snapshot="s2"), doc(comments=2, snapshot="s2"), doc(sha="b" * 40)]
    assert tuples(monitoring.commit_relanding(raw(spark, rows, "snapshot_object"))) == [("org/repo", 2, 1, 1, 2)]
    active = [doc(email=e, date=f"2024-{m}-15T00:00:00Z") for e, m in (("a@x.example", "01"), ("b@x.example", "01"), ("A@x.example", "02"), ("c@x.example", "02"), ("b@x.example", "03"))]
    got = monitoring.contributor_retention(raw(spark, active))
    assert tuples(got) == [("org/repo", dt.date(2024, 1, 1), 2, 0, 0.0), ("org/repo", dt.date(2024, 2, 1), 2, 1, 50.0), ("org/repo", dt.date(2024, 3, 1), 1, 0, 0.0)]

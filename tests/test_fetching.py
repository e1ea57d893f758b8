"""Fetch rounds over recorded responses, and the paging REST source (all responses are made up)."""

import datetime as dt
import json
import tempfile

import pytest

from commitlake.plans import fetching
from commitlake.plans.api import NoCommitsFetched
from commitlake.plans.pipeline import new_warehouse
from commitlake.sources import rest
from tests.builders import AS_OF

REPOSITORIES = "repo_name string, owner string, per_page int, enabled boolean"
RESPONSES = "response_id long, repo string, requested_at timestamp, http_status int, body string"


def item(sha, parents=1):
    return {"sha": sha, "commit": {"message": "Fix"}, "parents": [{"sha": "f" * 40}] * parents}


def page(*shas):
    return json.dumps([item(s, 2 if s.startswith("m") else 1) for s in shas])


def at(hour):
    return AS_OF - dt.timedelta(hours=24 - hour)


def test_rounds_land_only_what_is_new(spark):
    names = ("good", "empty", "limited", "broken", "silent", "unasked", "off")
    repositories = spark.createDataFrame([(n, "o", 50, n != "off") for n in names], REPOSITORIES)
    answers = [
        (1, "good", at(1), 200, page("old")),
        (2, "good", at(2), 200, page("m2", "c1", "c1")),
        (3, "empty", at(1), 200, "[]"),
        (4, "limited", at(1), 200, page("x")),
        (5, "limited", at(1), 403, '{"message": "limit"}'),
        (6, "broken", at(1), 200, '[{"sha": "a'),
        (7, "silent", at(1), None, None),
        (8, "off", at(1), 200, page("y")),
    ]
    wh = new_warehouse(spark, "fetch-test")

    def fetch(rows, as_of):
        report = fetching.fetch_round(wh, repositories, spark.createDataFrame(rows, RESPONSES), as_of, f"{wh.location}/landing")
        return {r[0]: tuple(r)[1:] for r in report.collect()}

    nothing = ("failed", 0, 0, 0)
    first = {"good": ("fetched", 3, 1, 2), "empty": ("fetched", 0, 0, 0), "limited": nothing, "broken": nothing, "silent": nothing, "unasked": nothing}
    assert fetch(answers, AS_OF) == first
    with pytest.raises(NoCommitsFetched):
        fetch(answers, AS_OF + dt.timedelta(hours=1))
    answers += [(9, "good", at(3), 200, page("c4", "m3", "m2", "c1")), (10, "limited", at(3), 200, page("x"))]
    assert fetch(answers, AS_OF + dt.timedelta(hours=2)) == first | {"good": ("fetched", 2, 1, 1), "limited": ("fetched", 1, 0, 1)}
    assert {tuple(r) for r in fetching.fetched_heads(wh).collect()} == {("good", "c4"), ("limited", "x")}


def test_the_source_pages_back_to_the_known_commit(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    pages = {"a": [("6", "5"), ("4", "3"), ("2", "1")], "b": [("6", "5"), ("4",)], "c": [("6", "5")]}
    for repo, parts in pages.items():
        for k, shas in enumerate(parts, 1):
            with open(f"{folder}/{repo}{f'.page{k}' if k > 1 else ''}.json", "w") as handle:
                handle.write(page(*shas))
    rows = [("a", 2, True, "3"), ("b", 2, True, None), ("c", 2, True, "1")]
    repositories = spark.createDataFrame(rows, "repo_name string, per_page int, enabled boolean, known_sha string")
    got = rest.fetch_commits(spark, repositories, AS_OF, transport="file", base_url=folder, pages="5").select("source_repository", "sha").collect()
    # The second page of c is missing, so nothing of it is kept.
    assert sorted(map(tuple, got)) == [("a", "4"), ("a", "5"), ("a", "6"), ("b", "4"), ("b", "5"), ("b", "6")]

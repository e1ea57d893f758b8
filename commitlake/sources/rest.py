"""A distributed REST source: the newest commits of each configured repository.

One input partition per repository, so fetches run in parallel on executors and a failing
repository only loses its own partition. Each partition makes one request for one page
(``per_page`` commits, default 50) with a timeout; an error, a non-200 status or a body that
is not a JSON array yields no rows for that repository. There is no retry.

A repository that was fetched before can name its newest commit of then (``known_sha``): only newer ones
are returned, and with the option ``pages`` the source asks for further pages until it meets that commit.

The transport is injectable: ``transport=http`` (default) calls ``<base_url>/repos/<repo>/commits``;
``transport=file`` reads ``<base_url>/<owner>__<name>.json`` instead (``.page2.json`` and so on for further
pages), for tests and replays.
"""

from __future__ import annotations

import json
import logging
import urllib.request
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from commitlake import session
from commitlake.sources.api import ingestion_stamp

log = logging.getLogger(__name__)

SCHEMA = (
    "sha string, commit struct<author: struct<name: string, email: string, date: string>, "
    "committer: struct<name: string, email: string, date: string>, message: string, comment_count: bigint>, "
    "parents array<struct<sha: string>>, source_repository string, ingestion_timestamp string"
)


class NoCommitsFetched(RuntimeError):
    """No repository returned a commit."""


class RepositoryPartition(InputPartition):
    def __init__(self, repo: str, per_page: int, known_sha: str | None):
        super().__init__((repo, per_page, known_sha))
        self.repo = repo
        self.per_page = per_page
        self.known_sha = known_sha


def _fetch(options: dict[str, str], repo: str, per_page: int, page: int) -> Any:
    transport = options.get("transport", "http")
    base = options.get("base_url", "https://api.github.com").rstrip("/")
    timeout = float(options.get("timeout", "30"))
    if transport == "file":
        with open(f"{base}/{repo.replace('/', '__')}{f'.page{page}' if page > 1 else ''}.json", encoding="utf-8") as handle:
            return json.load(handle)
    request = urllib.request.Request(
        f"{base}/repos/{repo}/commits?per_page={per_page}&page={page}",
        headers={"Accept": "application/vnd.github+json", "User-Agent": "commitlake"},
    )
    if options.get("token"):
        request.add_header("Authorization", f"Bearer {options['token']}")
    with urllib.request.urlopen(request, timeout=timeout) as response:
        if response.status != 200:
            return None
        return json.loads(response.read().decode("utf-8"))


def _person(value: Any) -> tuple | None:
    if not isinstance(value, dict):
        return None
    return tuple(value.get(k) if isinstance(value.get(k), str) else None for k in ("name", "email", "date"))


def _document(item: Any, repo: str, stamp: str) -> tuple:
    item = item if isinstance(item, dict) else {}
    commit = item.get("commit")
    commit_row = None
    if isinstance(commit, dict):
        count = commit.get("comment_count")
        commit_row = (
            _person(commit.get("author")),
            _person(commit.get("committer")),
            commit.get("message") if isinstance(commit.get("message"), str) else None,
            count if isinstance(count, int) and not isinstance(count, bool) else None,
        )
    parents = item.get("parents")
    parent_rows = (
        [((p.get("sha") if isinstance(p, dict) else None),) for p in parents] if isinstance(parents, list) else None
    )
    sha = item.get("sha") if isinstance(item.get("sha"), str) else None
    return (sha, commit_row, parent_rows, repo, stamp)


class RestCommitReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = options

    def partitions(self) -> list[RepositoryPartition]:
        repos = json.loads(self.options.get("repositories", "[]"))
        return [RepositoryPartition(r["repo"], int(r.get("per_page") or 50), r.get("known_sha")) for r in repos]

    def read(self, partition: RepositoryPartition) -> Iterator[tuple]:
        stamp, documents = self.options.get("ingestion_timestamp", ""), []
        try:
            for page in range(1, int(self.options.get("pages", "1")) + 1):
                items = _fetch(self.options, partition.repo, partition.per_page, page)
                if not isinstance(items, list):
                    raise ValueError("the response is no list of commits")
                found = [_document(item, partition.repo, stamp) for item in items[: partition.per_page]]
                known = next((k for k, d in enumerate(found) if d[0] and d[0] == partition.known_sha), None)
                documents += found[:known]
                if known is not None or len(found) < partition.per_page:
                    break
        except Exception as error:
            # Nothing of a repository is kept unless all its pages came, or a gap would stay behind its newest commit.
            log.warning("fetching %s failed: %s", partition.repo, error)
            return
        yield from documents


class RestCommitSource(DataSource):
    """``spark.read.format("rest_commits")`` after ``spark.dataSource.register(RestCommitSource)``."""

    @classmethod
    def name(cls) -> str:
        return "rest_commits"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> RestCommitReader:
        return RestCommitReader(dict(self.options))


def fetch_commits(spark: SparkSession, repositories: DataFrame, as_of, **options: str) -> DataFrame:
    """Fetch one page of newest commits for every enabled repository of ``repositories``.

    The repository list is a small configuration table; only its names, page sizes and, if it has
    the column, ``known_sha`` are passed to the source. Raises ``NoCommitsFetched`` when no repository returned a commit.
    """
    spark.dataSource.register(RestCommitSource)
    known = F.col("known_sha") if "known_sha" in repositories.columns else F.lit(None)
    enabled = repositories.where(F.col("enabled")).select(F.col("repo_name").alias("repo"), "per_page", known.cast("string").alias("known_sha"))
    repos = [r.asDict() for r in enabled.orderBy("repo").collect()]
    df = (
        spark.read.format("rest_commits")
        .options(**options)
        .option("repositories", json.dumps(repos))
        .option("ingestion_timestamp", ingestion_stamp(as_of))
        .load()
    )
    # Later actions read the stored rows; each would send the requests again otherwise.
    df = session.checkpoint(df)
    if df.isEmpty():
        raise NoCommitsFetched("no repository returned a commit")
    return df

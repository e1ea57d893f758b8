"""Tables of which a batch rewrites only the partitions it touches (all commits and people are made up)."""

import datetime as dt
from pathlib import Path

from commitlake.operators import history, transform
from commitlake.plans import erasure
from commitlake.plans.history import MERGED_TABLE, merge_history
from commitlake.plans.pipeline import new_warehouse
from commitlake.sources.warehouse import RAW
from tests.builders import AS_OF, doc, docs_frame


def files(warehouse, table):
    """The data files of each partition."""
    folder = Path(warehouse.location.removeprefix("file:")) / f"{warehouse.database(RAW)}.db" / table
    return {p.name: {f.name for f in p.glob("*.parquet")} for p in folder.glob("*=*")}


def landing(day, shas, comments):
    at = dt.datetime(2024, 3, day, tzinfo=dt.timezone.utc)
    return [doc(sha=s, comments=comments, snapshot=f"commits-multi/{at:%Y-%m-%d}/00-00-00.json", modified=at) for s in shas]


def test_a_batch_rewrites_only_its_buckets(spark):
    def versions(rows):
        return transform.transform_commits(docs_frame(spark, rows), AS_OF, keep=("snapshot_object", "object_modified_at"))

    batches = [landing(1, [f"{k:040x}" for k in range(60)], 1), landing(3, [f"{7:040x}", "A" * 40, None], 3), landing(2, [f"{7:040x}", f"{8:040x}"], 2)]
    wh = new_warehouse(spark, "merge-test")
    merge_history(wh, versions(batches[0]), buckets=16)
    for batch in [*batches[1:], batches[1]]:
        before = files(wh, MERGED_TABLE)
        touched = merge_history(wh, versions(batch))
        after = files(wh, MERGED_TABLE)
        assert {k for k in after if after[k] != before.get(k)} == {f"bucket={b}" for b in touched} != after.keys()
        stored = wh.read(RAW, MERGED_TABLE)
        assert stored.count() == stored.select("commit_sha").distinct().count()
    want = history.commit_history_upsert(versions([r for b in batches for r in b]))
    assert sorted(map(tuple, wh.read(RAW, MERGED_TABLE).select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_erasure_replaces_only_days_with_the_domain(spark):
    rows = landing(1, ["a" * 40], 0) + landing(2, ["b" * 40], 0)
    rows += [doc(sha="c" * 40, email="Ada@Gone.example ", modified=dt.datetime(2024, 3, 2, 5, tzinfo=dt.timezone.utc))]
    wh = new_warehouse(spark, "erasure-test")
    erasure.store_documents(wh, docs_frame(spark, rows))
    before = files(wh, erasure.DOCUMENTS_TABLE)
    assert tuple(erasure.erase_stored(wh, "gone.example").first()) == (1, 1)
    after = files(wh, erasure.DOCUMENTS_TABLE)
    assert [k for k in sorted(after) if after[k] != before[k]] == ["landed_on=2024-03-02"]
    stored = wh.read(RAW, erasure.DOCUMENTS_TABLE)
    assert stored.count() == 3 and stored.where("commit.author.email is null and commit.author.date is not null").count() == 1
    assert tuple(erasure.erase_stored(wh, "gone.example").first()) == (0, 0) and files(wh, erasure.DOCUMENTS_TABLE) == after


def test_a_batch_of_history_is_shuffled_once(spark, tmp_path):
    from commitlake.operators import transform
    from commitlake.plans.history import merge_history
    from commitlake.sources.warehouse import Warehouse
    from tests.builders import AS_OF, doc, docs_frame

    shuffles = []

    class Watched(Warehouse):
        def replace_partitions(self, layer, name, df, partition, dealt=False):
            shuffles.append((df._jdf.queryExecution().executedPlan().toString().count("Exchange "), dealt))
            super().replace_partitions(layer, name, df, partition, dealt)

    rows = docs_frame(spark, [doc(sha=c * 40) for c in "abc"])
    versions = transform.transform_commits(rows, AS_OF, keep=("snapshot_object", "object_modified_at"))
    warehouse = Watched(spark, str(tmp_path), namespace="once_")
    merge_history(warehouse, versions)
    merge_history(warehouse, versions)
    assert shuffles == [(1, True), (1, True)] and warehouse.read("raw", "current_commits").count() == 3

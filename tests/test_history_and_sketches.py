"""History upsert, top-k and approximate summaries against exact or brute-force answers."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from commitlake.functions.text import author_key
from commitlake.operators import history, sketches, topk
from commitlake.plans import history as history_jobs
from commitlake.plans.commits import raw_commits


def test_snapshots_applied_one_at_a_time_equal_one_pass(spark, data_dir):
    versions = history_jobs.commit_versions(spark, data_dir).cache()
    one_pass = history.commit_history_upsert(versions)
    state = versions.limit(0)
    groups = (
        versions.select("snapshot_object", "object_modified_at").distinct()
        .orderBy("object_modified_at", "snapshot_object").collect()
    )
    chunk = max(1, len(groups) // 5)
    for i in range(0, len(groups), chunk):
        batch = versions.where(F.col("snapshot_object").isin([g[0] for g in groups[i:i + chunk]]))
        state = history.upsert(state, batch).cache()
    incremental = state.drop("object_modified_at")
    assert sorted(map(tuple, incremental.collect()), key=str) == sorted(map(tuple, one_pass.collect()), key=str)
    versions.unpersist()


def test_top_k_matches_a_single_window(spark):
    rows = [("hot", f"a{i % 50}", i % 7) for i in range(2000)] + [("cold", f"b{i}", i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, author string, n int").groupBy("g", "author").agg(F.sum("n").alias("commits"))
    order = [F.col("commits").desc(), F.col("author").asc()]
    got = topk.top_k_per_group(df, ["g"], order, 10, ["author"], splits=8)
    brute = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).where("rank <= 10")
    assert sorted(map(tuple, got.select("g", "rank", "author", "commits").collect())) == sorted(
        map(tuple, brute.select("g", "rank", "author", "commits").collect())
    )


def test_distinct_author_estimates_are_within_bounds(spark, data_dir):
    raw = raw_commits(spark, data_dir)
    exact = {
        r[0]: r[1]
        for r in raw.select("source_repository", author_key(F.col("author_email")).alias("a"))
        .where("a <> ''").groupBy("source_repository").agg(F.countDistinct("a")).collect()
    }
    estimates = sketches.approx_distinct_authors(raw).collect()
    assert {r["source_repository"] for r in estimates} == {r[0] for r in raw.select("source_repository").distinct().collect()}
    for r in estimates:
        # A repository whose addresses are all blank has no authors.
        e = exact.get(r["source_repository"], 0)
        bound = 2 if e < 40 else 0.05 * e
        assert abs(r["authors_estimate"] - e) <= bound


def test_quantile_ranks_are_within_one_percent(spark, data_dir):
    raw = raw_commits(spark, data_dir)
    kept = raw.where(F.col("commit_sha").isNotNull() & F.col("author_date").isNotNull())
    lengths = {}
    for r in kept.select("source_repository", "message_length").collect():
        lengths.setdefault(r[0], []).append(r[1])
    for r in sketches.approx_message_length_quantiles(raw).collect():
        values = sorted(lengths[r["source_repository"]])
        n = len(values)
        assert r["rows"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            import math
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_heavy_hitters(spark, data_dir):
    raw = raw_commits(spark, data_dir)
    n = raw.count()
    exact = {r[0]: r[1] for r in raw.groupBy(author_key(F.col("author_email"))).count().collect()}
    got = {r["author"]: r["rows_estimate"] for r in sketches.approx_top_authors(raw).collect()}
    assert all(a in got for a, c in exact.items() if c >= 0.01 * n)
    assert all(exact[a] >= 0.009 * n and abs(c - exact[a]) <= 0.001 * n for a, c in got.items())


def test_stored_history_upserted_batch_by_batch_equals_one_pass(spark, data_dir):
    from commitlake.plans import pipeline

    versions = history_jobs.commit_versions(spark, data_dir).cache()
    wh = pipeline.new_warehouse(spark, "history-test")
    groups = (
        versions.select("snapshot_object", "object_modified_at").distinct()
        .orderBy("object_modified_at", "snapshot_object").collect()
    )
    chunk = max(1, len(groups) // 4)
    for i in range(0, len(groups), chunk):
        batch = versions.where(F.col("snapshot_object").isin([g[0] for g in groups[i:i + chunk]]))
        before = set(wh.read("raw", history_jobs.HISTORY_TABLE).inputFiles()) if i else set()
        history_jobs.upsert_history(wh, batch)
        assert before <= set(wh.read("raw", history_jobs.HISTORY_TABLE).inputFiles())
    one_pass = sorted(map(tuple, history.commit_history_upsert(versions).collect()), key=str)
    assert sorted(map(tuple, history_jobs.read_history(wh).collect()), key=str) == one_pass
    history_jobs.compact_history(wh)
    assert wh.read("raw", history_jobs.HISTORY_TABLE).count() == len(one_pass)
    assert sorted(map(tuple, history_jobs.read_history(wh).collect()), key=str) == one_pass
    versions.unpersist()


def test_identity_clusters_follow_a_long_chain(spark):
    from commitlake.operators import identity

    # Made-up authors: a chain a0 - n0 - a1 - n1 - ... where neighbours share one name.
    n = 40
    rows = []
    for i in range(n):
        rows.append((f"a{i:03d}@example.org", f"name-{i}"))
        rows.append((f"a{i:03d}@example.org", f"name-{i - 1}" if i else "solo"))
    rows.append(("lonely@example.org", "Nobody Else"))
    raw = spark.createDataFrame(rows, "author_email string, author_name string")
    got = {r["author"]: (r["cluster_id"], r["cluster_size"]) for r in identity.author_identity_clusters(raw).collect()}
    assert all(v == ("a000@example.org", n) for k, v in got.items() if k.startswith("a"))
    assert got["lonely@example.org"] == ("lonely@example.org", 1)


def test_identity_clusters_send_no_table_through_the_driver(spark):
    from commitlake.operators import identity

    # Made-up authors, few enough for Spark to broadcast them if it may.
    raw = spark.createDataFrame([("a@example.org", "A"), ("b@example.org", "A")], "author_email string, author_name string")
    plan = identity.author_identity_clusters(raw)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

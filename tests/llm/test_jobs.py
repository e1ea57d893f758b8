"""The digests that jobs return, over a small table of their own."""

import hashlib

from commitlake.llm import jobs


def test_secret_spans_job(spark, tmp_path):
    # Made-up credentials for the test.
    texts = {1: "password = abcdef1 and AKIA" + "Q7" * 8, 2: "0123456789abcdef" * 2, 3: None, 4: "token: abc"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in jobs.secret_spans(spark, str(tmp_path)).collect()}
    spans = {1: "assign:0:18,access:23:43", 2: "hex:0:32", 3: "", 4: ""}
    assert {k: r["spans"] for k, r in got.items()} == spans
    assert {k: r["base_sha256"] for k, r in got.items()} == {k: hashlib.sha256(s.encode()).hexdigest() for k, s in spans.items()}
    assert [(r["n_assign"], r["n_access"], r["n_hex"]) for _, r in sorted(got.items())] == [(1, 1, 0), (0, 0, 1), (0, 0, 0), (0, 0, 0)]

"""Documents that the tests build: copies, shared passages and odd rows, all made up."""

from __future__ import annotations

import random

NULL_ID = -(1 << 63)
SCHEMA = "doc_id long, text string, n_tokens long, part string"


def documents(spark, seed: int = 5, count: int = 120):
    """Random texts with shared passages, then null and empty texts, a null id, repeated rows and ids,
    periodic text and one long text. Two extra columns clash with names that operators use."""
    pick = random.Random(seed)
    words = [w + e for w in "the a of river stone Anna walks 12 km été Straße 日本 end".split() for e in ("", ".")]
    passages = [" ".join(pick.choice(words) for _ in range(pick.randrange(5, 60))) for _ in range(12)]
    texts = ["\n".join(pick.choice(passages) if pick.random() < 0.6 else pick.choice(words) * 3 for _ in range(pick.randrange(1, 6))) for _ in range(count)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(500, None), (501, ""), (502, " \n\t "), (None, texts[0]), (3, texts[3]), (4, texts[5]), (503, "ab " * 90), (504, "x" * 300)]
    rows += [(505, " ".join(pick.choice(words) for _ in range(20000)))]
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA)


def collected(df) -> list[tuple[int, str]]:
    """Ids, a null one as the smallest, and texts, a null one as empty."""
    return [(NULL_ID if r["doc_id"] is None else r["doc_id"], r["text"] or "") for r in df.select("doc_id", "text").collect()]


def key(doc_id) -> int:
    return NULL_ID if doc_id is None else doc_id

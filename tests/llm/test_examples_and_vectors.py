"""Fill-in-middle examples, whitening and byte-level ids against plain versions."""

import hashlib
import re

import numpy as np
import pytest
import tiktoken

from commitlake.llm import byte_tokens, infill, whitening
from tests.llm.rows import collected, documents, key

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def test_skip_list_finds_every_rank():
    widths = np.random.default_rng(3).integers(1, 9, 5000)
    for count in (0, 1, 16, 17, 257, 5000):
        units = infill.SkipList(widths[:count])
        assert [units.seek(k) for k in range(count + 1)] == [0, *np.cumsum(widths[:count]).tolist()]


def plain_example(doc_id, text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_equals_plain_cuts_and_is_reversible(spark):
    odd = [(600, "a <P> b\nc"), (601, "\n\n\n"), (602, "<\n<S\nM>\n>"), (603, "\r \n\x85é\n日本\n" * 900)]
    docs = documents(spark).select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    out = infill.fill_in_middle(docs)
    rows = out.withColumn("back", infill.restored(out["output"], out["form"])).collect()
    got = sorted((key(r["doc_id"]), r["n"], r["form"], r["output"], r["back"]) for r in rows)
    want = []
    for r in docs.collect():
        text = r["text"] or ""
        want.append((key(r["doc_id"]), *plain_example(r["doc_id"], text), text))
    assert got == sorted(want)
    assert all((r["prefix_chars"] is None) == (r["form"] == "plain") for r in rows)


def test_products_are_exact():
    pick = np.random.default_rng(4)
    for scale, rows in ((1, 1), (3, 64), (40, 1000), (2**50, 130)):
        x = pick.integers(-scale, scale + 1, (rows, 5))
        assert (whitening.products(x) == x.astype(object).T @ x.astype(object)).all()


def test_whitening_equals_plain_eigenvectors(spark):
    pick = np.random.default_rng(5)
    base = (pick.normal(size=(300, 6)) @ pick.normal(size=(6, 6)) + [1e4, 0, 0, -3, 0, 0]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(base)] + [(900, base[0].tolist())] * 200
    rows += [(901, None), (902, [None] * 6), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [1.0]), (None, base[1].tolist()), (906, [])]
    vectors = spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id long, embedding array<float>, code int")
    out = whitening.whiten(vectors, components=4).collect()
    assert len(out) == 300 + 200 + 1
    fit = np.unique(np.floor(64 * base.astype(float)).astype(np.int64), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(fit.T, ddof=0))
    for r in out:
        x = np.floor(64 * base[{900: 0, None: 1}.get(r["vec_id"], r["vec_id"])].astype(float)).astype(np.int64)
        assert r["n"] == n and int(r["deviation"]) == int(((n * x - sums) ** 2).sum()) and r["identity_error"] < 1e-9
        want = (x - sums / n) @ basis[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.allclose(np.abs(r["whitened"]), np.abs(want), atol=1e-6)
    assert np.allclose(out[0]["explained"], values[::-1][:4] / values.sum())


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, []), (2, [])], [(1, [0.5, 2.0]), (2, [0.5, 2.0])]])
def test_vectors_without_variance_have_no_components(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0


@pytest.fixture(scope="module")
def definition():
    return byte_tokens.byte_tokenizer_json()


@pytest.fixture(scope="module")
def plain_encoding():
    import base64
    import os

    lines = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read().splitlines()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_byte_ids_equal_rank_merging_and_decode_exactly(spark, definition, plain_encoding):
    odd = [(700, "<|endoftext|> it's"), (701, "aaaaaaaaa" * 50 + "==--" * 40), (702, "🙂🏽é　  x  \n\n y\t"), (703, "naïve 12345 " * 9)]
    docs = documents(spark).select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    encoded = byte_tokens.encode(docs, definition)
    for r in encoded.collect():
        assert r["ends"] == np.cumsum([len(plain_encoding.decode_single_token_bytes(i)) for i in r["ids"]]).tolist()
    got = sorted((key(r["doc_id"]), bytes(r["data"]), r["ids"]) for r in byte_tokens.decode(encoded, definition).collect())
    assert got == sorted((i, t.encode(), plain_encoding.encode_ordinary(t)) for i, t in collected(docs))


def test_kept_words_give_the_same_ids(definition, plain_encoding, monkeypatch):
    monkeypatch.setattr(byte_tokens, "KEPT", 40)
    encoder = byte_tokens.WordEncoder(definition)
    text = " a b,  c\n\n d 　 e. \t f\x1c\n g\x85 h\xa0 i  \n it's o''re's2 é'll Ünï_x-- 12,3%a"
    for k in range(len(text)):
        for t in (text[k:], text[:k], text[k:] + text[:k]):
            assert encoder.encode(t).tolist() == plain_encoding.encode_ordinary(t)


def test_pieces_name_the_bytes_of_split_characters(spark, definition, plain_encoding):
    ids = plain_encoding.encode_ordinary("x 🙂🙃 日本 ꙮ y")
    rows = [(k, [i]) for k, i in enumerate(ids)] + [(900, None), (901, []), (902, [-5, 10**9])]
    pieces = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    out = byte_tokens.decode(pieces, definition).select("*", byte_tokens.whole_characters().alias("text")).orderBy("doc_id").collect()
    assert b"".join(bytes(r["data"]) for r in out).decode() == "x 🙂🙃 日本 ꙮ y"
    assert any(r["lead"] for r in out) and any(r["rest"] for r in out)
    for r in out:
        data = bytes(r["data"])
        assert r["text"].encode() == data[r["lead"] : len(data) - r["rest"] if r["lead"] < len(data) else r["lead"]]
        assert "�" not in r["text"]


def test_empty_tables(spark, definition):
    docs = documents(spark).limit(0)
    assert infill.fill_in_middle(docs).count() == byte_tokens.decode(byte_tokens.encode(docs, definition), definition).count() == 0

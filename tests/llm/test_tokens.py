"""Token archive and packing: exact round trips against the tokenizers library."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from commitlake import session
from commitlake.llm import archive, huffman, packing
from commitlake.llm.tokens import WordTokenizer, tokenizer_json
from commitlake.llm.words import slices
from tests.llm.rows import collected, documents, key


@pytest.fixture(scope="module")
def definition():
    return tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def library_ids(definition, text):
    return Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids


def test_word_table_gives_the_library_s_ids(definition):
    texts = ["", "a  b", "İstanbul ΑΣ. x.'s don't we'll!!", "<|endoftext|> x", "<|ENDOFTEXT|>", "é é", "it's.'t a%%%b 3,4", "\x1c a\x85b", None, "x" * 500]
    model, got = WordTokenizer(definition, max_words=12), []
    for first, end, data, offsets in slices(pa.array(texts), 40):
        ids, at = model.encode(data, offsets)
        got += [ids[at[k] : at[k + 1]].tolist() for k in range(end - first)]
    assert got == [library_ids(definition, t or "") for t in texts]


def test_codes_are_complete_short_and_reversible():
    pick = np.random.default_rng(1)
    for count, symbols in ((0, 3), (1, 3), (900, 2), (60_000, 9_000)):
        ids = (pick.zipf(1.2, count) % symbols).astype(np.uint32)
        lengths = huffman.code_lengths(np.bincount(ids, minlength=symbols))
        assert lengths.max(initial=0) <= 16 and (count < 2 or np.sum(2.0 ** -lengths[lengths > 0].astype(float)) == 1)
        bounds = np.sort(np.concatenate([[0, count], pick.integers(0, count + 1, 40)]))
        code = huffman.Code(lengths)
        payload, _, bits, _ = huffman.encode(code, ids, bounds)
        assert (huffman.decode(code, np.frombuffer(payload, np.uint8), np.diff(bounds), bits) == ids).all()


def test_archive_returns_every_document_in_order(spark, definition):
    docs = documents(spark)
    path = session.fresh_location(spark, "archive-test")
    archive.write_archive(docs, path, definition, end_id=1)
    rows = sorted(archive.read_archive(spark, path).collect(), key=lambda r: r["start"])
    assert [r["start"] for r in rows[1:]] == [r["start"] + r["n_tokens"] for r in rows[:-1]]
    assert [key(r["doc_id"]) for r in rows] == sorted(key(r["doc_id"]) for r in rows)
    got = Counter((key(r["doc_id"]), bytes(r["ids"])) for r in rows)
    assert got == Counter((i, np.array([*library_ids(definition, t), 1], "<u4").tobytes()) for i, t in collected(docs))


def test_packing_cuts_without_gap_or_loss(spark, definition):
    docs = documents(spark)
    pieces = packing.pack(docs, definition, length=256)
    rows = sorted(pieces.collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    fill = Counter()
    for r in rows:
        assert r["offset"] == fill[r["sequence_id"]] and len(r["ids"]) == 4 * r["length"] > 0
        fill[r["sequence_id"]] += r["length"]
    assert all(n == 256 for n in list(fill.values())[:-1]) and sorted(fill) == list(range(len(fill)))
    stream = np.frombuffer(b"".join(bytes(r["ids"]) for r in rows), "<u4")
    ends = np.flatnonzero(stream == 2)
    assert Counter(len(x) for x in np.split(stream, ends + 1)[:-1]) == Counter(len(library_ids(definition, t)) + 1 for _, t in collected(docs))
    assert {len(r["ids"]) for r in packing.sequences(pieces, 256).where("bit_count(n_tokens) > 1").collect()} <= {1024}


def test_empty_tables(spark, definition):
    docs = documents(spark).limit(0)
    path = session.fresh_location(spark, "archive-test")
    archive.write_archive(docs, path, definition)
    assert archive.read_archive(spark, path).count() == packing.pack(docs, definition).count() == 0

"""Corpus-wide deduplication against brute force on the same rows."""

from collections import Counter

import numpy as np
import pytest
import xxhash

from commitlake.llm import repeats, simhash, windows
from commitlake.llm.components import components
from tests.llm.rows import collected, documents, key


@pytest.mark.parametrize("size", [3, 13])
def test_words_of_windows_seen_in_smaller_ids_go(spark, size):
    docs = documents(spark)
    rows, first = [(i, t.encode().split()) for i, t in collected(docs)], {}
    for i, words in rows:
        for k in range(len(words) - size + 1):
            first[tuple(words[k : k + size])] = min(i, first.get(tuple(words[k : k + size]), i))
    wanted = Counter()
    for i, words in rows:
        gone = {j for k in range(len(words) - size + 1) if first[tuple(words[k : k + size])] < i for j in range(k, k + size)}
        wanted[i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()] += 1
    got = windows.drop_repeated_windows(docs, size, width_bits=16).collect()
    assert Counter((key(r["doc_id"]), r["n_words"], r["n_removed"], r["kept"]) for r in got) == wanted


@pytest.mark.parametrize(("length", "shard_bytes"), [(20, 1 << 23), (100, 1 << 23), (20, 3000)])
def test_bytes_of_strings_seen_earlier_go(spark, length, shard_bytes):
    docs = documents(spark, seed=8)
    rows, first = [(i, t.encode()) for i, t in collected(docs)], {}
    for i, text in rows:
        for k in range(len(text) - length + 1):
            first[text[k : k + length]] = min((i, k), first.get(text[k : k + length], (i, k)))
    wanted = Counter()
    for i, text in rows:
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - length + 1):
            if first[text[k : k + length]] < (i, k):
                gone[k : k + length] = True
        spans = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if text else 0
        wanted[i, len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes()] += 1
    got = repeats.drop_repeats(docs, length, width_bits=16, shard_bytes=shard_bytes).collect()
    assert Counter((key(r["doc_id"]), r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got) == wanted


def test_maximal_repeats_list_all_occurrences():
    data = np.frombuffer(b"xabcdyabcdzabcq", np.uint8)
    starts = np.arange(len(data))
    before = np.concatenate([[-1], data[:-1]]).astype(np.int16)
    found = {(size, tuple(sorted(at.tolist()))) for size, at in repeats.maximal_repeats(data, starts, np.full(len(data), len(data)), before, 2)}
    assert found == {(4, (1, 6)), (3, (1, 6, 11))}


def test_groups_are_the_components_of_close_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash.fit_tree, "__defaults__", (16,))
    docs = documents(spark, count=300)
    rows = collected(docs)
    prints = np.array([simhash.fingerprint(t.encode()) for _, t in rows], np.uint64)
    group = list(range(len(rows)))

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for k in range(len(rows)):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[k]) <= 3).tolist():
            a, b = sorted((root(k), root(j)))
            group[b] = a
    least = {}
    for k, (i, _) in enumerate(rows):
        least[root(k)] = min(i, least.get(root(k), i))
    wanted = Counter((i, f"{prints[k]:016x}", least[root(k)]) for k, (i, _) in enumerate(rows))
    got = simhash.near_duplicates(docs).collect()
    assert Counter((key(r["doc_id"]), r["fingerprint"], key(r["component_id"])) for r in got) == wanted
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns and sorted(key(r["doc_id"]) for r in kept.collect()) == sorted(least.values())


def test_different_texts_without_an_id_or_with_a_shared_one_all_stay(spark):
    a, b, *others = (" ".join(f"{name}{k}" for k in range(30)) for name in ("river", "stone", "light", "tree", "road"))
    rows = [(4, a), (4, b), (5, b), (None, others[0]), (None, others[1]), (None, others[2]), (None, others[2]), (None, None)]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter({(4, a), (4, b), *((None, t) for t in others), (None, None)})


def test_fingerprint_is_the_majority_of_shingle_hashes():
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in (b"a b c", b"b c d", b"c d e")]
    assert simhash.fingerprint(b"A b\tC d  E") == sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes) >= 2)
    assert simhash.fingerprint(b" \n") == 0 and simhash.fingerprint(b"a B") == xxhash.xxh64_intdigest(b"a b", seed=42)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 130)}


def test_empty_tables(spark):
    docs = documents(spark).limit(0)
    for job in (windows.drop_repeated_windows, repeats.drop_repeats, simhash.near_duplicates, simhash.keep_first):
        assert job(docs).count() == 0

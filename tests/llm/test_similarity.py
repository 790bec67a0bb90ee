"""Near copies, repeats and neighbours against brute force."""

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.conftest import prose
from tidemark.llm.components import connected_components
from tidemark.llm.neighbours import nearest, search_shard
from tidemark.llm.repeats import repeated_spans, without_repeats
from tidemark.llm.simhash import near_duplicate_groups, near_links


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    values = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def groups(items, linked):
    """Smallest member reachable from each item."""
    found = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if found[b] < found[a] and linked(a, b):
                    found[a], changed = found[b], True
    return found


def test_near_copies(spark, odd_docs, odd_texts, no_docs):
    rows = near_duplicate_groups(odd_docs).collect()
    prints = {i: plain_fingerprint(t) for i, t in odd_texts.items()}
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in rows} == groups(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert near_duplicate_groups(no_docs).count() == 0


def test_split_tiles_lose_no_link(spark):
    rnd = np.random.default_rng(3)
    centre = int(rnd.integers(0, 2**63))
    near = {centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rnd.integers(0, 63, (300, 2))}
    values = sorted(near | set(rnd.integers(0, 2**63, 200).tolist()))
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {r.node: r.component for r in connected_components(near_links(frame, 2, tile=16)).collect()}
    brute = groups(values, lambda a, b: (a ^ b).bit_count() <= 2)
    assert {v: found.get(v, v) for v in values} == brute


def test_components_of_a_long_path_and_loops(spark):
    pairs = [(i, i + 1) for i in range(1, 60)] + [(5, 5), (70, 71), (71, 70), (None, 3), (80, 80)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "x int, y int")).collect()}
    assert found == {**{i: 1 for i in range(2, 61)}, 71: 70}


def plain_repeats(texts):
    seen, kept = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data), bool)
        for j in range(len(data) - 99):
            gone[j: j + 100] |= data[j: j + 100] in seen
            seen.add(data[j: j + 100])
        kept[i] = (bytes(b for b, g in zip(data, gone) if not g), sum(1 for j, g in enumerate(gone) if g and not (j and gone[j - 1])))
    return kept


def test_repeated_strings(spark, odd_docs, odd_texts, no_docs):
    rows = without_repeats(odd_docs).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_spans) for r in rows} == plain_repeats(odd_texts)
    assert without_repeats(no_docs).count() == 0


def test_crowded_keys_give_the_same_spans(spark, odd_docs, odd_texts):
    def covered(crowd):
        return {r.doc: {i for s in r.spans for i in range(s.start, s.end)} for r in repeated_spans(odd_docs, crowd=crowd).collect()}

    assert covered(1) == covered(10**6) != {}


def test_repeated_rows_count_as_one_document(spark):
    docs = spark.createDataFrame([(1, prose(7, 50))] * 2, "doc_id int, text string")
    assert {r.n_spans for r in without_repeats(docs).collect()} == {0}


def test_neighbours(spark):
    rnd = np.random.default_rng(5)
    vectors = rnd.standard_normal((400, 16))
    vectors[7] = vectors[30] = vectors[200]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [None] + [1.0] * 15), (1003, [float("nan")] * 16), (1004, [1.0, 2.0]), (1005, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(frame, frame.where("vec_id % 20 = 0"), k=5).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    hits = 0
    for q in range(0, 400, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        hits += len({found[q][k][0] for k in found[q]} & set(best))
        assert sorted(found[q]) == [1, 2, 3, 4, 5]
        assert all(abs(s - scores[i]) < 1e-12 for i, s in found[q].values())
    assert hits >= 0.9 * 100 and set(found) == set(range(0, 400, 20))
    assert [found[200][k][0] for k in (1, 2)] == [7, 30]
    assert nearest(frame.limit(0), frame.limit(0)).count() == 0


@pytest.mark.parametrize("rows, copies", [(5, 0), (25, 0), (25, 9), (240, 9), (240, 30)])
def test_small_tables_give_all_neighbours_due(rows, copies):
    vectors = np.random.default_rng(rows).standard_normal((rows, 64))
    vectors[1: copies + 1] = vectors[0]
    vectors /= np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))
    ids = np.arange(rows)
    query_ids, found, _ = search_shard(ids, vectors, ids, vectors, 20, 1.3)
    due = min(20, rows - 1)
    assert np.bincount(query_ids, minlength=rows).tolist() == [due] * rows
    best = {(q, i) for q in ids for i in [i for i in np.argsort(-vectors @ vectors[q], kind="stable") if i != q][:due]}
    # Equal scores of copies may be a rounding error apart in one product, so those are left out.
    plain = {(q, i) for q, i in best if i > copies}
    assert len(plain & set(zip(query_ids.tolist(), found.tolist()))) >= 0.9 * len(plain)

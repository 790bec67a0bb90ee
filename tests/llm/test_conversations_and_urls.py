"""Conversation trie, hard negatives and URL filter on small made-up rows, against plain Python."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import conversation_trie as trie
from tidemark.llm.hard_negatives import LARGEST, exact_products, hard_negatives
from tidemark.llm.url_filter import with_url_verdicts


def plain_trie(built):
    """Per node: smallest member, depth, members, children, saved characters, digest of those that end there."""
    nodes = {}
    for c in sorted(built):
        for d in range(len(built[c]) + 1):
            nodes.setdefault(built[c][:d], []).append(c)
    def saved(n):
        return sum((len(m) - 1) * len(x[-1][1]) for x, m in nodes.items() if x and x[:len(n)] == n)
    return sorted((m[0], len(n), len(m), sum(len(x) == len(n) + 1 and x[:-1] == n for x in nodes), saved(n),
                   hashlib.sha256(",".join(str(c) for c in m if built[c] == n).encode()).hexdigest()) for n, m in nodes.items())


COLUMNS = ["conv_id", "depth", "n_convs", "n_children", "saved_chars", "ends_sha256"]


def test_trie_of_odd_conversations_over_many_shards(spark, monkeypatch):
    rnd = random.Random(1)
    built = {i: tuple(("user" if k % 2 else "assistant", rnd.choice("ab")) for k in range(rnd.randrange(7))) for i in range(-3, 60)}
    built |= {100 + i: (("user", "the same"),) * 40 for i in range(9)} | {200: ()}
    rows = spark.createDataFrame(list(built.items()), "conv_id long, turns array<struct<role:string,text:string>>")
    monkeypatch.setattr(trie, "SHARD_CONVERSATIONS", 7)
    found = trie.conversation_trie(rows.repartition(3)).select(COLUMNS).collect()
    assert sorted(map(tuple, found)) == plain_trie(built)
    assert trie.conversation_trie(rows.where("conv_id > 900")).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, None), (1, 2, "user", "b"), (1, 2, "user", "b"), (None, 1, "user", "x"), (2, 0, "a", "é")]
    found = trie.gathered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found} == {1: [("", ""), ("user", "b"), ("user", "b"), ("user", "c")], 2: [("a", "é")]}


def test_hard_negatives_of_clustered_and_odd_vectors(spark):
    rnd = np.random.default_rng(5)
    centres = rnd.integers(-200, 200, (6, 8))
    vectors = np.concatenate([centres[rnd.integers(0, 6, 400)] + rnd.integers(-20, 20, (400, 8)), np.zeros((3, 8), int), [[7] * 8] * 20])
    labels = rnd.integers(0, 3, len(vectors))
    rows = [(i, v.tolist(), int(x)) for i, (v, x) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1), (901, [1] * 8, None), (902, [1, None] + [1] * 6, 1), (903, [1, 2], 1), (904, [], 1), (None, [1] * 8, 1)]
    df = spark.createDataFrame(rows + rows[:5] + odd, "vec_id long, embedding array<long>, label int").withColumn("cell", F.lit(1))
    expected = []
    for a in range(0, len(rows), 10):
        scores = vectors @ vectors[a]
        order = np.lexsort((np.arange(len(rows)), -scores))
        for p in [p for p in order if labels[p] == labels[a] and p != a][:5]:
            near = [n for n in order if labels[n] != labels[a] and 80 * scores[p] <= 100 * scores[n] <= 100 * scores[p]][:5]
            expected += [(a, p, k, n, scores[p], scores[n]) for k, n in enumerate(near, 1)]
    found = hard_negatives(df, df.where("vec_id % 10 = 0 AND vec_id < 900")).collect()
    assert sorted(map(tuple, found)) == sorted(tuple(map(int, x)) for x in expected)
    assert hard_negatives(df.limit(0), df.limit(0)).count() == 0


def test_products_are_exact_beyond_floating_point():
    a = np.array([[(1 << 27) + 1, 3]])
    assert exact_products(a, a).tolist() == [[((1 << 27) + 1) ** 2 + 9]]
    assert exact_products(a * 4, a * 4).tolist() == [[LARGEST]]


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x", "block"), ("a.com", "/x/y/", "allow"), ("b.a.com", "/x/y/", "block"),
             ("net", "", "block"), ("a.com", "/x", "allow"), ("co", "m/", "block")]
    urls = {"http://a.com/xyz": ("a.com/x", "block"), "HTTP://A.COM/x/y/?q": ("a.com/x/y/", "allow"), "http://b.a.com/x/y/z#f": ("b.a.com/x/y/", "block"),
            "http://ba.com/x": ("com/", "allow"), "http://a.com": (None, "allow"), "x://net?://a.com/": ("net", "block"), "a.com/x": (None, "allow"),
            None: (None, "allow"), "": (None, "allow"), "http://" + "a." * 3000 + "com/" + "x/" * 3000: ("a.com/x", "block"), "http://é.com/\n/": ("com/", "allow")}
    df = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)] * 2, "row int, url string, host string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    for most in (1 << 20, 0):
        found = with_url_verdicts(df, listed, broadcast_bytes=most)
        assert found.columns == ["row", "url", "host", "path", "rule", "verdict"]
        assert sorted((r.row, r.rule or "", r.verdict) for r in found.collect()) == sorted(
            [(i, rule or "", verdict) for i, (rule, verdict) in enumerate(urls.values())] * 2)
    assert {r.verdict for r in with_url_verdicts(df, listed.limit(0), otherwise="block").collect()} == {"block"}

"""Fingerprints, links and components against a brute-force version."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from gridtrace.llm import components, simhash, tables


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(s), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_components(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_fingerprints(spark):
    texts = [None, "", " \n", "One", "one TWO", "a b c", "a b c d a b c d", "É\x85é \x0bx y Z \x1f w", "w " * 5000]
    for text in texts:
        assert simhash.fingerprint(text, 3) == slow_fingerprint(text), text


def test_documents_link_as_all_pairs_say(spark):
    draw = random.Random(3)
    rows = [(0, None), (1, ""), (2, "same text here"), (3, "same text here"), (4, "SAME text here")]
    for i in range(5, 400):
        words = draw.choices("abcdefgh", k=120) if i % 8 == 5 else words
        copy = list(words)
        for _ in range(draw.randrange(3)):
            copy[draw.randrange(len(copy))] = draw.choice("xyz")
        rows.append((i, " ".join(copy)))
    prints = {i: slow_fingerprint(t) for i, t in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert any(prints[a] != prints[b] for a, b in links)
    want = slow_components(prints, links)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("doc_id", "id")
    got = simhash.near_duplicates(docs, doc_id="id").collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints


def test_links_grow_in_proportion_to_close_fingerprints(spark):
    """Fingerprints that differ in a few of ten bits: most pairs link, but few links are handed on."""
    for size in (250, 1000):
        close = spark.range(size).select((F.col("id") * 64 + 7).alias("fingerprint"))
        pairs = simhash.close_pairs(close, 3)
        few = components.spanning_links(pairs.coalesce(2))
        assert few.count() <= 2 * size < pairs.count()
        rows = lambda df: sorted(map(tuple, components.component_roots(df).collect()))
        assert rows(few) == rows(pairs)


def test_spanning_links_keep_components(monkeypatch):
    draw = np.random.default_rng(4)
    a, b = draw.integers(0, 900, (2, 700))
    low, high = components.spanning(a, b)
    want = slow_components(range(900), list(zip(a.tolist(), b.tolist(), strict=True)))
    assert {h: w for h, w in want.items() if h != w} == dict(zip(high.tolist(), low.tolist(), strict=True))


def test_a_large_group_of_copies_stays_spread_out(spark):
    """Common keys are joined where the rows are; rare ones and keys without a group behave as in any join."""
    rows = spark.range(6000, numPartitions=6).selectExpr("id", "IF(id % 2 = 0, 1, IF(id % 7 = 0, NULL, id)) AS key")
    groups = rows.where("key IS NOT NULL AND key != 3").groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("least"))
    got = tables.joined_with_groups(rows, groups, "key", "n")
    want = rows.join(groups, "key")
    assert sorted(map(tuple, got.select("id", "least").collect())) == sorted(map(tuple, want.select("id", "least").collect()))
    largest = got.where("key = 1").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest <= 501


def test_null_ids_belong_to_components_but_name_none(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (3, "a b c d"), (None, "other words in here")], "doc_id long, text string")
    assert sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str) == [(3, 3), (None, 3), (None, None)]


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(7, "a b c d"), (7, "a b c d"), (3, "a b c d")], "doc_id long, text string")
    assert [r.component_id for r in simhash.near_duplicates(docs).collect()] == [3, 3, 3]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_components_of_chains_stars_and_loops(spark, seed):
    draw = random.Random(seed)
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(9, 9)]
    links += [(draw.randrange(300, 400), draw.randrange(300, 400)) for _ in range(60)]
    draw.shuffle(links)
    got = components.component_roots(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = {n for link in links for n in link if link[0] != link[1]}
    want = slow_components({n for link in links for n in link}, links)
    assert sorted((r.node, r.root) for r in got) == sorted((n, want[n]) for n in nodes)

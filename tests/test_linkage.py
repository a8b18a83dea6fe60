"""Record linkage checked against a brute-force union-find."""

import datetime
import random

import pytest

from tidyspark.operators.linkage import connected_components, similar_names
from tidyspark.operators.standardize import email_expr, phone_international_expr


def brute_force_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in edges:
        by_key.setdefault(key, []).append(node)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_of_a_chain_and_isolated_nodes(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 9)], "node long")
    # 8-7-6-5 form a chain through keys; 1 and 2 share a key; 3 and 4 are alone.
    edges_list = [(8, "a"), (7, "a"), (7, "b"), (6, "b"), (6, "c"), (5, "c"), (1, "z"), (2, "z")]
    edges = spark.createDataFrame(edges_list, "node long, key string")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == brute_force_components(range(1, 9), edges_list)


def test_components_of_a_long_shuffled_chain(spark):
    # A made-up path of 150 nodes whose ids are shuffled along it, plus a hub key shared
    # by every tenth node, so labels must travel far in both directions.
    ids = list(range(1, 151))
    random.Random(7).shuffle(ids)
    edges_list = [(ids[i], f"k{i}") for i in range(149)] + [(ids[i + 1], f"k{i}") for i in range(149)]
    edges_list += [(n, "hub") for n in ids[120::10]]
    nodes = spark.createDataFrame([(i,) for i in ids + [151]], "node long")
    edges = spark.createDataFrame(edges_list, "node long, key string")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == brute_force_components(ids + [151], edges_list)


def _keys(records):
    return records.select(
        "rec_id",
        email_expr("email").alias("e"),
        phone_international_expr("telephone").alias("p"),
    ).collect()


def edits(a, b):
    """Plain edit distance."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_similar_names_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    # Made-up names: short ones over few letters, and long ones with an edit somewhere.
    long = ["".join(rng.choices("abcж", k=n)) for n in (24, 25, 26, 60)]
    names = ["".join(rng.choices("abж", k=rng.randint(1, 5))) for _ in range(60)] + long
    names += [n[:i] + x + n[i + cut:] for n in long for i in (0, 7, len(n) // 2, len(n) - 1) for cut, x in ((1, ""), (0, "z"), (1, "z"))]
    names = sorted(set(names))
    rows = [(i, "d" if i % 9 else "e", n, "x" * (i % 3 + 1)) for i, n in enumerate(names)]
    people = spark.createDataFrame(rows, "person long, day string, nom string, prenom string")
    want = {(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and a[1] == b[1]
            and edits(a[2], b[2]) <= 1 and edits(a[3], b[3]) <= 1}
    assert {tuple(r) for r in similar_names(people, "day", ["nom", "prenom"]).collect()} == want and want


RECORDS = ("source string, rec_id long, record long, exported_at timestamp, id string, nom string, prenom string, "
           "email string, telephone string, pays string, naissance string")

"""Products under several SKUs, and rules between columns, against comparisons of everything."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from tidyspark.operators.standardize import weight_from_text_expr
from tidyspark.operators.word_sets import names_to_compare, similar_word_sets
from tidyspark.plans.products import CATALOGS, catalog_same_products
from tidyspark.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_same_products_equal_comparing_all_rows(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    rows = []
    for name, table in CATALOGS.items():
        for r in read_table(spark, source, table).withColumn("kg", weight_from_text_expr("weight")).collect():
            words = frozenset(re.findall(r"[^\W_]+", (r.name or "").lower()))
            rows.append((name, r.row_no, r.sku and r.sku.strip().upper(), r.kg, words))
    product = list(range(len(rows)))

    def find(i):
        while product[i] != i:
            i = product[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        (*_, kg, words), (*_, other_kg, other) = rows[i], rows[j]
        if kg is not None and kg == other_kg and words and 3 * len(words & other) >= 2 * len(words | other):
            product[find(i)] = find(j)
    groups = defaultdict(list)
    for i, row in enumerate(rows):
        groups[find(i)].append(row)
    expected = [(*row[:3], len(group), min(sku for _, _, sku, *_ in group if sku is not None))
                for group in groups.values() if len({row[2] for row in group}) > 1 for row in group]
    got = catalog_same_products(spark, source)
    assert expected and sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_similar_word_sets_of_all_sizes_equal_comparing_all(spark):
    draw = random.Random(3)
    # Made-up names of few words, and variants of longer ones.
    sets = {(kg, *sorted(draw.sample("abcdefgh", n))) for kg in (1, 2) for n in range(1, 8) for _ in range(6)}
    for size in (8, 12, 13, 24, 25, 40):
        words = [f"w{i:02}" for i in range(size)]
        sets |= {(1, *sorted(draw.sample(words, size - less))) for less in range(size // 2)}
    rows = [(i, kg, words) for i, (kg, *words) in enumerate(sorted(sets))]
    names = spark.createDataFrame(rows, "node long, kg int, words array<string>")
    want = {(a, b) for (a, kg, x), (b, other, y) in combinations(rows, 2)
            if kg == other and 3 * len({*x} & {*y}) >= 2 * len({*x} | {*y})}
    assert {tuple(r) for r in similar_word_sets(names, "kg").collect()} == want and want


def test_frequent_words_bring_no_names_together(spark):
    # Made-up names that share two of three words.
    names = spark.createDataFrame([(i, 1, ["lamp", "large", f"n{i}"]) for i in range(50)] + [
        (i, 1, ["lamp", f"n{i % 7}", f"o{i % 11}"]) for i in range(50, 120)], "node long, kg int, words array<string>")
    assert names_to_compare(names, "kg").count() == 0


def plain_rules(rows, columns):
    """Rules by grouping the rows for every candidate."""
    rules = {}
    for length in range(3):
        for of in columns:
            for by in combinations(sorted(c for c in columns if c != of), length):
                if any((part, of) in rules for n in range(length) for part in combinations(by, n)):
                    continue
                groups = defaultdict(Counter)
                for row in rows:
                    if all(row[c] is not None for c in (*by, of)):
                        groups[tuple(row[c] for c in by)][row[of]] += 1
                groups = [g for g in groups.values() if g.total() > 1]
                total = sum(g.total() for g in groups)
                broken = total - sum(max(g.values()) for g in groups)
                if total and 20 * broken <= total:
                    rules[by, of] = (total, broken)
    return rules

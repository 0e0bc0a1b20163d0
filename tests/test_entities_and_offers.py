"""Components, basket offers, unseen top-k and analysis of variance against direct versions on made-up rows."""

import itertools
import random

import numpy as np
import pytest
from tessera.operators.graphs import connected_components
from tessera.operators.products import best_products, products, top_unseen_products
from tessera.operators.stats import attribute_anova


def test_components_of_a_chain_a_hub_and_loose_ends(spark):
    chain = list(range(1000, 1400))
    random.Random(3).shuffle(chain)
    links = [*itertools.pairwise(chain), *((7, n) for n in range(2000, 6000)), (5, 5), (9, 8), (8, 9), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert {found[n] for n in chain} == {1000}
    assert {found[n] for n in range(2000, 6000)} == {7} == {found[7]}
    assert (found[5], found[8], found[9], found[3]) == (5, 8, 8, 3) and None not in found
    empty = spark.createDataFrame([], "a long, b long")
    assert connected_components(empty, "a", "b").count() == 0


def test_unseen_products_equal_brute_force_with_ties(spark):
    rng = np.random.default_rng(8)
    users = {int(u): rng.integers(-2, 3, 4).astype(float) for u in range(40)} | {77: np.zeros(4)}
    items = {int(i): rng.integers(-2, 3, 4).astype(float) for i in rng.permutation(300)[:90]}
    seen = [(u, i) for u in users for i in items if (u * i) % 7 == 1] + [(3, i) for i in items if i % 50] + [(3, 999)]
    expected = []
    for u, x in users.items():
        scored = sorted((-float(x @ y), i) for i, y in items.items() if (u, i) not in set(seen))
        expected += [(u, n, i, -s) for n, (s, i) in enumerate(scored[:5], start=1)]
    factors = [spark.createDataFrame([(k, v.tolist()) for k, v in side.items()], f"{name} long, factors array<float>")
               for side, name in ((users, "u"), (items, "i"))]
    found = top_unseen_products(*factors, spark.createDataFrame(seen, "u long, i long"), "u", "i", 5, user_block=16, item_block=20)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_best_products_over_many_items_of_unlike_length():
    rng = np.random.default_rng(4)
    users = np.vstack([rng.normal(size=(30, 6)), np.zeros((1, 6))])
    items = rng.normal(size=(3000, 6)) * rng.pareto(1.0, size=(3000, 1))
    items[2000:2400] = items[:400]
    seen = rng.integers(0, 31, 5000), rng.integers(0, 3000, 5000)
    rows, columns, values = best_products(users, items, seen, 10)
    for user, x in enumerate(users):
        scores = products(np.broadcast_to(x, items.shape), items)
        scores[seen[1][seen[0] == user]] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:10]
        assert columns[rows == user].tolist() == best.tolist() and values[rows == user].tolist() == scores[best].tolist()


def test_attribute_anova_worked_case(spark):
    rows = [(1.0, "a", None, "x"), (3.0, "a", None, "x"), (5.0, "b", None, "x"), (7.0, "b", "p", "x"), (None, "b", "q", "x")]
    found = {r["attribute"]: r for r in attribute_anova(
        spark.createDataFrame(rows, "y double, two string, rare string, one string"), "y", ["two", "rare", "one"]).collect()}
    two = found["two"]
    assert (two["df_between"], two["df_within"], two["ss_between"], two["ss_within"], two["f_value"]) == (1, 2, 16, 4, 8)
    assert two["p_value"] == pytest.approx(0.1056, abs=5e-5)
    assert found["rare"]["df_within"] == 0 and found["rare"]["f_value"] is None
    assert found["one"]["df_between"] == 0 and found["one"]["p_value"] is None and found["one"]["ss_within"] == 20

"""Frequent itemsets and rules against a brute-force count over small invented baskets."""

from itertools import combinations, permutations

import pytest

from lexitrend.operators import orders as O
from lexitrend.sources.tables import ORDER_LINES_SCHEMA, PRODUCTS_SCHEMA

BASKETS = {
    1: [1, 2, 3], 2: [1, 2], 3: [1, 3], 4: [2, 3], 5: [1, 2, 3, 4], 6: [4], 7: [1, 1, 2],
    8: [5], 9: [1, 2, 5], 10: [2, 3, 4],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = []
    for order, items in BASKETS.items():
        for pos, item in enumerate(items, start=1):
            rows.append((order, item, pos, pos % 2))
    rows.append(rows[0])
    return spark.createDataFrame(rows, ORDER_LINES_SCHEMA)


def brute_force(min_support):
    sets = [set(v) for v in BASKETS.values()]
    items = sorted(set().union(*sets))
    out = {}
    for size in range(1, len(items) + 1):
        for combo in combinations(items, size):
            n = sum(1 for s in sets if set(combo) <= s)
            if n / len(sets) >= min_support:
                out[combo] = n
    return out, len(sets)


def test_frequent_itemsets_exact(lines):
    expected, n = brute_force(0.3)
    got = {tuple(r.items): r.n_orders for r in O.frequent_itemsets(lines, 0.3).collect()}
    assert got == expected
    for r in O.frequent_itemsets(lines, 0.3).collect():
        assert r.support == pytest.approx(r.n_orders / n)


def test_association_rules_exact(lines):
    freq, n = brute_force(0.2)
    expected = {}
    for items, cnt in freq.items():
        if len(items) < 2:
            continue
        for y in items:
            ante = tuple(i for i in items if i != y)
            conf = cnt / freq[ante]
            if conf >= 0.5:
                expected[(ante, y)] = (conf, conf / (freq[(y,)] / n), cnt / n)
    got = {(tuple(r.antecedent), r.consequent): (r.confidence, r.lift, r.support)
           for r in O.association_rules(lines, 0.2, 0.5).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v)


def test_baskets_and_orphans(spark, lines):
    products = spark.createDataFrame(
        [(1, "b, \"x\"", "a", "d1"), (2, "A ", "a", None), (3, None, "a", "d2")], PRODUCTS_SCHEMA)
    baskets = {r.order_id: (list(r.basket), r.n_lines) for r in O.order_baskets(lines, products).collect()}
    assert baskets[5] == (["A ", "b, \"x\""], 4)
    assert baskets[7] == (["A ", "b, \"x\"", "b, \"x\""], 3)
    assert baskets[6] == ([], 1)
    orphans = O.orphan_order_lines(lines, products).collect()
    assert sorted(r.product_id for r in orphans) == [4, 4, 4, 5, 5]
    share = {r.department: r.share for r in O.department_line_share(lines, products).collect()}
    assert sum(share.values()) == pytest.approx(1.0)


def test_cart_sequences_equal_brute_force(spark):
    carts = {1: [1, 2, 3], 2: [1, 3, 2], 3: [2, 1, 2], 4: [3], 5: [1, 2, 3, 4], 6: [4, 3, 2, 1], 7: [1, 2, 1, 3]}
    rows = [(order, item, place, None) for order, items in carts.items() for place, item in enumerate(items, 1)]
    lines = spark.createDataFrame(rows + rows[:3], ORDER_LINES_SCHEMA)
    places = [list(dict.fromkeys(items)) for items in carts.values()]
    expected = {}
    for size in (2, 3, 4):
        for sequence in permutations([1, 2, 3, 4], size):
            together = [p for p in places if set(sequence) <= set(p)]
            n = sum(tuple(i for i in p if i in sequence) == sequence for p in together)
            if n / len(carts) >= 2 / 7:
                expected[sequence] = (n, n / len(carts), n / len(together))
    got = {tuple(r.products): (r.n_orders, r.support, r.share) for r in O.cart_sequences(lines, 2 / 7).collect()}
    assert got == expected and len(max(got, key=len)) == 3
    assert O.cart_sequences(lines.limit(0), 0.5).count() == 0


@pytest.mark.parametrize("query", [O.product_order_counts, O.order_baskets])
def test_more_lines_make_more_tasks_not_larger_ones(spark, lines, monkeypatch, query):
    monkeypatch.setattr(O, "TASK_LINES", 1)
    products = spark.createDataFrame([(1, "a", "b", "c")], PRODUCTS_SCHEMA)
    plan = query(lines, products)._jdf.queryExecution().executedPlan().toString()
    assert f", {lines.count() + 1}), REPARTITION_BY_NUM" in plan

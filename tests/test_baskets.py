"""Products bought together, against counting pairs one by one."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from starmart.plans.baskets import products_bought_together


def _one_by_one(rows):
    baskets, buyers = defaultdict(set), Counter()
    for customer, product in {row for row in rows if None not in row}:
        baskets[customer].add(product)
        buyers[product] += 1
    common = Counter(pair for basket in baskets.values() for pair in permutations(basket, 2))
    found = {}
    for product in buyers:
        best = sorted((-n, buyers[b], b) for (a, b), n in common.items() if a == product and n >= 2)[:5]
        for rank, (n, others, companion) in enumerate(best, 1):
            found[product, rank] = (companion, -n, -n / buyers[product], -n / buyers[product] / (others / len(baskets)))
    return found


def test_pairs_of_heavy_buyers_all_count(spark):
    rng = random.Random(8)
    rows = [(rng.randrange(40), int(rng.paretovariate(0.6)) % 60) for _ in range(400)]
    # One customer bought everything, in far more products than a share holds.
    rows += [(99, product) for product in range(60)] * 2 + [(None, 1), (5, None)]
    sales = spark.createDataFrame(rows, "customer_id long, product_id long")
    found = {(row["product_id"], row["companion_rank"]): tuple(row)[2:]
             for row in products_bought_together(sales, products_a_share=7).collect()}
    expected = _one_by_one(rows)
    assert len(expected) > 100 and found.keys() == expected.keys()
    assert all(found[key] == pytest.approx(expected[key]) for key in expected)

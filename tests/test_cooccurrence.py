"""Tests for product co-occurrence counts against brute-force pair and itemset counts."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, permutations

import pytest

from basketwise.operators import cooccurrence
from basketwise.operators.frequent_sets import find_frequent_itemsets
from basketwise.operators.partners import top_partners
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.samples import create_sales_df


def generate_random_baskets(seed, n_products):
    rng = random.Random(seed)
    ids = rng.sample(range(-50, 1000), n_products)
    weights = [1 / (rank + 1) for rank in range(n_products)]
    return [
        rng.choices(ids, weights, k=rng.choice([1, 2, 3, 4, 9, 12])) for _ in range(150)
    ]


@pytest.mark.parametrize(
    ("longest_short", "n_products"), [(0, 60), (4, 200), (9, 40), (64, 40)]
)
def test_top_partners_are_exact_for_any_basket_size_threshold(
    spark, monkeypatch, longest_short, n_products
):
    monkeypatch.setattr(cooccurrence, "SHORT_BASKET_LINES", longest_short)
    baskets = generate_random_baskets(longest_short, n_products)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(set(basket), 2)
    )
    expected = []
    for product, n_baskets in Counter(
        product for basket in baskets for product in set(basket)
    ).items():
        ranked_partners = sorted(
            (-n, partner)
            for (anchor, partner), n in pair_counts.items()
            if anchor == product
        )[:3]
        expected += [
            (product, rank, partner, -n, -n / n_baskets)
            for rank, (n, partner) in enumerate(ranked_partners, 1)
        ]
    assert_same_rows(
        top_partners(create_sales_df(spark, enumerate(baskets)), 3), expected
    )


@pytest.mark.parametrize("longest_short", [0, 9])
def test_frequent_itemsets_are_exact_for_any_basket_size_threshold(
    spark, monkeypatch, longest_short
):
    monkeypatch.setattr(cooccurrence, "SHORT_BASKET_LINES", longest_short)
    baskets = generate_random_baskets(longest_short, 30)
    itemset_counts = Counter(
        itemset
        for basket in baskets
        for n in range(2, 13)
        for itemset in combinations(sorted(set(basket)), n)
    )
    expected = [
        (",".join(map(str, itemset)), len(itemset), n, n / 150)
        for itemset, n in itemset_counts.items()
        if n >= 8
    ]
    assert max(row[1] for row in expected) >= 4
    assert_same_rows(
        find_frequent_itemsets(
            create_sales_df(spark, enumerate(baskets)), 2, Fraction(1, 20)
        ),
        expected,
    )


def test_very_large_baskets_do_not_cause_pair_explosion(spark):
    sales_df = create_sales_df(
        spark, [(1, range(40_000)), (2, range(10_000, 50_000)), (3, [49_999, 25_000])]
    )
    partners_df = top_partners(sales_df, 3)
    assert partners_df.count() == 150_000
    actual = collect_sorted_rows(
        partners_df.filter("product_id in (0, 49999)").drop("rank", "share")
    )
    assert actual == [
        (0, 1, 1),
        (0, 2, 1),
        (0, 3, 1),
        (49_999, 10_000, 1),
        (49_999, 10_001, 1),
        (49_999, 25_000, 2),
    ]

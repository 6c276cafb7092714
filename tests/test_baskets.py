"""Frequent itemsets and association rules against brute-force enumeration on small baskets."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import functions as F

from rentalytics.operators import baskets as B
from rentalytics.plans import analytics


def _baskets(spark, rows):
    df = spark.createDataFrame(rows, "user_id string, vehicles array<string>")
    return df.withColumn("basket_size", F.size("vehicles"))


def _brute_itemsets(baskets, min_support):
    u = len(baskets)
    items = sorted({v for b in baskets for v in b})
    out = {}
    for k in range(1, len(items) + 1):
        for combo in combinations(items, k):
            c = sum(1 for b in baskets if set(combo) <= set(b))
            if c >= min_support * u:
                out[combo] = c
    return out, u


# Small made-up baskets: overlapping sets, a repeated basket, an empty basket
# and a single-item basket.
BASKETS = [
    ("u1", ["a", "b", "c"]), ("u2", ["a", "b"]), ("u3", ["a", "c", "d"]), ("u4", ["b", "c"]),
    ("u5", ["a", "b", "c", "d"]), ("u6", ["a", "b", "c"]), ("u7", []), ("u8", ["d"]),
]


def test_user_vehicle_baskets_sorted_distinct(spark):
    rentals = spark.createDataFrame(
        [("r1", "u1", "v2"), ("r2", "u1", "v1"), ("r3", "u1", "v2"), ("r4", "u2", None), ("r5", None, "v3"),
         ("r6", "u3", "V1"), ("r7", "u3", "v1")],
        "rental_id string, user_id string, vehicle_id string")
    got = {r["user_id"]: (r["vehicles"], r["basket_size"]) for r in B.user_vehicle_baskets(rentals).collect()}
    assert got == {"u1": (["v1", "v2"], 2), "u2": ([], 0), "u3": (["V1", "v1"], 2)}


def test_frequent_itemsets_match_enumeration(spark):
    want, u = _brute_itemsets([b for _, b in BASKETS], 0.25)
    got = B.frequent_itemsets(_baskets(spark, BASKETS), 0.25).collect()
    assert {tuple(r["itemset"]): r["user_count"] for r in got} == want
    for r in got:
        assert r["support"] == r["user_count"] / u


def test_association_rules_match_enumeration(spark):
    want_sets, u = _brute_itemsets([b for _, b in BASKETS], 0.25)
    sup = {k: v / u for k, v in want_sets.items()}
    rules = []
    for items, s in sup.items():
        for k in range(1, len(items)):
            for a in combinations(items, k):
                c = tuple(x for x in items if x not in a)
                conf = s / sup[a]
                lift = conf / sup[c]
                if lift >= 1:
                    rules.append((list(a), list(c), s, conf, lift))
    rules.sort(key=lambda r: (-r[4], r[0], r[1]))
    got = B.association_rules(B.frequent_itemsets(_baskets(spark, BASKETS), 0.25), top=None).collect()
    got_rules = sorted(((r[0], r[1], r[2], r[3], r[4]) for r in got), key=lambda r: (-r[4], r[0], r[1]))
    assert len(got_rules) == len(rules)
    for g, w in zip(got_rules, rules):
        assert g[0] == w[0] and g[1] == w[1]
        assert abs(g[4] - w[4]) < 1e-12 and abs(g[3] - w[3]) < 1e-12
    top = B.association_rules(B.frequent_itemsets(_baskets(spark, BASKETS), 0.25)).collect()
    assert [(r[0], r[1]) for r in top] == [(w[0], w[1]) for w in rules[:10]]


def test_lone_heavy_basket_adds_no_itemsets(spark):
    # Made-up population: one renter with 60 vehicles, the rest small baskets
    # sharing two vehicles; no large set is held by two renters.
    heavy = [("h", [f"v{j:02d}" for j in range(60)])]
    small = [(f"u{i}", ["v00", "v01", f"w{i}"]) for i in range(20)]
    got = {tuple(r["itemset"]) for r in B.frequent_itemsets(_baskets(spark, heavy + small), 2 / 21).collect()}
    assert got == {("v00",), ("v01",), ("v00", "v01")}


def test_itemsets_and_rules_of_real_rentals(spark, data_dir):
    itemsets = analytics.frequent_itemsets(spark, f"{data_dir}/sf0.01").cache()
    assert itemsets.count() == 789
    assert B.association_rules(itemsets).count() == 2

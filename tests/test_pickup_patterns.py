"""Sequences of pickups against enumeration, groups of locations against greedy merging."""

from __future__ import annotations

import os
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from conftest import duckdb_rows
from rentalytics.operators import sequences
from rentalytics.operators.communities import location_communities
from rentalytics.operators.sequences import frequent_pickup_sequences
from rentalytics.plans import fleet as plans

PICKUPS = "rental_id string, user_id string, pickup_location long, rental_start_time timestamp"


def pickups(spark, histories):
    """Rentals of made-up users, each with a list of (hour, location)."""
    rows = [(f"{u}-{k:02}", u, place, hour) for u, own in histories.items() for k, (hour, place) in enumerate(own)]
    return spark.createDataFrame(rows, "rental_id string, user_id string, pickup_location long, hour int").selectExpr(
        "rental_id", "user_id", "pickup_location", "timestamp_ntz'2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, hour) rental_start_time")


@pytest.mark.parametrize("one_in", [20, 3])
def test_sequences_match_enumeration(spark, one_in):
    rng = np.random.default_rng(one_in)
    # Made-up users with up to six pickups at four places; many start in the same hour, so ids decide their order.
    histories = {f"u{k:02}": [(int(h), int(p)) for h, p in zip(rng.integers(0, 4, n), rng.integers(1, 5, n))]
                 for k, n in enumerate(rng.integers(1, 7, 40))}
    histories["u99"] = [(h, 7) for h in range(9)]
    want = Counter()
    for own in histories.values():
        path = [p for _, p in sorted(own, key=lambda v: v[0])]
        want.update({s for n in range(1, len(path) + 1) for s in combinations(path, n)})
    want = {s: n for s, n in want.items() if n * one_in >= len(histories)}
    rentals = pickups(spark, histories)
    ignored = rentals.limit(9).selectExpr("rental_id", "cast(null as string) user_id", "pickup_location", "rental_start_time")
    nowhere = rentals.limit(9).selectExpr("rental_id", "'u100' user_id", "cast(null as long) pickup_location", "rental_start_time")
    got = frequent_pickup_sequences(rentals.union(ignored).union(nowhere), one_in).collect()
    assert len(got) == len(want) and {tuple(r.sequence): r.user_count for r in got} == want
    assert all(r.support == r.user_count / len(histories) for r in got)


def test_no_pickups_give_no_sequences(spark):
    assert frequent_pickup_sequences(spark.createDataFrame([], PICKUPS)).count() == 0


def modularity(weights, groups):
    total, inside, strength = sum(weights.values()), 0, Counter()
    for (a, b), w in weights.items():
        inside += w * (groups[a] == groups[b])
        strength[groups[a]] += w
        strength[groups[b]] += w
    return inside / total - sum((s / (2 * total)) ** 2 for s in strength.values())


def greedy_groups(weights):
    """Keep merging the two groups whose merger raises modularity most."""
    nodes = sorted({v for pair in weights for v in pair})
    at = {v: i for i, v in enumerate(nodes)}
    share = np.zeros((len(nodes),) * 2)
    for (a, b), w in weights.items():
        share[at[a], at[b]] = share[at[b], at[a]] = w / (2 * sum(weights.values()))
    groups = {v: at[v] for v in nodes}
    gone = np.zeros(len(nodes), bool)
    while True:
        rise = np.where(gone[:, None] | gone | np.eye(len(nodes), dtype=bool), -1, share - np.outer(share.sum(1), share.sum(1)))
        a, b = sorted(np.unravel_index(rise.argmax(), rise.shape))
        if rise[a, b] <= 1e-12:
            return groups
        share[a] += share[b]
        share[:, a] += share[:, b]
        share[b], share[:, b], gone[b] = 0, 0, True
        groups = {v: a if g == b else g for v, g in groups.items()}


def exchanged(rows):
    weights = Counter()
    for a, b in rows:
        if None not in (a, b) and a != b:
            weights[min(a, b), max(a, b)] += 1
    return weights


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_communities_are_as_good_as_greedy_merging(spark, data_dir, table_set):
    root = os.path.join(data_dir, table_set)
    rows = duckdb_rows(root, "SELECT pickup_location, dropoff_location FROM rental_transactions")
    got = {r.location_id: r.community_id for r in plans.location_communities(spark, root).collect()}
    assert set(got) == {v for r in rows for v in r} - {None}
    assert all(got[c] == c == min(v for v in got if got[v] == c) for c in got.values())
    weights = exchanged(rows)
    assert modularity(weights, got) >= 0.9 * modularity(weights, greedy_groups(weights))


def test_planted_areas_are_found_whatever_the_row_order(spark):
    rng = np.random.default_rng(3)
    # Made-up moves inside three areas of eight places, few between them; place 90 has round trips only, 91 no known dropoff.
    rows = [(int(8 * area + a), int(8 * area + b)) for area in range(3) for a, b in rng.integers(0, 8, (300, 2))]
    rows += [(int(a), int(b)) for a, b in rng.integers(0, 24, (40, 2))] + [(90, 90)] * 50 + [(91, None)]
    schema = "pickup_location long, dropoff_location long"
    want = {v: v // 8 * 8 for v in range(24)} | {90: 90, 91: 91}
    for order in (rows, rows[::-1]):
        assert dict(map(tuple, location_communities(spark.createDataFrame(order, schema)).collect())) == want
    assert location_communities(spark.createDataFrame([], schema)).count() == 0
    assert location_communities(spark.createDataFrame(rows[-5:], schema)).count() == 2


def test_only_followers_of_frequent_sequences_are_stored(spark, monkeypatch):
    rng = np.random.default_rng(4)
    # Made-up users who all visit the same twelve places, each in an order of their own.
    histories = {f"u{k:02}": [(h, int(p)) for h, p in enumerate(rng.permutation(12))] for k in range(20)}
    sizes = []

    def counted(keep):
        def kept(rows):
            sizes.append(keep(rows).count())
            return keep(rows)
        return kept

    for name in ("cut", "store"):
        monkeypatch.setattr(sequences, name, counted(getattr(sequences, name)))
    assert frequent_pickup_sequences(pickups(spark, histories), 1).count() == 12
    assert max(sizes) == 12 * 20


def test_longer_sequences_read_no_pickups_again(spark, monkeypatch):
    # Made-up users who all visit six places in the same order, so that sequences grow to that length.
    histories = {f"u{k}": [(h, h) for h in range(6)] for k in range(3)}
    sources, stored = [], []

    def watched(keep):
        def kept(rows):
            sources.append(set(rows.inputFiles()))
            stored.append(keep(rows))
            return stored[-1]
        return kept

    for name in ("cut", "store"):
        monkeypatch.setattr(sequences, name, watched(getattr(sequences, name)))
    assert frequent_pickup_sequences(pickups(spark, histories)).count() == 2 ** 6 - 1
    all_pickups = set(stored[0].inputFiles())
    assert sum(not files.isdisjoint(all_pickups) for files in sources) == 2

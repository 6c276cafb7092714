"""Accounts of one person, against comparing all pairs of records."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from rentalytics.operators import identity
from rentalytics.operators.identity import resolve_identities
from rentalytics.sources import tables as T

COLUMNS = ["user_id", "first_name", "last_name", "phone_number", "driver_license_number"]


def _errors(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row[0] = row[0], i + 1
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], min(row[j + 1] + 1, row[j] + 1, last + (x != y))
    return row[-1]


def _all_pairs(rows):
    plain = []
    for user, *values in rows:
        first, last, phone, licence = ((v or "").strip(" \t\n\r\f\v").lower() for v in values)
        digits = re.sub("[^0-9]", "", phone.split("x")[0])
        plain.append((user, f"{first} {last}" if first and last else None, digits[-10:] if len(digits) >= 10 else None, licence or None))
    person = {r[0]: r[0] for r in plain}

    def root(u):
        while person[u] != u:
            u = person[u]
        return u

    for k, a in enumerate(plain):
        for b in plain[:k]:
            agree = [a[i] is not None and a[i] == b[i] for i in (2, 3)]
            if any(agree) and (all(agree) or a[1] and b[1] and abs(len(a[1]) - len(b[1])) < 3 and _errors(a[1], b[1]) <= 2):
                low, high = sorted((root(a[0]), root(b[0])))
                person[high] = low
    roots = {u: root(u) for u in person}
    size = Counter(roots.values())
    return {(u, r, size[r]) for u, r in roots.items()}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_people_in_the_users_table(spark, data_dir, table_set):
    users = T.users(spark, os.path.join(data_dir, table_set)).select(COLUMNS)
    assert {tuple(r) for r in resolve_identities(users).collect()} == _all_pairs(users.collect())


def test_people_behind_typing_errors(spark):
    # Made-up accounts: few names with typing errors, one number shared by many, missing and blank values, chains.
    rng = random.Random(3)
    names = ["Anna", "Ana", "Hanna", "Ännä", "Bo", "B", "Maximilian", "maximilien ", "", " ", None, "O'Neil"]
    phones = ["(281) 555-0134", "281.555.0134x77", "+1 281 555 0134", "555-0134", None, "9995550000", "999 555 0001"]
    rows = [(f"{rng.randint(0, 90):02d}", rng.choice(names), rng.choice(names), rng.choice(phones), f"L{rng.randint(0, 70)}"
             if rng.random() > 0.2 else rng.choice([None, " "])) for _ in range(130)]
    got = resolve_identities(spark.createDataFrame(rows, "user_id string, first_name string, last_name string, phone_number string, "
                                                         "driver_license_number string").repartition(4))
    assert {tuple(r) for r in got.collect()} == _all_pairs(rows)


def test_a_number_shared_by_many_names(spark, monkeypatch):
    # Made-up accounts with one placeholder number, more than are compared directly, and names an error or two apart.
    rng = random.Random(5)
    rows = [(f"{k:03d}", "".join(rng.choices("ab", k=6)), "Lee", "999 555 0001", None) for k in range(60)]
    users = spark.createDataFrame(rows, "user_id string, first_name string, last_name string, phone_number string, driver_license_number string")
    monkeypatch.setattr(identity, "FEW_NAMES", 9)
    assert {tuple(r) for r in identity.resolve_identities(users).collect()} == _all_pairs(rows)


def test_shortened_names_are_never_broadcast(spark):
    names = spark.createDataFrame([("phone 1", "ann lee", "1"), ("phone 1", "anne lee", "2")], "shared string, name string, user_id string")
    links = identity.similar_names(names)
    assert [tuple(r) for r in links.collect()] == [("1", "2")]
    joins = [line for line in links._jdf.queryExecution().sparkPlan().toString().splitlines() if "levenshtein" in line]
    assert len(joins) == 2 and all("SortMergeJoin" in line for line in joins)

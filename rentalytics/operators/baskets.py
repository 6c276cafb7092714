"""Market-basket analysis of which vehicles the same users rent.

Baskets are built from distinct (user, vehicle) pairs, deduplicated in a
shuffle keyed by both columns, so a user with a third of all rentals is spread
over many tasks until only that user's distinct vehicles remain. Frequent
itemsets grow level by level, and association rules are derived from them, both
with joins; consequents may have any size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalytics.operators.lineage import cut

MIN_SUPPORT = 0.01
TOP_RULES = 10


def user_vehicle_baskets(rentals: DataFrame) -> DataFrame:
    """``user_id, vehicles, basket_size``: each renter's ascending set of distinct vehicles."""
    pairs = (rentals.where(F.col("user_id").isNotNull() & F.col("vehicle_id").isNotNull())
             .select("user_id", "vehicle_id").distinct())
    users = rentals.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    sets = pairs.groupBy("user_id").agg(F.array_sort(F.collect_list("vehicle_id")).alias("vehicles"))
    return (users.join(sets, "user_id", "left")
            .select("user_id", F.coalesce(F.col("vehicles"), F.array().cast("array<string>")).alias("vehicles"))
            .withColumn("basket_size", F.size("vehicles").cast("int")))


def frequent_itemsets(baskets: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """``itemset, user_count, support``: every vehicle set held by at least ``min_support`` of baskets.

    Sets grow by one vehicle at a time, among the users who hold them: a set
    qualifies only if the set without its last vehicle does, and the last two
    vehicles form a qualifying pair. The rows of a level are the (set, user)
    pairs that qualify, so vehicles that few users share cost nothing.
    """
    total = baskets.count()
    least = min_support * total - 1e-9  # rounding of the product must not drop a set
    items = baskets.select("user_id", F.explode("vehicles").alias("item"))
    common = items.groupBy("item").count().where(F.col("count") >= least)
    held = cut(items.join(common, "item", "left_semi"))
    holders = held.select("user_id", F.array("item").alias("itemset"), F.col("item").alias("last"))
    found, pairs = [], None
    while True:
        counts = cut(holders.groupBy("itemset").agg(F.count("*").alias("user_count")).where(F.col("user_count") >= least))
        if found and counts.isEmpty():
            break
        found.append(counts)
        if len(found) == 2:
            pairs = counts.select(F.col("itemset")[0].alias("last"), F.col("itemset")[1].alias("item"))
        kept = cut(holders.join(counts, "itemset", "left_semi"))
        grown = kept.join(held, "user_id").where(F.col("item") > F.col("last"))
        if pairs is not None:
            grown = grown.join(pairs, ["last", "item"], "left_semi")
        holders = grown.select("user_id", F.concat("itemset", F.array("item")).alias("itemset"), F.col("item").alias("last"))
    return reduce(DataFrame.union, found).withColumn("support", F.col("user_count") / F.lit(total))


def _rules(multi: DataFrame, itemsets: DataFrame) -> DataFrame:
    """All rules with lift >= 1 whose union is an itemset of ``multi``.

    Subsets are enumerated as bit masks of the sorted itemset, then the
    antecedent's and consequent's supports are joined in by their arrays
    (both are frequent, since every subset of a frequent set is).
    """
    masks = multi.withColumn("_k", F.size("itemset")).withColumn(
        "_mask", F.explode(F.sequence(F.lit(1), F.pow(F.lit(2), F.col("_k")).cast("int") - 2)))
    pos = F.sequence(F.lit(0), F.col("_k") - 1)

    def pick(inside: bool):
        keep = F.filter(pos, lambda i: F.call_function("shiftright", F.col("_mask"), i) % 2 == (1 if inside else 0))
        return F.transform(keep, lambda i: F.element_at(F.col("itemset"), i + 1))

    rules = masks.select(pick(True).alias("antecedents"), pick(False).alias("consequents"), "support")
    sup = itemsets.select("itemset", "support")
    joined = (rules.join(sup.select(F.col("itemset").alias("antecedents"), F.col("support").alias("_sa")),
                         "antecedents")
              .join(sup.select(F.col("itemset").alias("consequents"), F.col("support").alias("_sc")),
                    "consequents"))
    return joined.select("antecedents", "consequents", "support",
                         (F.col("support") / F.col("_sa")).alias("confidence"),
                         (F.col("support") / F.col("_sa") / F.col("_sc")).alias("lift")).where(F.col("lift") >= 1)


def association_rules(itemsets: DataFrame, top: int | None = TOP_RULES) -> DataFrame:
    """Rules A -> I - A for every frequent itemset I of 2+ items and non-empty proper subset A.

    With ``top`` set, only the strongest by lift, ties by antecedents then
    consequents ascending. No rule's lift exceeds 1 / support of its itemset, so
    once ``top`` rules of two items are known, itemsets that cannot reach the
    weakest of them are not split into subsets.
    """
    multi = itemsets.where(F.size("itemset") >= 2)
    if top is None:
        return _rules(multi, itemsets)
    itemsets = cut(itemsets)
    multi = itemsets.where(F.size("itemset") >= 2)
    pairs = _rules(multi.where(F.size("itemset") == 2), itemsets).orderBy(F.col("lift").desc()).select("lift").take(top)
    if len(pairs) == top:
        multi = multi.where(1 / F.col("support") >= F.lit(pairs[-1]["lift"] * (1 - 1e-9)))
    return _rules(multi, itemsets).orderBy(F.col("lift").desc(), "antecedents", "consequents").limit(top)

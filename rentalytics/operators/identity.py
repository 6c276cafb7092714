"""Finding the accounts of one person.

Two records match if two of three things agree: name (up to two typing errors),
phone number and driving licence. Every match therefore shares a phone number or
a licence, so only records that do are ever compared. A number shared by few names
has them compared with each other. Where many share one, names two errors apart are
found by the text they have in common once up to two characters are left out of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalytics.operators.components import connected_components

ERRORS = 2
FEW_NAMES = 200  # comparing so many with each other is no more work than joining the shortened texts of each
SPACE = " \t\n\r\f\v"


def _plain(column: str) -> Column:
    """The value in lower case without white space around it, null if nothing is left."""
    return F.nullif(F.btrim(F.lower(column), F.lit(SPACE)), F.lit(""))


def _shortened(texts: Column) -> Column:
    """``texts`` and each of them with one character left out."""
    def shorter(t: Column) -> Column:
        places = F.when(F.length(t) > 0, F.sequence(F.lit(1), F.length(t))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))

    return F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, shorter))))


def similar_names(names: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between the rows of ``(shared, name, user_id)`` that share a number and have similar names."""
    sizes = names.groupBy("shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    several = names.join(sizes, "shared")
    texts = F.array("name")
    for _ in range(ERRORS):
        texts = _shortened(texts)

    def compared(rows: DataFrame, *keys: str) -> DataFrame:
        # Merged, not broadcast: the planner does not know how far the shortened texts outgrow the names.
        a, b = rows.alias("a"), rows.alias("b").hint("merge")
        pairs = a.join(b, [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys] + [F.col("a.name") < F.col("b.name")])
        return pairs.where((F.abs(F.length("a.name") - F.length("b.name")) <= ERRORS)
                           & (F.levenshtein("a.name", "b.name", ERRORS) >= 0)).select(
            F.col("a.user_id").alias("a"), F.col("b.user_id").alias("b"))

    return compared(several.where(F.col("n") <= FEW_NAMES), "shared").union(
        compared(several.where(F.col("n") > FEW_NAMES).withColumn("core", F.explode(texts)), "shared", "core"))


def resolve_identities(users: DataFrame) -> DataFrame:
    """One row per user_id: person_id, the smallest id of the person's accounts, and account_count.

    Matches chain: accounts that match a third one are one person. Missing values
    agree with nothing, and an account without a match is a person of its own.
    """
    digits = F.regexp_replace(F.element_at(F.split(F.lower("phone_number"), "x"), 1), "[^0-9]", "")
    records = users.where(F.col("user_id").isNotNull()).select(
        "user_id", F.concat(_plain("first_name"), F.lit(" "), _plain("last_name")).alias("name"),
        F.when(F.length(digits) >= 10, F.concat(F.lit("phone "), F.right(digits, F.lit(10)))).alias("phone"),
        F.concat(F.lit("licence "), _plain("driver_license_number")).alias("licence"))

    def same(rows: DataFrame, *keys: str) -> DataFrame:
        """Each account linked to the least one that agrees in all ``keys``."""
        known = rows.dropna(subset=list(keys))
        least = known.groupBy(*keys).agg(F.min("user_id").alias("b"), F.max("user_id").alias("last")).where("b <> last")
        return known.join(least, list(keys)).select(F.col("user_id").alias("a"), "b")

    named = records.select("user_id", "name", F.explode(F.array("phone", "licence")).alias("shared")).dropna()
    names = named.groupBy("shared", "name").agg(F.min("user_id").alias("user_id"))
    roots = connected_components(same(records, "phone", "licence").union(same(named, "shared", "name")).union(similar_names(names)))
    people = records.select("user_id").distinct().join(roots, F.col("user_id") == F.col("node"), "left").select(
        "user_id", F.coalesce("root", "user_id").alias("person_id"))
    return people.join(people.groupBy("person_id").agg(F.count(F.lit(1)).alias("account_count")), "person_id").select(
        "user_id", "person_id", "account_count")

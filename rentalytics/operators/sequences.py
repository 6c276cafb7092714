"""Sequences of pickup locations that many users follow over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalytics.operators.lineage import cut, store

USERS_PER_FOLLOWER = 20


def frequent_pickup_sequences(clean: DataFrame, one_in: int = USERS_PER_FOLLOWER) -> DataFrame:
    """``sequence, user_count, support`` of every sequence that at least one in ``one_in`` users follows.

    A user follows a sequence if they picked up vehicles at its locations in that
    order, with any pickups between. Sequences grow by one location at a time. A
    follower goes on with a location if their last pickup there comes after the
    earliest moment at which they complete the sequence, so one row for each user and
    location is enough to count the followers of all longer sequences. Only those of
    the frequent ones are stored, with their own earliest moment. That is their first
    pickup at the location, unless they had been there before. Only then is the moment
    looked up among their later pickups there, in a join keyed by user and location: a
    user with very many rentals is spread over tasks.
    A location may come next only if the sequence without its first location goes on
    with it often enough.
    """
    visits = store(clean.where(F.col("user_id").isNotNull() & F.col("pickup_location").isNotNull()).select(
        "user_id", F.col("pickup_location").alias("next"), F.struct("rental_start_time", "rental_id").alias("at")))
    spans = store(visits.groupBy("user_id", "next").agg(F.min("at").alias("first"), F.max("at").alias("last")))
    users = spans.select("user_id").distinct().count()

    def often(rows: DataFrame) -> DataFrame:
        """The frequent of the sequences ``sequence`` and then ``next``."""
        return cut(rows.groupBy("sequence", "next").agg(F.count(F.lit(1)).alias("user_count"))
                   .where(F.col("user_count") * one_in >= users))

    found = [often(spans.select(F.array().cast("array<bigint>").alias("sequence"), "next"))]
    spans = store(spans.join(F.broadcast(found[0].select("next")), "next", "left_semi"))
    returns = store(visits.join(spans.where(F.col("first") < F.col("last")), ["user_id", "next"])
                    .where(F.col("at") > F.col("first")).select("user_id", "next", "at"))
    followers = spans.select("user_id", F.array("next").alias("sequence"), F.col("first").alias("done"))
    whole = F.concat("sequence", F.array("next"))
    while not found[-1].isEmpty():
        known = found[-1].select(whole.alias("sequence")).withColumn("rest", F.expr("slice(sequence, 2, size(sequence) - 1)"))
        steps = known.join(found[-1].select(F.col("sequence").alias("rest"), "next"), "rest").drop("rest")
        # Frequent sequences are few, whatever the number of users, so steps are sent to the followers.
        going_on = followers.join(spans, "user_id").where(F.col("last") > F.col("done"))
        found.append(often(going_on.join(F.broadcast(steps), ["sequence", "next"])))
        reached = store(going_on.join(F.broadcast(found[-1].select("sequence", "next")), ["sequence", "next"]).select(
            "user_id", "next", whole.alias("sequence"), F.greatest("first", "done").alias("done"),
            (F.col("first") <= F.col("done")).alias("came_back")))
        later = store(reached.where("came_back").join(returns, ["user_id", "next"]).where(F.col("at") > F.col("done"))
                      .groupBy("user_id", "next", "sequence").agg(F.min("at").alias("done")))
        followers = reached.where("not came_back").drop("came_back").unionByName(later).drop("next")
    return reduce(DataFrame.union, found).select(
        whole.alias("sequence"), "user_count", (F.col("user_count") / F.lit(users)).alias("support"))

"""Rental-marketplace analytics on Spark.

Plain ``DataFrame -> DataFrame`` functions that turn raw rental, vehicle,
user and location tables into metric tables, reports, profiles, quality
checks and models, plus the batch jobs and streaming jobs that run them.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

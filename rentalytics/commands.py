"""Command line of the metric jobs: ``python -m rentalytics.commands STEP ROOT ENVIRONMENT``.

STEP is one of the steps below or ``workflow`` for all of them in order. Raw
tables are read from ``ROOT/raw`` and datasets written to ``ROOT/processed``; the
environment ``dev`` uses ``ROOT/dev`` and a database of its own, so trial runs
leave production data alone. The exit status is 1 after a failed step or wrong
arguments; no later step starts then.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import DataFrame, SparkSession

from rentalytics.plans import jobs

log = logging.getLogger(__name__)


def _vehicle_location_metrics(spark: SparkSession, root: str, database: str) -> DataFrame:
    raw = jobs.raw_zone_tables(spark, root, ["rental_transactions", "vehicles", "locations"])
    return jobs.vehicle_location_metrics_job(*raw.values(), root)


def _user_transaction_analysis(spark: SparkSession, root: str, database: str) -> DataFrame:
    raw = jobs.raw_zone_tables(spark, root, ["rental_transactions", "users"])
    return jobs.user_transaction_analysis_job(*raw.values(), root)


def _catalog_register(spark: SparkSession, root: str, database: str) -> DataFrame:
    return jobs.catalog_register(spark, database, f"{root}/processed")


STEPS = {
    "vehicle_location_metrics_job": _vehicle_location_metrics,
    "user_transaction_analysis_job": _user_transaction_analysis,
    "catalog_register": _catalog_register,
}


def run_steps(spark: SparkSession, steps: list[str], root: str, environment: str, database: str) -> list[tuple]:
    """Run ``steps`` until one fails; per step its name, exit status, number of tables and their rows.

    The status is 0, 1 after a failure, or None for a step that was not started.
    """
    root = root.rstrip("/")
    if environment.lower() == "dev":
        root, database = f"{root}/dev", f"dev_{database}"
    done: list[tuple] = []
    for step in steps:
        if done and done[-1][1] != 0:
            done.append((step, None, None, None))
            continue
        try:
            tables = STEPS[step](spark, root, database).collect()
            done.append((step, 0, len(tables), sum(t["row_count"] for t in tables)))
        except Exception:
            log.exception("%s failed", step)
            done.append((step, 1, 0, 0))
    return done


class _Parser(argparse.ArgumentParser):
    def error(self, message: str):
        self.print_usage(sys.stderr)
        self.exit(1, f"{message}\n")


def main(arguments: list[str] | None = None) -> int:
    parser = _Parser(prog="rentalytics.commands", description="Build and register the rental metric tables.")
    parser.add_argument("step", choices=[*STEPS, "workflow"])
    parser.add_argument("root", help="folder that holds raw/ and processed/")
    parser.add_argument("environment", help="'dev' works below dev/, any other name in the root itself")
    parser.add_argument("--database", default="rental_metrics")
    given = parser.parse_args(arguments)
    spark = SparkSession.builder.appName(f"rentalytics {given.step}").getOrCreate()
    steps = list(STEPS) if given.step == "workflow" else [given.step]
    done = run_steps(spark, steps, given.root, given.environment, given.database)
    for step, status, tables, rows in done:
        print(f"{step}: " + ("not started" if status is None else f"exit status {status}, {tables} tables, {rows} rows"))
    return 0 if all(status == 0 for _, status, _, _ in done) else 1


if __name__ == "__main__":
    sys.exit(main())

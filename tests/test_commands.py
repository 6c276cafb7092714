"""The command line reports failures by its exit status and starts nothing after one."""

from __future__ import annotations

import os
import uuid

import pytest

from rentalytics import commands
from rentalytics.plans import jobs
from rentalytics.sources import tables as T


def test_workflow_stops_after_a_failed_job(spark, data_dir, scratch, capsys):
    root = os.path.join(scratch, f"commands-{uuid.uuid4().hex}")
    tables = T.raw_tables(spark, os.path.join(data_dir, "odd"))
    del tables["users"]
    jobs.raw_zone_ingest(tables, f"{root}/dev")
    assert commands.main(["workflow", root, "DEV"]) == 1
    said = capsys.readouterr().out.splitlines()
    assert said[0].startswith("vehicle_location_metrics_job: exit status 0, 3 tables")
    assert said[1].startswith("user_transaction_analysis_job: exit status 1")
    assert said[2] == "catalog_register: not started"
    assert os.listdir(root) == ["dev"]
    assert commands.main(["vehicle_location_metrics_job", root, "dev"]) == 0


def test_missing_arguments_exit_with_status_1():
    with pytest.raises(SystemExit) as stopped:
        commands.main(["workflow"])
    assert stopped.value.code == 1

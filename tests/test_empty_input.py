"""Every question and flow runs on tables with no rows and gives empty or zero answers."""

from __future__ import annotations

import inspect
import os

import pytest

from tests.conftest import TABLES, data_root
from tripline.jobs import analytics, pipelines

# Fitting a model needs rows; every other job must accept empty tables.
NEEDS_ROWS = {"trip_duration_model", "tip_given_model"}

JOBS = {
    name: fn
    for module in (analytics, pipelines)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_") and name not in NEEDS_ROWS
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    source = os.path.join(data_root(), "sf0.001")
    for t in TABLES:
        spark.read.parquet(f"{source}/{t}.parquet").limit(0).write.parquet(f"{folder}/{t}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_on_empty_tables(spark, empty_dir, name):
    rows = JOBS[name](spark, empty_dir).collect()
    for row in rows:
        for key in ("trips", "rows", "num_of_trips", "result_rows"):
            if key in row.asDict():
                assert row[key] in (0, None)


@pytest.mark.parametrize("name", ["unknown_zone_trips", "pickup_time_span"])
def test_feeds_without_rows_are_reported(spark, empty_dir, name):
    assert {r["feed"] for r in JOBS[name](spark, empty_dir).collect()} == {"fhv", "fhvhv", "green", "yellow"}

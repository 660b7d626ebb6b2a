"""Zone ranks against a brute-force power iteration, and the approximate
aggregates against exact answers, on rows built here and the stored tables."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_root
from tripline.operators.graph import pagerank
from tripline.plans.fhv import active_bases_per_month, approx_distinct_bases_per_month
from tripline.plans.yellow import duration_quantiles_by_borough, zone_pair_duration_percentiles
from tripline.session import configure
from tripline.sources.files import read_table


def brute_force_ranks(ids, edges, damping=0.85):
    index = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for s, d, x in edges:
        w[index[s], index[d]] += x
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(5000):
        new = (1 - damping) / n + damping * (p.T @ r + r[out == 0].sum() / n)
        if np.abs(new - r).max() < 1e-16:
            break
        r = new
    return {v: r[index[v]] for v in ids}


def test_pagerank_matches_power_iteration(spark):
    configure(spark)
    # A made-up graph with a self-loop, a dangling node (5), an isolated node (6) and repeated edges.
    edges = [(0, 1, 3.0), (1, 2, 1.0), (2, 0, 2.0), (2, 2, 1.0), (3, 2, 4.0), (0, 5, 1.0), (1, 0, 1.0), (1, 0, 2.0)]
    ids = [0, 1, 2, 3, 5, 6]
    nodes = spark.createDataFrame([(i,) for i in ids], "id long")
    got = {r["id"]: r["rank"] for r in pagerank(nodes, spark.createDataFrame(edges, "src long, dst long, w double")).collect()}
    want = brute_force_ranks(ids, edges)
    assert set(got) == set(ids)
    for i in ids:
        assert abs(got[i] - want[i]) <= 1e-9 * want[i]
    assert abs(sum(got.values()) - 1.0) < 1e-12


def test_pagerank_of_large_ids(spark):
    """Ids far apart, as in a made-up road network."""
    big = 3_000_000_000
    nodes = spark.createDataFrame([(1,), (big,), (-7,)], "id long")
    edges = [(1, big, 2.0), (big, 1, 1.0), (big, -7, 3.0)]
    got = {r["id"]: r["rank"] for r in pagerank(nodes, spark.createDataFrame(edges, "src long, dst long, w double")).collect()}
    want = brute_force_ranks([1, big, -7], edges)
    assert all(abs(got[n] - want[n]) < 1e-8 for n in want)


def test_zone_flow_rank_on_tables(spark):
    from tripline.jobs.analytics import zone_flow_rank

    data_dir = os.path.join(data_root(), "sf0.001")
    got = {r["LocationID"]: r["rank"] for r in zone_flow_rank(spark, data_dir).collect()}
    zones = [r["LocationID"] for r in spark.read.parquet(f"{data_dir}/zones.parquet").collect()]
    known = set(zones)
    trips = [
        (r["PULocationID"], r["DOLocationID"], 1.0)
        for t in ("green_trips", "yellow_trips")
        for r in spark.read.parquet(f"{data_dir}/{t}.parquet").select("PULocationID", "DOLocationID").collect()
        if r["PULocationID"] in known and r["DOLocationID"] in known
    ]
    want = brute_force_ranks(zones, trips)
    assert max(abs(got[z] - want[z]) / want[z] for z in zones) < 1e-6


def test_approx_distinct_bases_within_bounds(spark):
    fhv = read_table(spark, os.path.join(data_root(), "sf0.01"), "fhv_trips")
    exact = {r["month"]: r["dispatching_bases"] for r in active_bases_per_month(fhv).collect()}
    approx = {r["month"]: r["approx_bases"] for r in approx_distinct_bases_per_month(fhv).collect()}
    assert set(exact) == set(approx)
    for m, e in exact.items():
        assert abs(approx[m] - e) <= (1 if e < 20 else 0.05 * e)


def test_duration_quantiles_within_rank_tolerance(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    yellow = read_table(spark, data_dir, "yellow_trips")
    zones = read_table(spark, data_dir, "zones")
    got = {r["Borough"]: r for r in duration_quantiles_by_borough(yellow, zones).collect()}
    rows = (
        yellow.join(zones, yellow.PULocationID == zones.LocationID)
        .select("Borough", (F.unix_timestamp("tpep_dropoff_datetime") - F.unix_timestamp("tpep_pickup_datetime")).alias("d"))
        .where(F.col("d").isNotNull())
        .collect()
    )
    by_borough = {}
    for r in rows:
        by_borough.setdefault(r["Borough"], []).append(r["d"])
    assert set(by_borough) == set(got)
    for borough, values in by_borough.items():
        values = np.sort(np.array(values))
        n = len(values)
        assert got[borough]["trips"] == n
        for q, col in ((0.5, "p50_seconds"), (0.9, "p90_seconds")):
            value = got[borough][col]
            rank = np.searchsorted(values, value, side="right")
            exact = values[max(0, int(np.ceil(q * n)) - 1)]
            assert abs(rank - q * n) <= max(1, 0.01 * n) or abs(value - exact) <= 0.05 * abs(exact)


def test_zone_pair_percentiles_within_rank_tolerance(spark):
    yellow = read_table(spark, os.path.join(data_root(), "sf0.01"), "yellow_trips")
    got = {(r["PULocationID"], r["DOLocationID"]): r for r in zone_pair_duration_percentiles(yellow).collect()}
    rows = yellow.select(
        "PULocationID", "DOLocationID",
        (F.unix_timestamp("tpep_dropoff_datetime") - F.unix_timestamp("tpep_pickup_datetime")).alias("d"),
    ).where(F.col("d").isNotNull()).collect()
    pairs = {}
    for r in rows:
        pairs.setdefault((r["PULocationID"], r["DOLocationID"]), []).append(r["d"])
    assert set(pairs) == set(got)
    for key, values in pairs.items():
        values = np.sort(np.array(values))
        n = len(values)
        assert got[key]["trips"] == n
        for q, col in ((0.5, "p50_seconds"), (0.9, "p90_seconds")):
            rank = np.searchsorted(values, got[key][col], side="right")
            assert abs(rank - q * n) <= max(1, 0.01 * n) + 1

"""Held-out accuracy, brute-force fits and error bounds of the estimators."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatekit import jobs
from estatekit.plans import analytics


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_stratified_sample_bounds(spark, sf):
    fact = jobs.fact(spark, sf)
    a = analytics.stratified_sample(fact, 0.01, seed=7)
    b = analytics.stratified_sample(fact, 0.01, seed=7)
    ids = [r.transaction_id for r in a.collect()]
    assert sorted(ids) == sorted(r.transaction_id for r in b.collect())
    assert len(ids) == len(set(ids))
    n = {r.town_id: r["count"] for r in fact.groupBy("town_id").count().collect()}
    k = {r.town_id: r["count"] for r in a.groupBy("town_id").count().collect()}
    for town, size in n.items():
        assert k.get(town, 0) in (math.floor(0.01 * size), math.ceil(0.01 * size))


def test_small_strata_are_sampled_at_the_same_rate(spark):
    # Made-up strata of 40 rows each, of which 1% is less than half a row.
    fact = spark.range(800 * 40).select(F.col("id").cast("string").alias("transaction_id"), (F.col("id") % 800).alias("town_id"))
    drawn = analytics.stratified_sample(fact, 0.01, seed=5).count()
    assert 250 < drawn < 390


def test_stratified_sample_picks_smallest_draws(spark):
    # Made-up strata, one of them NULL, to check the bucketed cut against a
    # plain sort of the draws.
    rows = [(f"t{i}", None if i % 7 == 0 else i % 3) for i in range(3000)]
    fact = spark.createDataFrame(rows, "transaction_id string, town_id long")
    got = {r.transaction_id for r in analytics.stratified_sample(fact, 0.1, seed=3).collect()}
    drawn = fact.withColumn("u", (F.abs(F.xxhash64(F.lit(3), F.col("transaction_id"))) % F.lit(1 << 40))
                            / F.lit(float(1 << 40))).collect()
    expected = set()
    for town in {r.town_id for r in drawn}:
        group = sorted((r.u, r.transaction_id) for r in drawn if r.town_id == town)
        taken = sum(t in got for _, t in group)
        assert taken in (math.floor(0.1 * len(group)), math.ceil(0.1 * len(group)))
        expected |= {t for _, t in group[:taken]}
    assert got == expected


def test_approx_quantiles_within_bounds(spark, sf):
    wide = jobs.wide(spark, sf)
    got = analytics.approx_price_quantiles(wide).collect()
    prices = {}
    for r in wide.where("town is not null and resale_price is not null").select(
            "year", "town", F.col("resale_price").cast("double").alias("p")).collect():
        prices.setdefault((r.year, r.town), []).append(r.p)
    for r in got:
        vals = np.array(prices[(r.year, r.town)])
        n = len(vals)
        assert r.sales == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert v in vals
            assert (vals <= v).sum() >= (q - 0.01) * n and (vals < v).sum() <= (q + 0.01) * n


def test_approx_distinct_within_bounds(spark, sf):
    staged = jobs.staging(spark, sf)
    exact = {r.town: r.n for r in staged.where("town is not null and block is not null and street_name is not null")
             .groupBy("town").agg(F.countDistinct("block", "street_name").alias("n")).collect()}
    rel = [abs(r.est_addresses - exact[r.town]) / exact[r.town]
           for r in analytics.approx_distinct_addresses(staged).collect()]
    assert max(rel) <= 0.05 and sum(e <= 0.02 for e in rel) >= 0.95 * len(rel)

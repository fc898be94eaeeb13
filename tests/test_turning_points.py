"""Price trends against a search of every possible cut."""

import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from estatekit import jobs
from estatekit.plans.turning_points import price_turning_points, straight_runs


def _every_cut(time, level, shortest):
    n, best = len(time), None
    for k in range(1, n // shortest + 1):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), k - 1):
            runs = list(zip((0, *cuts), (*cuts, n)))
            if min(b - a for a, b in runs) < shortest:
                continue
            errors = sum(np.sum((level[a:b] - np.polyval(np.polyfit(time[a:b] - 20, level[a:b], 1), time[a:b] - 20)) ** 2)
                         for a, b in runs)
            score = n * math.log(errors / n) + 3 * k * math.log(n)
            if best is None or score < best[0] - 1e-9:
                best = score, runs
    return best[1]


def test_runs_equal_a_search_of_every_cut():
    rng = np.random.default_rng(1)
    kinds = set()
    for i in range(12):
        time = np.sort(rng.choice(50, 26, replace=False)).astype(float)
        level = np.where(time > 25, 0.05, 0.0) * (time - 25) * (i % 3) + rng.normal(0, 0.05, 26)
        found = straight_runs(time, level, 6)
        assert found == _every_cut(time, level, 6)
        kinds.add(len(found))
    assert len(kinds) > 1


def test_exact_lines_and_constant_levels():
    time = np.arange(48.0)
    assert straight_runs(time, np.full(48, 8.5), 12) == [(0, 48)]
    assert straight_runs(time, 8 + 0.01 * time, 12) == [(0, 48)]
    assert straight_runs(time, 8 + 0.01 * np.abs(time - 23.5), 12) == [(0, 24), (24, 48)]


def test_growth_of_a_town(spark):
    # Made-up prices that stand still for two years and then grow by 12% a year.
    rows = [("A", f"{2017 + m // 12}-{m % 12 + 1:02d}-01", 5000 * 1.12 ** (max(m - 23, 0) / 12)) for m in range(48)]
    rows += [("B", "2017-01-01", 1.0), (None, "2017-01-01", 1.0), ("A", "2017-01-01", 0.0), ("A", "2017-01-01", None)]
    wide = spark.createDataFrame(rows, "town string, date string, price_per_sqm double").selectExpr(
        "town", "to_date(date) AS date", "price_per_sqm")
    first, second = price_turning_points(wide).orderBy("run_from").collect()
    assert (str(first.run_from), first.months + second.months, str(second.run_to)) == ("2017-01-01", 48, "2020-12-01")
    assert abs(first.yearly_growth_pct) < 1e-6 and abs(second.yearly_growth_pct - 12) < 1e-6
    assert price_turning_points(wide.where("false")).count() == 0


def test_runs_cover_every_month_of_the_tables(spark, data_root):
    wide = jobs.wide(spark, f"{data_root}/sf0.01", keyed=False).where("town is not null and price_per_sqm > 0")
    months = {r.town: r.n for r in wide.groupBy("town").agg(F.count_distinct("date").alias("n")).collect()}
    covered = {}
    for r in jobs.price_turning_points_job(spark, f"{data_root}/sf0.01").collect():
        assert r.months >= 12
        covered[r.town] = covered.get(r.town, 0) + r.months
    assert covered == {t: n for t, n in months.items() if n >= 36}

"""When prices changed pace: each town's price history as a few straight trends."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRENDS = "town string, run_from date, run_to date, months bigint, yearly_growth_pct double"

# Below this share of the months' whole variation, errors are rounding and count as none; two sums that
# differ by less are a tie.
ROUNDING = 1e-12


def price_turning_points(wide: DataFrame, shortest: int = 12, least_months: int = 36) -> DataFrame:
    """Each town's unbroken price trends, with the growth in each of them.

    A town's monthly level is the mean logarithm of its prices per square
    metre. Its months are cut into runs of at least ``shortest`` months, each
    with a straight line of its own; how many runs, and where they begin, is
    settled by n ln(S / n) + 3 k ln(n) for n months, k runs and the squared
    errors S, the least of which wins. On a tie the fewest runs win, then the
    earliest cuts. Towns with fewer than ``least_months`` months are left out.

    Spark sums the sales to one row per town and month. What is cut into runs
    is a town's list of months, which grows with the calendar and not with the
    number of sales.
    """
    months = (wide.where(F.col("town").isNotNull() & F.col("date").isNotNull() & (F.col("price_per_sqm") > 0))
              .groupBy("town", F.trunc("date", "month").alias("month")).agg(F.avg(F.log("price_per_sqm")).alias("level")))

    def trends(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month")
        month = pd.to_datetime(rows["month"])
        time, level = (month.dt.year * 12 + month.dt.month).to_numpy(float), rows["level"].to_numpy(float)
        found = straight_runs(time, level, shortest) if len(rows) >= least_months else []
        return pd.DataFrame([(rows["town"].iloc[0], rows["month"].iloc[a], rows["month"].iloc[b - 1], b - a,
                              100 * np.expm1(12 * np.polyfit(time[a:b] - time[a], level[a:b], 1)[0])) for a, b in found],
                            columns=["town", "run_from", "run_to", "months", "yearly_growth_pct"])

    return months.groupBy("town").applyInPandas(trends, TRENDS)


def line_errors(time: np.ndarray, level: np.ndarray, shortest: int) -> np.ndarray:
    """Squared errors of the best line through the points from i up to but not including j; infinite for short runs."""
    t, y = time - time.mean(), level - level.mean()
    sums = [np.concatenate([[0.0], np.cumsum(v)]) for v in (np.ones(len(t)), t, y, t * t, t * y, y * y)]
    n, st, sy, stt, sty, syy = (s[None, :] - s[:, None] for s in sums)
    long = n >= max(shortest, 2)
    n = np.where(long, n, 1)
    across = np.where(long, stt - st * st / n, 1)
    errors = syy - sy * sy / n - (sty - st * sy / n) ** 2 / across
    return np.where(long, np.where(errors > ROUNDING * (y @ y), errors, 0), np.inf)


def straight_runs(time: np.ndarray, level: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """The best cut of the points into runs (start, stop).

    ``left[i]`` is the least error of the points from i on in the current
    number of runs, which one run more builds on.
    """
    n = len(time)
    errors = line_errors(time, level, shortest)
    tie = ROUNDING * max(float(((level - level.mean()) ** 2).sum()), np.finfo(float).tiny)
    left, stops, best, runs = errors[:, n], [np.full(n + 1, n)], np.inf, 0
    for k in range(1, n // shortest + 1):
        if k > 1:
            total = errors + left[None, :]
            least = total.min(axis=1)
            stops.append((total <= least[:, None] + tie).argmax(axis=1))
            left = least
        score = (n * np.log(left[0] / n) if left[0] > 0 else -np.inf) + 3 * k * np.log(n)
        if score < best - 1e-9 or (score < best and np.isinf(score)):
            best, runs = score, k
    found, at = [], 0
    for k in range(runs - 1, -1, -1):
        found.append((at, int(stops[k][at])))
        at = found[-1][1]
    return found

"""Days on which a daily count moved to a new level and stayed there.

A series is cut where that pays: every stretch costs the squared distances of its
counts from their mean and a fixed fee. Dynamic programming finds the cheapest of
all ways to cut. A series has one number for each day, however many records stand
behind it, so one key's series always fits a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dualmode.operators.timeseries import daily_counts
from dualmode.work import checkpoint_root

SHORTEST = 7
FEE = 3.0
#: Costs this close, relative to the least, count as equal.
TIE = 1e-9


def level_starts(series: np.ndarray, shortest: int = SHORTEST, fee: float = FEE) -> list[int]:
    """Where the stretches of the cheapest cut start, 0 included.

    A stretch has at least ``shortest`` values and costs ``fee`` times the
    variance of the series times the logarithm of its length. Of equally cheap
    cuts, those with fewer stretches win, then the one that cuts earlier.
    """
    n = len(series)
    spread = float(series.var()) if n else 0.0
    if n < 2 * shortest or spread == 0:
        return [0]
    centred = series - series.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    lengths = np.arange(n + 1)[None] - np.arange(n + 1)[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        cost = (squares[None] - squares[:, None]) - (sums[None] - sums[:, None]) ** 2 / lengths
    cost = np.where(lengths >= shortest, np.maximum(cost, 0) + fee * spread * log(n), np.inf)
    # rest[k][i]: the least cost of the values from i on in exactly k stretches.
    rest = [np.where(np.arange(n + 1) == n, 0.0, np.inf)]
    for _ in range(n // shortest):
        rest.append((cost + rest[-1]).min(axis=1))
    limit = min(r[0] for r in rest) * (1 + TIE)
    k = next(k for k, r in enumerate(rest) if r[0] <= limit)
    starts, spent = [0], 0.0
    while k > 1:
        k -= 1
        ends = np.flatnonzero(spent + cost[starts[-1]] + rest[k] <= limit)
        spent += cost[starts[-1], ends[0]]
        starts.append(int(ends[0]))
    return starts


def _shifts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for key, n_days, at, cnt in zip(batch["key"], batch["n_days"], batch["at"], batch["cnt"]):
            series = np.zeros(n_days)
            series[np.asarray(at)] = cnt
            starts = level_starts(series)
            means = [series[a:b].mean() for a, b in zip(starts, [*starts[1:], n_days])]
            rows += [(key, day, before, after) for day, before, after in zip(starts[1:], means, means[1:])]
        yield pd.DataFrame(rows, columns=["key", "day_no", "mean_before", "mean_after"])


def key_level_shifts(records: DataFrame) -> DataFrame:
    """``key, day, mean_before, mean_after``: each day from which a key's count of records has a new level.

    The days are those on which any key has a record; a key without one on such
    a day counts 0.
    """
    checkpoint_root(records.sparkSession)
    daily = daily_counts(records).checkpoint()
    # One row for each day of the feed.
    days = daily.select("day").distinct().select("day", (F.rank().over(Window.orderBy("day")) - 1).alias("day_no")).checkpoint()
    series = (
        daily.join(days, "day")
        .groupBy("key")
        .agg(F.collect_list("day_no").alias("at"), F.collect_list("cnt").alias("cnt"))
        .withColumn("n_days", F.lit(days.count()))
    )
    found = series.mapInPandas(_shifts, "key string, day_no int, mean_before double, mean_after double")
    return found.join(days, "day_no").select("key", "day", "mean_before", "mean_after")

"""Phases of steady growth in short monthly series."""

from __future__ import annotations

from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Months a phase lasts at least.
SHORTEST = 3
TIE = 1e-9


def line_fit(values: np.ndarray) -> tuple[float, float]:
    """Slope of the least-squares line through evenly spaced values, and the squared distances from it."""
    x, y = np.arange(len(values)) - (len(values) - 1) / 2, values - values.mean()
    slope = float(x @ y / (x @ x)) if len(values) > 1 else 0.0
    return slope, float(((y - slope * x) ** 2).sum())


def best_cuts(values: np.ndarray, penalty: float, shortest: int = SHORTEST) -> list[int]:
    """Where phases start: the cut with the least squared error plus ``penalty`` per phase after the first.

    Ties go to fewer phases, then to earlier cuts. ``least[k, i]`` is the least error of the months from i on
    in k phases, so the work grows with the square of the series' length.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    error = {(i, j): line_fit(values[i:j])[1] for i in range(n) for j in range(i + shortest, n + 1)}
    least = {(1, i): error[i, n] for i in range(n - shortest + 1)}
    for k in range(2, n // shortest + 1):
        for i in range(n - k * shortest + 1):
            least[k, i] = min(error[i, j] + least[k - 1, j] for j in range(i + shortest, n - (k - 1) * shortest + 1))
    costs = {k: least[k, 0] + (k - 1) * penalty for k in range(1, n // shortest + 1)}
    phases = next(k for k in costs if costs[k] <= min(costs.values()) + TIE)
    cuts = [0]
    for k in range(phases, 1, -1):
        i = cuts[-1]
        cuts.append(next(j for j in range(i + shortest, n) if (k - 1, j) in least
                         and error[i, j] + least[k - 1, j] <= least[k, i] + TIE))
    return cuts


def adoption_turning_points(growth: DataFrame) -> DataFrame:
    """Phases of each agent's and code's monthly adoption: months, new repositories and slope.

    ``growth`` has agent, code, month and new_repos for every calendar month. Counts vary more the larger they
    are; twice the root of a count varies alike at every level, and so do the slopes.
    """
    def split(batches):
        for batch in batches:
            rows = []
            for agent, code, series in zip(*(column.to_pylist() for column in batch.columns)):
                counts = np.array([entry["new_repos"] for entry in series])
                values = 2 * np.sqrt(counts + 0.375)
                starts = best_cuts(values, 3 * log(len(values)))
                for phase, (i, j) in enumerate(zip(starts, [*starts[1:], len(series)]), 1):
                    slope = line_fit(values[i:j])[0] if j - i > 1 else None
                    rows.append((agent, code, phase, series[i]["month"], series[j - 1]["month"], int(counts[i:j].sum()), slope))
            names = ["agent", "code", "phase", "first_month", "last_month", "new_repos", "slope"]
            kinds = [pa.string(), pa.string(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names)

    # a series has a value per month
    series = growth.groupBy("agent", "code").agg(F.array_sort(F.collect_list(F.struct("month", "new_repos"))).alias("series"))
    return series.mapInArrow(split, "agent string, code string, phase int, first_month string, last_month string, "
                                    "new_repos long, slope double")

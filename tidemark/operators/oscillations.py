"""The strongest oscillation of each signal in every minute of the raw samples."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import timecols as tc

_MINUTE = tc.MINUTE * tc.MICROS
#: Amplitudes this close, relatively, count as equal; the slower oscillation is then reported.
TOLERANCE = 1e-6
#: Frequencies computed at once.
_BLOCK = 64


def _waves(cycles: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each number of cycles a minute, the wave's value at each time; phases are reduced as whole microseconds."""
    return np.exp(-2j * np.pi / _MINUTE * (np.outer(cycles, at) % _MINUTE))


def amplitudes(at: np.ndarray, values: np.ndarray, n_cycles: int) -> np.ndarray:
    """Amplitudes of 1 to ``n_cycles`` cycles a minute for each column of ``values``, sampled at ``at`` microseconds.

    Times need not be even. Values that are not finite are left out, each column by itself.
    """
    finite = np.isfinite(values)
    n = np.maximum(finite.sum(axis=0), 1)
    values = np.where(finite, values, 0.0)
    values = np.where(finite, values - values.sum(axis=0) / n, 0.0)
    found = np.empty((n_cycles, values.shape[1]))
    near = _waves(np.arange(1, _BLOCK + 1), at)
    for first in range(0, n_cycles, _BLOCK):
        block = near[: n_cycles - first] @ (_waves(np.array([first]), at).T * values)
        found[first : first + _BLOCK] = 2 / n * np.abs(block)
    return found


def _strongest(signals: Sequence[str]):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        at = table["at"].to_numpy()
        values = np.column_stack([table[s].to_numpy().astype(float) for s in signals])
        finite = np.isfinite(values)
        n_times = np.array([len(np.unique(at[rows])) for rows in finite.T])
        full = np.array([len(np.unique(at[rows] // tc.MICROS)) == tc.MINUTE for rows in finite.T])
        low, high = (f(np.where(finite, values, fill), axis=0) for f, fill in ((np.min, np.inf), (np.max, -np.inf)))
        chosen = np.flatnonzero(full & (low < high))
        columns = {"Signal": [], "frequency": [], "amplitude": []}
        if len(chosen):
            found = amplitudes(at, values[:, chosen], (n_times[chosen].max() - 1) // 2)
            for column, signal in enumerate(chosen):
                one = found[: (n_times[signal] - 1) // 2, column]
                columns["Signal"].append(signals[signal])
                columns["frequency"].append((np.argmax(one >= one.max() * (1 - TOLERANCE)) + 1) / tc.MINUTE)
                columns["amplitude"].append(one.max())
        keys = {name: pa.array([value.as_py()] * len(chosen), value.type) for name, value in zip(("file", "start"), key)}
        types = {"Signal": pa.string(), "frequency": pa.float64(), "amplitude": pa.float64()}
        return pa.table(keys | {name: pa.array(column, types[name]) for name, column in columns.items()})

    return run


def strongest_oscillations(samples: DataFrame, signals: Sequence[str]) -> DataFrame:
    """``file, Signal, minute, frequency, amplitude``: the whole number of cycles a minute with the greatest amplitude.

    A minute counts for a signal when each of its seconds has a finite value and the values differ. Frequencies stay below half
    the number of distinct times a minute. A task holds one minute of one file at a time.
    """
    second = tc.floor_seconds(F.col("Time"))
    start = tc.floor_to(second, tc.MINUTE)
    timed = samples.where("Time is not null").select("file", start.alias("start"), (tc.epoch_micros(F.col("Time")) - start * tc.MICROS).alias("at"), *signals)
    found = timed.groupBy("file", "start").applyInArrow(_strongest(tuple(signals)), "file string, start long, Signal string, frequency double, amplitude double")
    return found.select("file", "Signal", tc.from_seconds(F.col("start")).alias("minute"), "frequency", "amplitude")

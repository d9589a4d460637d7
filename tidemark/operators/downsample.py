"""Per-second (or coarser) means of wide signal samples, and the long table they are stored as.

All chosen signals are aggregated in one pass over the input: one scan, one
partial hash aggregate keyed by the epoch second, one shuffle of per-second
partial sums. The reshaping to the long ``Time, Value, Date, Signal`` table happens
after the aggregation, on the small aggregated rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import timecols as tc

LONG_COLUMNS = ("Time", "Value", "Date", "Signal")


def check_columns(samples: DataFrame, time_col: str, signals: Sequence[str]) -> None:
    """Fail early when the time column or a chosen signal is missing from the input schema.

    A misspelt signal would otherwise read as nulls and silently produce no rows.
    """
    present = set(samples.columns)
    missing = [c for c in (time_col, *signals) if c not in present]
    if missing:
        raise ValueError(f"input lacks column(s) {missing}; it has {sorted(present)}")


def present_value(c: Column) -> Column:
    """The value with NaN turned into null, so that means skip both."""
    return F.nanvl(c, F.lit(None).cast("double"))


def select_rows(samples: DataFrame, time_col: str = "Time", start: dt.datetime | None = None) -> DataFrame:
    """Rows with a time, at or after ``start`` when given (compared before any flooring)."""
    rows = samples.where(F.col(time_col).isNotNull())
    if start is not None:
        rows = rows.where(F.col(time_col) >= tc.ntz(start))
    return rows


def wide_means(
    samples: DataFrame,
    signals: Sequence[str],
    start: dt.datetime | None = None,
    time_col: str = "Time",
    unit_seconds: int = 1,
    keys: Sequence[str] = (),
    counts: bool = False,
) -> DataFrame:
    """Mean of every signal per ``unit_seconds`` bucket (and per ``keys``), one row per bucket.

    Files are pooled unless ``keys`` names them. Every row counts, exact repeats
    included; null and NaN are skipped; infinities take part, so a mean can be
    infinite or NaN. A signal without values in a bucket gets a null mean.
    Columns: ``*keys, sec, <signal>...`` (``sec`` is the bucket's first epoch second),
    plus ``n_<signal>`` value counts when ``counts`` is set.
    """
    check_columns(samples, time_col, signals)
    rows = select_rows(samples, time_col, start)
    sec = tc.floor_seconds(F.col(time_col))
    bucket = sec if unit_seconds == 1 else tc.floor_to(sec, unit_seconds)
    aggs = [F.avg(present_value(F.col(s))).alias(s) for s in signals]
    if counts:
        aggs += [F.count(present_value(F.col(s))).alias(f"n_{s}") for s in signals]
    return rows.groupBy(*keys, bucket.alias("sec")).agg(*aggs)


def to_long(wide: DataFrame, signals: Sequence[str], keys: Sequence[str] = (), counts: bool = False) -> DataFrame:
    """Reshape per-bucket wide means to ``*keys, Time, Value, Date, Signal`` rows.

    A bucket whose mean for a signal is null or NaN gives no row for that signal;
    nothing is filled.
    """
    value_cols = [F.struct(F.col(s).alias("v"), (F.col(f"n_{s}") if counts else F.lit(None).cast("long")).alias("n"))
                  .alias(s) for s in signals]
    stacked = wide.select(*keys, "sec", *value_cols).unpivot([*keys, "sec"], list(signals), "Signal", "m")
    out = stacked.where(F.col("m.v").isNotNull() & ~F.isnan(F.col("m.v")))
    time = tc.from_seconds(F.col("sec"))
    cols = [*keys, time.alias("Time"), F.col("m.v").alias("Value")]
    if counts:
        cols.append(F.col("m.n").alias("n_values"))
    cols += [tc.day_key(time).alias("Date"), F.col("Signal")]
    return out.select(*cols)


def downsample(
    samples: DataFrame,
    signals: Sequence[str],
    start: dt.datetime | None = None,
    time_col: str = "Time",
    starts: Mapping[str, dt.datetime] | None = None,
) -> DataFrame:
    """Per-second means of ``signals`` as the long table ``Time, Value, Date, Signal``.

    ``start`` keeps rows at or after it. ``starts`` gives a later start for single
    signals (a resume point per signal); rows of a signal before its own start are
    dropped after the shared aggregation, which is exact because every start is a
    whole second.
    """
    own_starts = {s: (starts or {}).get(s, start) for s in signals}
    first = None if None in own_starts.values() else min(own_starts.values(), default=start)
    long = to_long(wide_means(samples, signals, first, time_col), signals)
    if starts:
        bounds = F.create_map(*[x for s, t in own_starts.items() if t is not None for x in (F.lit(s), tc.ntz(t))])
        own = F.element_at(bounds, F.col("Signal"))
        long = long.where(own.isNull() | (F.col("Time") >= own))
    return long


def long_values(samples: DataFrame, signals: Sequence[str], keys: Sequence[str] = ("file",), time_col: str = "Time") -> DataFrame:
    """Raw wide samples as one row per sample and signal, without aggregation.

    Rows with a null time, and null or NaN values, give nothing; infinities stay.
    Columns: ``*keys, Time, Signal, Value``.
    """
    rows = samples.where(F.col(time_col).isNotNull()).select(*keys, F.col(time_col).alias("Time"), *signals)
    stacked = rows.unpivot([*keys, "Time"], list(signals), "Signal", "Value")
    return stacked.where(F.col("Value").isNotNull() & ~F.isnan("Value"))

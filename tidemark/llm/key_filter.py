"""A bitmap of fixed size that tells which keys cannot be in a table.

It has the same size whatever the table holds, so that it may be sent to every task. Keys are
hashes. The bitmap lets every key of the table pass, and others as often as its bits are set.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 8 MB.
N_BITS = 1 << 26


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """The bitmap of a column of 64-bit hashes; at most ``N_BITS / 64`` rows reach Spark's driver."""
    slots = keys.select(F.col(column).bitwiseAND(N_BITS - 1).alias("slot"))
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    found = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(N_BITS // 64, np.uint64)
    bits[found.column("at").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return bits


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key passes."""
    slots = keys & np.uint64(N_BITS - 1)
    return (bits[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1

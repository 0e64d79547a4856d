"""A fixed-size Bloom filter, built with Spark and probed from Python tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, lit, pmod

# 16 MiB, for a false positive rate of about 1% at ten million keys.
FILTER_SLOTS = 1 << 21
# A key's low bits select a 64-bit slot; the six bits at each of these offsets select a bit in it.
_PROBE_SHIFTS = (40, 46, 52)


def build_bloom_filter(
    keys: DataFrame, num_slots: int = FILTER_SLOTS
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a membership test for the 64-bit hashes in the single column of ``keys``.

    The test has no false negatives and few false positives. At most ``num_slots`` integers are
    collected and broadcast, regardless of the number of keys.
    """
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _PROBE_SHIFTS
    )
    slot_masks = (
        keys.toDF("key")
        .groupBy(pmod("key", lit(num_slots)))
        .agg(bit_or(expr(mask_expr)))
    )
    indices, masks = (column.to_numpy() for column in slot_masks.toArrow().columns)
    bitset = np.zeros(num_slots, np.int64)
    bitset[indices] = masks
    broadcast_bitset = keys.sparkSession.sparkContext.broadcast(bitset)

    def may_contain(hashes: np.ndarray) -> np.ndarray:
        slots = broadcast_bitset.value[hashes % num_slots]
        return np.logical_and.reduce(
            [slots >> (hashes >> shift & 63) & 1 == 1 for shift in _PROBE_SHIFTS]
        )

    return may_contain

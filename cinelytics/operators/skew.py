"""Joins and splits for keys that hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more than one row in this many; so there are fewer hot keys than this.
HOT_SHARE = 1000


def join_by_key(rows: DataFrame, keyed: DataFrame, key: Sequence[str], weight: str, how: str = "inner") -> DataFrame:
    """Join `rows` to `keyed`, which has one row per key and the number of rows of that key in `weight`.

    Hot keys are joined by broadcast, where their rows stay in the tasks that hold them; there are
    fewer than `HOT_SHARE` of them, whatever the data. All others meet in a shuffle that no key
    dominates. `how` is inner or left; `keyed` may leave out keys. Null keys match nothing.
    """
    key = list(key)
    total = keyed.agg(F.sum(weight)).first()[0] or 0
    hot = F.col(weight) > max(total / HOT_SHARE, 100)
    frequent = F.broadcast(keyed.where(hot))
    return (rows.join(frequent, key, "inner")
            .unionByName(rows.join(frequent.select(*key), key, "left_anti").join(keyed.where(~hot), key, how)))

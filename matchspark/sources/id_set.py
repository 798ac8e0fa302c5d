"""Bitmap filters that avoid shuffling a wide table when the id set is too large to broadcast as rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from matchspark.sources import workspace

# A range of 512 consecutive ids takes eight 64-bit words, or 80 bytes including the range index and null flags.
_WORD_SHIFT, _RANGE_SHIFT, _RANGE_BYTES = 6, 9, 80
_RANGE = "_id_range"
_WORDS = [
    f"_id_word_{word_index}" for word_index in range(2 ** (_RANGE_SHIFT - _WORD_SHIFT))
]

# Hash slots per key. The false positive rate is roughly 1 / _SLOTS_PER_KEY.
_SLOTS_PER_KEY, _SLOT = 16, "_key_slot"


class IdSet:
    """A set of ids from one column of a materialized table. Duplicates are allowed, and null is never a member.

    Integer ids are broadcast as exact bitmaps, one per id range, if their measured size is within the broadcast
    limit. Non-integer or overly sparse ids fall back to a regular semi or anti join.
    """

    def __init__(self, ids_df: DataFrame, column: str):
        self._column = column
        self._ids = ids_df.select(column)
        self._bitmaps = None
        if isinstance(ids_df.schema[column].dataType, IntegralType):
            bit_mask = call_function("shiftleft", lit(1).cast("long"), self._bit())
            words = (
                bit_or(when(self._word() == word_index, bit_mask)).alias(name)
                for word_index, name in enumerate(_WORDS)
            )
            bitmaps_df = self._ids.groupBy(self._range().alias(_RANGE)).agg(*words)
            if bitmaps_df.count() * _RANGE_BYTES <= workspace.BROADCAST_LIMIT_BYTES:
                self._bitmaps = broadcast(bitmaps_df)
        if self._bitmaps is None:
            self._ids = workspace.broadcast_if_small(self._ids)

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is in the set."""
        return self._filter(df, listed=True)

    def remove(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is not in the set."""
        return self._filter(df, listed=False)

    def _filter(self, df: DataFrame, listed: bool) -> DataFrame:
        if self._bitmaps is None:
            return df.join(
                self._ids, self._column, "left_semi" if listed else "left_anti"
            )
        word = coalesce(
            *(
                when(self._word() == word_index, col(name))
                for word_index, name in enumerate(_WORDS)
            ),
            lit(0),
        )
        joined_df = df.join(self._bitmaps, self._range() == col(_RANGE), "left")
        return joined_df.filter(getbit(word, self._bit()).eqNullSafe(1) == listed).drop(
            _RANGE, *_WORDS
        )

    def _range(self) -> Column:
        return shiftright(col(self._column).cast("long"), _RANGE_SHIFT)

    def _word(self) -> Column:
        return shiftright(col(self._column).cast("long"), _WORD_SHIFT).bitwiseAND(
            len(_WORDS) - 1
        )

    def _bit(self) -> Column:
        return col(self._column).cast("long").bitwiseAND(2**_WORD_SHIFT - 1).cast("int")


def prefilter_by_keys(keys_df: DataFrame, df: DataFrame) -> DataFrame:
    """Return all rows that match the materialized ``keys_df`` on its columns, plus false positives, without a shuffle.

    Key hashes are broadcast as one size-capped bitmap (a single-hash Bloom filter), so false positives rise as it fills.
    """
    max_slots = max(workspace.BROADCAST_LIMIT_BYTES // _RANGE_BYTES, 1) << _RANGE_SHIFT
    key_hash = xxhash64(
        *(col(field.name).cast(field.dataType) for field in keys_df.schema)
    )
    slot = pmod(key_hash, lit(min(_SLOTS_PER_KEY * keys_df.count() + 1, max_slots)))
    return (
        IdSet(keys_df.select(slot.alias(_SLOT)), _SLOT)
        .keep(df.withColumn(_SLOT, slot))
        .drop(_SLOT)
    )

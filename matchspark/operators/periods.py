"""Date-range partitioning into periods of similar row counts, so tables can be co-partitioned in date order."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    unix_date,
    when,
)

from matchspark.operators import skew

PERIOD = "_period"

_MIN_PERIOD_ROWS = 10_000
_MAX_PERIOD_ROWS = 250_000


@dataclass(frozen=True)
class DateRanges:
    """Contiguous ranges of whole days, expressed as days since the Unix epoch.

    Attributes:
        starts: The first day of each period except the first. Rows with a null date belong to the first period.
        busy_days: Skewed days with too many rows for one task. They are excluded when sizing the periods.
    """

    starts: Sequence[int]
    busy_days: Sequence[int | None]

    @classmethod
    def of(cls, rows: DataFrame) -> DateRanges:
        """Compute ranges from the ``date`` column. Collects only one count per calendar day to the driver."""
        daily_counts = dict(rows.groupBy(unix_date("date")).count().collect())
        unskewed_counts = {
            day: count
            for day, count in daily_counts.items()
            if day is not None and count <= skew.PART_ROWS
        }
        rows_per_core = math.ceil(
            sum(unskewed_counts.values())
            / rows.sparkSession.sparkContext.defaultParallelism
        )
        # Enforce a minimum period size only if AQE partition coalescing is enabled for the session.
        coalesce_enabled = (
            rows.sparkSession.conf.get(
                "spark.sql.adaptive.coalescePartitions.enabled"
            ).lower()
            == "true"
        )
        min_rows = _MIN_PERIOD_ROWS if coalesce_enabled else 1
        target_rows = min(max(rows_per_core, min_rows), _MAX_PERIOD_ROWS)
        starts = []
        current_rows = 0
        for day in sorted(unskewed_counts):
            if current_rows >= target_rows:
                starts.append(day)
                current_rows = 0
            current_rows += unskewed_counts[day]
        return cls(
            starts,
            [day for day, count in daily_counts.items() if count > skew.PART_ROWS],
        )

    def is_busy(self) -> Column:
        """Return a predicate that is true for rows whose date is in ``busy_days``."""
        is_busy_day = unix_date("date").isin(
            [day for day in self.busy_days if day is not None]
        )
        return when(isnull("date"), None in self.busy_days).otherwise(is_busy_day)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition into one partition per :data:`PERIOD`. Joins whose keys include it need no further shuffle."""
        period = lit(0)
        if self.starts:
            run_lengths = [1, *(end - start for start, end in pairwise(self.starts)), 1]
            runs_sql = ", ".join(
                f"array_repeat({period_id}, {days})"
                for period_id, days in enumerate(run_lengths)
            )
            base_day = self.starts[0] - 1
            clamped_day = least(
                greatest(unix_date("date"), lit(base_day)), lit(self.starts[-1])
            )
            period = expr(f"flatten(array({runs_sql}))")[clamped_day - base_day]
        # The explode stops the optimizer from constant-folding the period or copying it into inferred join filters.
        rows = rows.withColumn(PERIOD, explode(array(period)))
        # Use at least two partitions: Spark treats a single one as unkeyed and would reshuffle it for each join.
        return rows.repartitionById(max(len(self.starts) + 1, 2), PERIOD)

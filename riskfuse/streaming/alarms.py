"""Threshold alarms on the live metric stream.

A period is evaluated once the latest arrival time seen exceeds the period's end by the allowed delay.
An event-time watermark is unsuitable because it follows sender-reported timestamps, so one sender's
clock skew could close the periods of every series. Open periods are therefore kept in a small state
table, along with the closed periods in the lookback window of multi-period rules.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfuse.functions.numbers import floor_div
from riskfuse.functions.times import MICROS_PER_SECOND
from riskfuse.lake import Lake, materialize_with_metrics
from riskfuse.operators.alarms import (
    PERIOD_SECONDS,
    PLATFORM_ALARMS,
    SERIES_KEYS,
    AlarmRule,
    evaluate,
    filter_monitored_points,
)
from riskfuse.operators.columns import alias_columns
from riskfuse.sinks.versioned import VersionedTable
from riskfuse.streaming.runner import (
    read_written_batches,
    run_available_now,
    write_batch,
)

_ALARMS_SCHEMA = (
    "resource string, metric string, period_start timestamp, statistic double"
)
_MIN_PERIOD_SENTINEL = -(2**62)


@dataclass(frozen=True)
class AlarmStream:
    """Writes each alarm exactly once to the lake's ``curated/alarms``. Input must be ordered by arrival time."""

    lake: Lake
    rules: Sequence[AlarmRule] = PLATFORM_ALARMS
    period_seconds: int = PERIOD_SECONDS
    max_delay_seconds: int = 600

    def run(self, metrics: DataFrame, ended: bool = False) -> DataFrame:
        """Process the available data points and return all alarms raised so far.

        Set ``ended`` to signal the end of the stream, so that open periods are also evaluated.
        """
        spark = metrics.sparkSession
        points = filter_monitored_points(metrics, self.rules, self.period_seconds)
        run_available_now(points, self._take_in, self.lake.progress("alarms"))
        state = VersionedTable(spark, self.lake.progress("alarm_periods"))
        if ended and state.version:
            self._close(
                state, state.read(), **{**state.notes, "closed": state.notes["latest"]}
            )
        return read_written_batches(spark, self.lake.curated("alarms"), _ALARMS_SCHEMA)

    def _last_closed_at(self, arrival_time: Column) -> Column:
        """Return the latest period for which a data point received at ``arrival_time`` is late."""
        cutoff_micros = (
            F.unix_micros(arrival_time) - self.max_delay_seconds * MICROS_PER_SECOND - 1
        )
        return floor_div(cutoff_micros, self.period_seconds * MICROS_PER_SECOND) - 1

    def _take_in(self, points: DataFrame, batch: int) -> None:
        state = VersionedTable(points.sparkSession, self.lake.progress("alarm_periods"))
        if state.notes.get("batch") == batch:
            return
        closed = state.notes.get("closed", _MIN_PERIOD_SENTINEL)
        closed_at_arrival = F.greatest(
            self._last_closed_at(F.col("received_at")), F.lit(closed)
        )
        is_late = F.col("period") <= closed_at_arrival
        write_batch(
            points.filter(is_late).drop("period"),
            self.lake.quarantine("late_metrics"),
            batch,
        )

        increments = points.filter(~is_late).select(
            *SERIES_KEYS,
            "period",
            *alias_columns(
                {"closed": closed_at_arrival, "points": F.lit(1), "total": "value"}
            )
        )
        aggregations = {
            "closed": F.max("closed"),
            "points": F.sum("points"),
            "total": F.sum("total"),
        }
        combined = increments.unionByName(state.read_or_empty(increments.schema))
        totals, high_water_marks = materialize_with_metrics(
            combined.groupBy(*SERIES_KEYS, "period").agg(*alias_columns(aggregations)),
            closed=F.greatest(F.max("closed"), F.lit(closed)),
            latest=F.greatest(F.max("period"), F.lit(closed)),
        )
        self._close(state, totals, batch, **high_water_marks)

    def _close(
        self,
        state: VersionedTable,
        totals: DataFrame,
        batch: int,
        closed: int,
        latest: int,
    ) -> None:
        """Write alarms for the periods up to ``closed``, then save the open and lookback periods as state.

        Alarms are partitioned by state version, so a retry after a crash between the two writes overwrites them.
        """
        period = F.col("period")
        is_newly_closed = period.between(
            state.notes.get("closed", _MIN_PERIOD_SENTINEL) + 1, closed
        )
        period_start = F.timestamp_seconds(period * self.period_seconds).alias(
            "period_start"
        )
        alarms = (
            evaluate(totals, self.rules)
            .filter(is_newly_closed & F.col("alarm"))
            .select(*SERIES_KEYS, period_start, "statistic")
        )
        write_batch(alarms, self.lake.curated("alarms"), state.version)
        lookback_periods = max(rule.periods for rule in self.rules) - 1
        state.replace(
            totals.filter(period > closed - lookback_periods),
            batch=batch,
            closed=closed,
            latest=latest,
        )
        state.retire()

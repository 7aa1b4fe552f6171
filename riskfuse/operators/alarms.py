"""Threshold alarms over tumbling windows, as transformations shared by the batch and streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfuse.functions.times import period_number

SERIES_KEYS = ["resource", "metric"]


@dataclass(frozen=True)
class AlarmRule:
    """A rule that fires when the metric's statistic exceeds the threshold for ``periods`` consecutive periods."""

    metric: str
    statistic: Literal["sum", "mean"]
    threshold: float
    periods: int = 1

    def __post_init__(self):
        if self.statistic not in ("sum", "mean") or self.periods < 1:
            raise ValueError(
                f"{self} needs the statistic sum or mean, and at least one period"
            )


# The platform's six alarm rules and their evaluation period.
PLATFORM_ALARMS = (
    AlarmRule("QueriesFailed", "sum", 0),
    AlarmRule("CPUUtilization", "mean", 80, periods=2),
    AlarmRule("4xxErrors", "sum", 10),
    AlarmRule("5xxErrors", "sum", 1),
    AlarmRule("FailedSteps", "sum", 0),
    AlarmRule("Errors", "sum", 1),
)
PERIOD_SECONDS = 300


def _lookup_rule_value(
    rules: Sequence[AlarmRule], value_fn: Callable[[AlarmRule], Column]
) -> Column:
    if len({rule.metric for rule in rules}) < len(rules):
        raise ValueError("each metric can have only one alarm rule")
    return F.coalesce(
        *[F.when(F.col("metric") == rule.metric, value_fn(rule)) for rule in rules]
    )


def filter_monitored_points(
    metrics: DataFrame, rules: Sequence[AlarmRule], period_seconds: int
) -> DataFrame:
    """Keep the data points that have a rule and a non-null resource and value, and add their ``period`` number."""
    is_monitored = F.col("metric").isin([rule.metric for rule in rules])
    points = metrics.filter(
        is_monitored & F.isnotnull("resource") & F.isnotnull("value")
    )
    return points.withColumn(
        "period", period_number(F.unix_seconds("ts"), period_seconds)
    )


def aggregate_by_period(points: DataFrame) -> DataFrame:
    """Compute the count (``points``) and sum (``total``) per series and period. Both aggregates are additive."""
    periods = points.groupBy(*SERIES_KEYS, "period")
    return periods.agg(F.count("*").alias("points"), F.sum("value").alias("total"))


def evaluate(totals: DataFrame, rules: Sequence[AlarmRule]) -> DataFrame:
    """Add each period's ``statistic`` and its ``breached`` and ``alarm`` flags.

    The lookback uses a range frame over period numbers, not a row frame, so a period with no data resets the streak.
    """
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("period")

    def statistic_expr(rule: AlarmRule) -> Column:
        return (
            F.col("total") / F.col("points")
            if rule.statistic == "mean"
            else F.col("total")
        )

    def alarm_expr(rule: AlarmRule) -> Column:
        if rule.periods == 1:
            return F.col("breached")
        return (
            F.count_if("breached").over(series_window.rangeBetween(1 - rule.periods, 0))
            == rule.periods
        )

    return (
        totals.withColumn("statistic", _lookup_rule_value(rules, statistic_expr))
        .withColumn(
            "breached",
            _lookup_rule_value(rules, lambda rule: F.col("statistic") > rule.threshold),
        )
        .withColumn("alarm", _lookup_rule_value(rules, alarm_expr))
    )

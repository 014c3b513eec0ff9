"""Packet volume forecasts per probe."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    pmod,
    posexplode,
    timestamp_micros,
    when,
    zeroifnull,
)

from ringback.defaults import CUTOFF_DATE
from ringback.functions.times import HOUR_US, midnight_micros, integer_divide
from ringback.operators.signalling import probe, filter_timestamped_packets
from ringback.sources.tables import read_table
from ringback.sources.workspace import materialize

HOURS_PER_WEEK = 7 * 24


def forecast_probe_traffic(
    spark: SparkSession,
    tables_dir: str,
    *,
    cut_off_day: str = CUTOFF_DATE,
    half_life_weeks: float = 4.0,
) -> DataFrame:
    """Forecast hourly packet counts per probe for the week starting at the cutoff.

    An ``actual`` count far below the forecast suggests lost captures. A single probe's hourly
    counts are too noisy to estimate seasonality, so the forecast multiplies network-wide weekly
    seasonality by the probe's baseline. The baseline is an exponentially weighted average with a
    half-life of ``half_life_weeks``. It covers only the weeks in which the probe delivered packets,
    so a probe that has stopped reporting still gets a nonzero forecast.
    """
    hour = col("hour")
    cutoff_hour = midnight_micros(cut_off_day) // HOUR_US
    hourly_counts = materialize(
        filter_timestamped_packets(read_table(spark, tables_dir, "packets"))
        .groupBy(
            probe(),
            (integer_divide(col("time_us"), HOUR_US) - cutoff_hour).alias("hour"),
        )
        .agg(count("*").alias("packets"))
    )
    history = hourly_counts.where(hour < 0)
    seasonality = _estimate_weekly_seasonality(history)

    # Prorate each probe's first week from its first active day, weighting days by traffic share.
    week = col("week")
    probe_window = Window.partitionBy("probe")
    share_from_day = lit(np.cumsum(seasonality.sum(axis=1)[::-1])[::-1].tolist())
    coverage = when(
        week == F.min(week).over(probe_window), share_from_day[col("first_day")]
    )
    weight = F.pow(0.5, (F.max(week).over(probe_window) - week) / half_life_weeks)
    first_day = integer_divide(pmod(F.min(hour), lit(HOURS_PER_WEEK)), 24)
    return (
        history.groupBy("probe", floor(hour / HOURS_PER_WEEK).alias("week"))
        .agg(F.sum("packets").alias("packets"), first_day.alias("first_day"))
        .withColumns(
            {
                "packets": weight * col("packets"),
                "weeks": weight * coverage.otherwise(1.0),
            }
        )
        .groupBy("probe")
        .agg((F.sum("packets") / F.sum("weeks")).alias("weekly_packets"))
        .select("*", posexplode(lit(seasonality.ravel())).alias("hour", "share"))
        .join(hourly_counts, ["probe", "hour"], "left")
        .select(
            "probe",
            timestamp_micros((hour + cutoff_hour) * HOUR_US).alias("hour_start"),
            zeroifnull("packets").alias("actual"),
            (col("weekly_packets") * col("share")).alias("forecast"),
        )
    )


def _estimate_weekly_seasonality(history: DataFrame) -> np.ndarray:
    """Return hourly shares of weekly packets as a 7x24 array starting on the cutoff's weekday."""
    slots = (
        history.groupBy(pmod("hour", lit(HOURS_PER_WEEK)).alias("slot"))
        .agg(F.sum("packets").alias("packets"), F.min("hour").alias("first_hour"))
        .collect()
    )
    # Add-one smoothing keeps every share positive.
    packets = np.ones(HOURS_PER_WEEK)
    for row in slots:
        packets[row.slot] += row.packets
    packets = packets.reshape(7, 24)

    first_day = min((row.first_hour for row in slots), default=-1) // 24
    weekday_counts = np.bincount(np.arange(first_day, 0) % 7, minlength=7)
    is_observed = weekday_counts > 0
    weekday_means = packets.sum(axis=1) / weekday_counts.clip(min=1)
    weekday_means[~is_observed] = weekday_means[is_observed].mean()
    seasonality = np.outer(weekday_means, packets.sum(axis=0))
    return seasonality / seasonality.sum()

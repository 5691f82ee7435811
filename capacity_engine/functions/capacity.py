"""Capacity headroom and epoch-time parsing of landed text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Headroom multiplier applied to the raw load metric, and load units one
# instance serves; the stored metric is metric * 1.01 and the instances
# needed are ceil(stored / 100), in doubles and in that order.
DEFAULT_HEADROOM = 1.01
DEFAULT_PER_INSTANCE = 100.0

_INTEGER_TEXT = r"^-?[0-9]+$"
_EPOCH_MS_TEXT = r"^[0-9]{13}$"


def stored_metric(metric: Column, headroom: float = DEFAULT_HEADROOM) -> Column:
    return metric.cast("double") * F.lit(float(headroom))


def instances_needed(stored: Column, per_instance: float = DEFAULT_PER_INSTANCE) -> Column:
    return F.ceil(stored / F.lit(float(per_instance))).cast("double")


def with_capacity(
    df: DataFrame,
    metric_col: str = "metric",
    out_metric: str = "metric",
    out_vnfcs: str = "vnfcs",
    headroom: float = DEFAULT_HEADROOM,
    per_instance: float = DEFAULT_PER_INSTANCE,
) -> DataFrame:
    """Store the load metric with headroom and add the instances it needs."""
    stored = stored_metric(F.col(metric_col), headroom)
    return df.withColumn(out_metric, stored).withColumn(
        out_vnfcs, instances_needed(F.col(out_metric), per_instance)
    )


def trimmed(text: Column) -> Column:
    """Text without white space at its ends, tabs and line ends included."""
    return F.trim(text, F.lit(" \t\n\r\x0b\x0c"))


def integer_ms(text: Column) -> Column:
    """Epoch milliseconds from text that, trimmed, is an optional minus and digits.

    Anything else, including values too large for a bigint, gives null.
    Ten-digit values are kept as given, never rescaled.
    """
    t = trimmed(text)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("bigint"))


def is_integer_text(text: Column) -> Column:
    """True when the trimmed text is an optional minus and digits, however many; null counts as false."""
    return F.coalesce(trimmed(text).rlike(_INTEGER_TEXT), F.lit(False))


def thirteen_digit_ms(text: Column) -> Column:
    """Epoch milliseconds only from text that, trimmed, is exactly 13 digits."""
    t = trimmed(text)
    return F.when(t.rlike(_EPOCH_MS_TEXT), t.cast("bigint"))

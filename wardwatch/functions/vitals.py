"""Monitored vital sign channels and their critical thresholds."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Channel:
    """A vital sign. `direction` is 1 if high values are dangerous and -1 if low values are.

    Values outside the inclusive `measurable` range are monitor error codes.
    """

    name: str
    loinc_code: str
    id_prefix: str
    measure: str
    anomaly_type: str
    limit: int
    direction: int
    measurable: tuple[int, int]

    def breaches(self, value: Column, limit: int | None = None) -> Column:
        """Whether `value` is at or beyond `limit` (default: the channel's); null for null input."""
        limit = self.limit if limit is None else limit
        return value >= limit if self.direction > 0 else value <= limit

    def matches(self) -> Column:
        """Whether a decoded observation belongs to this channel."""
        return F.col("loinc_code") == self.loinc_code

    def is_anomaly(self) -> Column:
        """Whether a decoded observation belongs to this channel and is critical."""
        return self.matches() & self.breaches(F.col("metric_value"))


# LOINC codes, id prefixes, labels and alarm limits of the two channels.
HEART_RATE = Channel(
    name="heart_rate",
    loinc_code="8867-4",
    id_prefix="hr-",
    measure="Heart rate",
    anomaly_type="Tachycardia",
    limit=110,
    direction=1,
    measurable=(15, 250),
)
SPO2 = Channel(
    name="spo2",
    loinc_code="59408-5",
    id_prefix="spo2-",
    measure="SpO2",
    anomaly_type="Hypoxemia",
    limit=89,
    direction=-1,
    measurable=(1, 100),
)
CHANNELS = (HEART_RATE, SPO2)
CHANNEL_CODES = [channel.loinc_code for channel in CHANNELS]


def per_channel(get_value: Callable[[Channel], object]) -> Column:
    """Select a value by the row's `loinc_code`, treating anything but heart rate as SpO2."""
    return F.when(HEART_RATE.matches(), get_value(HEART_RATE)).otherwise(
        get_value(SPO2)
    )


def anomaly_type() -> Column:
    """Return 'Tachycardia' or 'Hypoxemia' for a row that is already known to be critical."""
    return per_channel(lambda channel: channel.anomaly_type)


def channel_name() -> Column:
    """Return 'heart_rate' or 'spo2' based on the row's `loinc_code`."""
    return per_channel(lambda channel: channel.name)


def signed_by_severity(value: Column) -> Column:
    """Sign `value` so that higher is more severe in either channel. This is its own inverse."""
    return value.cast("bigint") * per_channel(lambda channel: channel.direction)


def is_anomalous() -> Column:
    """Return the anomaly filter for decoded observations; null if the code or value is missing."""
    return HEART_RATE.is_anomaly() | SPO2.is_anomaly()


def is_critical() -> Column:
    """Return the anomaly condition as a non-nullable flag."""
    return F.coalesce(is_anomalous(), F.lit(False))


def is_either_critical() -> Column:
    """Whether `heart_rate` or `spo2` is critical. Nulls count as non-critical."""
    either_breached = HEART_RATE.breaches(F.col("heart_rate")) | SPO2.breaches(
        F.col("spo2")
    )
    return F.coalesce(either_breached, F.lit(False))


def both_critical() -> Column:
    """Whether both `heart_rate` and `spo2` are critical. Nulls count as non-critical."""
    both_breached = HEART_RATE.breaches(F.col("heart_rate")) & SPO2.breaches(
        F.col("spo2")
    )
    return F.coalesce(both_breached, F.lit(False))


def status_label(critical: Column) -> Column:
    """Map the `critical` flag to 'CRITICAL' or 'NORMAL'."""
    return F.when(critical, "CRITICAL").otherwise("NORMAL")

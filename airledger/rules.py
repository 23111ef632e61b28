"""Validation ranges, alert thresholds and sliding window configuration for readings."""

from collections.abc import Mapping
from dataclasses import dataclass, field

VALID, INVALID = "VALID", "INVALID"
NORMAL = "NORMAL"
WARNING = "WARNING"
CRITICAL = "CRITICAL"
DATA_QUALITY = "DATA_QUALITY"

# The inclusive range in which each signal is physically plausible.
PLAUSIBLE_RANGES = {
    "pm25": (0, 500),
    "pm10": (0, 600),
    "co2": (250, 10000),
    "temperature": (-50, 70),
    "humidity": (0, 100),
    "aqi": (0, 500),
}

# The baseline of each measured signal, and the deviation that gives an anomaly score of 1.
CENTRES_AND_SCALES = {
    "pm25": (12, 35),
    "pm10": (25, 80),
    "co2": (420, 800),
    "temperature": (20, 20),
    "humidity": (50, 35),
}

# The particulate concentrations, in micrograms per cubic metre, at which the AQI reaches 100.
DUST_AT_INDEX_100 = {"pm25": 35.4, "pm10": 154}


@dataclass(frozen=True)
class Rules:
    """Configuration for validating, scoring and classifying readings. Thresholds are inclusive."""

    ranges: Mapping[str, tuple[float, float]] = field(
        default_factory=PLAUSIBLE_RANGES.copy
    )
    baselines: Mapping[str, tuple[float, float]] = field(
        default_factory=CENTRES_AND_SCALES.copy
    )
    warning_aqi: int = 101
    warning_co2: float = 1200
    warning_score: float = 2.5
    critical_aqi: int = 151
    critical_co2: float = 2000


@dataclass(frozen=True)
class Windowing:
    """Configuration for epoch-aligned sliding windows and their allowed lateness in streaming.

    Attributes:
        max_clock_lead_seconds: If set, streaming windows exclude readings whose event time is more
            than this far ahead of processing time. Otherwise a single clock that runs years ahead
            advances the watermark and closes every device's windows for that period.
    """

    length_seconds: int = 60
    step_seconds: int = 10
    lateness_seconds: int = 120
    max_clock_lead_seconds: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.step_seconds <= self.length_seconds:
            raise ValueError("the step must be positive and no longer than the window")
        if self.lateness_seconds < 0:
            raise ValueError("the lateness limit must not be negative")


DEFAULT_RULES = Rules()
DEFAULT_WINDOWING = Windowing()

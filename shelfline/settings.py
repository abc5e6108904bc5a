"""Configuration for a pipeline run."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime

# Supplies the current time to long-running jobs that cannot use a fixed ``now``.
Clock = Callable[[], datetime]


@dataclass(frozen=True)
class RunSettings:
    """Settings for one run. Jobs only read an injected clock, so reruns with the same settings are deterministic.

    Attributes:
        now: the run timestamp, also the fallback for unparseable and future scrape times.
        zone: the market's time zone, in which dates and times of day are reported.
        scrape_zone: the time zone assumed for scrape times without a UTC offset.
        weekend_days: ISO day numbers (Monday is 1) of the market's weekend.
        platform_seller: the delivery platform, whose own offers are flagged.
        strict_availability: honor stock status values such as ``out_of_stock`` regardless of seller strategy.
        keep_rows_without_key: do not deduplicate rows whose dedup key (URL or name) is missing.
        unicode_labels: keep Arabic and accented letters in labels and brands, so aliases containing them can match.
    """

    now: datetime
    zone: str = "Africa/Cairo"
    scrape_zone: str = "UTC"
    weekend_days: tuple[int, ...] = (5, 6)
    platform_seller: str = "zajiloo"
    strict_availability: bool = False
    keep_rows_without_key: bool = False
    unicode_labels: bool = False

    def __post_init__(self) -> None:
        if self.now.tzinfo is None:
            raise ValueError("the time of the run must carry a time zone")

    @property
    def today(self) -> date:
        """The UTC date of the run."""
        return self.now.astimezone(UTC).date()


# Settings with the fixed as-of time used by the named queries.
SNAPSHOT = RunSettings(now=datetime(2027, 1, 4, tzinfo=UTC))

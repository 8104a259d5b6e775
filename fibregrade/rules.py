"""The bonus programme's parameters and its billing calendar."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

# A: graded on optical signal. B: graded on service. U: no baseline yet, graded like B.
TRACKS = ("A", "B", "U")
BANDS = ("idle", "red", "amber", "green")

CYCLE_END_DAY = 15


@dataclass(frozen=True)
class Rules:
    """Thresholds for track assignment, scoring, action lists and payouts."""

    target_pct: int = 80
    track_split_pct: int = 75
    optical_window_days: int = 15
    weak_dbm_floor: int = -25
    weak_liveness_days: int = 3
    sla_tat_hours: int = 4
    service_class: str = "SERVICE_ISSUE"
    list_length: int = 3
    optical_grading_days: int = 5
    sla_grading_days: int = 15
    bonus: int = 10_000
    utc_offset_minutes: int = 330
    zone_label: str = "IST"
    site_url: str = "https://app.example/"
    optical_campaign: str = "optical-power"
    sla_campaign: str = "service-sla"
    optical_report_url: str = "https://app.example/optical-power/settle.html"
    sla_report_url: str = "https://app.example/service-sla/settle.html"

    def business_time(self, now: datetime) -> datetime:
        """Convert `now` to a naive datetime in the business time zone."""
        business_tz = timezone(timedelta(minutes=self.utc_offset_minutes))
        return now.astimezone(business_tz).replace(tzinfo=None)

    def business_date(self, now: datetime) -> date:
        """Return the date of `now` in the business time zone."""
        return self.business_time(now).date()

    def window_start(self, as_of: date) -> date:
        """Return the inclusive start date of the rolling optical window."""
        return as_of - timedelta(days=self.optical_window_days)

    def live_since(self, as_of: date) -> date:
        """Return the liveness cutoff date. A device with a reading on or after it is live."""
        return as_of - timedelta(days=self.weak_liveness_days)


DEFAULT_RULES = Rules()


@dataclass(frozen=True)
class Cycle:
    """A billing cycle from the 16th of one month through the 15th of the next."""

    end: date

    def __post_init__(self) -> None:
        if self.end.day != CYCLE_END_DAY:
            raise ValueError(
                f"a cycle ends on the {CYCLE_END_DAY}th of a month, not on {self.end}"
            )

    @classmethod
    def holding(cls, day: date) -> Cycle:
        """Return the cycle that contains `day`."""
        if day.day > CYCLE_END_DAY:
            day = day.replace(day=1) + timedelta(days=31)
        return cls(day.replace(day=CYCLE_END_DAY))

    @property
    def previous(self) -> Cycle:
        previous_month_end = self.end.replace(day=1) - timedelta(days=1)
        return Cycle(previous_month_end.replace(day=CYCLE_END_DAY))

    @property
    def start(self) -> date:
        return self.previous.end + timedelta(days=1)

    @property
    def days(self) -> int:
        return (self.end - self.previous.end).days

    def first_of_last(self, days: int) -> date:
        """Return the start date of the cycle's last `days` days."""
        return self.end - timedelta(days=days - 1)

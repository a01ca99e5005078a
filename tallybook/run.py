"""The ID and timestamp of a job run."""

from dataclasses import dataclass
from datetime import datetime
from zoneinfo import ZoneInfo

from tallybook.vocabulary import OFFICE_TIME_ZONE


@dataclass(frozen=True)
class Run:
    """A job's only source of the current time, so reruns with the same `Run` are deterministic."""

    id: str
    time: datetime

    @classmethod
    def start(cls, run_id: str | None = None, time: datetime | None = None) -> "Run":
        """Create a run, defaulting to the current office-local time and a timestamp-based ID."""
        time = time or datetime.now(ZoneInfo(OFFICE_TIME_ZONE)).replace(tzinfo=None)
        return cls(run_id or f"run_{time:%Y%m%d_%H%M%S}", time)

    @property
    def period(self) -> str:
        """The month of the run, formatted as YYYYMM."""
        return f"{self.time:%Y%m}"

"""Run parameters shared by every job.

One frozen value object carries what a monthly run needs: which snapshot, which
"today", and the case study the analyses answer ("is it viable to open activity
A in town N/S, and are its suppliers near?").
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import re

MONTH_PATTERN = re.compile(r"^[0-9]{4}-(0[1-9]|1[0-2])$")


@dataclasses.dataclass(frozen=True)
class RunParams:
    """Parameters of a run.

    month: snapshot ``YYYY-MM``; None picks the latest month of the
        establishments table.
    as_of: the run's deterministic "today"; None takes the latest extract
        date of the month.
    case_activity, case_town, case_state: the activity subclass, town name
        and state the case analyses study.
    supplier_activities: supplier subclasses; the first is the manufacturer,
        the rest are wholesalers.
    radius_km: how far the supplier search reaches.
    stale_days: age in days after which landed data or an extract is stale.
    history_path: the published monthly history (one partition per month);
        when given, metrics over all months read it instead of rebuilding
        every month from the raw extracts.
    """

    month: str | None = None
    as_of: dt.date | None = None
    population_year: int | None = None
    case_activity: str = "1302519"
    case_town: str = "Vale Preta"
    case_state: str = "MQ"
    supplier_activities: tuple[str, ...] = ("3096509", "8045983", "6134871")
    radius_km: float = 100.0
    stale_days: int = 65
    history_path: str | None = None

    def __post_init__(self) -> None:
        if self.month is not None and not MONTH_PATTERN.match(self.month):
            raise ValueError(f"malformed snapshot month {self.month!r}; expected YYYY-MM")
        if not self.supplier_activities:
            raise ValueError("supplier_activities needs at least the manufacturer code")

    def with_month(self, month: str | None) -> "RunParams":
        return dataclasses.replace(self, month=month)

"""Domains, defaults and the business calendar shared by every job."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, time, timezone

# Ticket categories, in the order reports list them.
CATEGORIES = ("IT_SUPPORT", "FACILITIES", "HR_REQUEST")
# Ticket priorities, most urgent first.
PRIORITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
# Ticket statuses in workflow order.
STATUSES = ("OPEN", "ASSIGNED", "IN_PROGRESS", "RESOLVED", "CLOSED")
# Statuses of a ticket still being worked, and of a finished one.
ACTIVE_STATUSES = ("OPEN", "ASSIGNED", "IN_PROGRESS")
DONE_STATUSES = ("RESOLVED", "CLOSED")
# User roles.
ROLES = ("USER", "AGENT", "ADMIN")

# The three standard departments as (name, category).
STANDARD_DEPARTMENTS = (("IT", "IT_SUPPORT"), ("HR", "HR_REQUEST"), ("Facilities", "FACILITIES"))

# Reports are computed "as of" this instant unless a caller passes another one.
DEFAULT_AS_OF = datetime(2026, 7, 1, 0, 0, 0, tzinfo=timezone.utc)
# The scheduled refresh reads tickets changed in this many trailing days.
DEFAULT_WINDOW_DAYS = 7

# Ticket columns as stored, in table order.
TICKET_COLUMNS = (
    "id", "title", "description", "category", "priority", "status", "requester_id",
    "assigned_to_id", "department_id", "sla_deadline", "first_response_at", "resolved_at",
    "closed_at", "is_sla_breached", "created_at", "updated_at",
)
TICKET_TIMESTAMPS = (
    "sla_deadline", "first_response_at", "resolved_at", "closed_at", "created_at", "updated_at",
)


@dataclass(frozen=True)
class BusinessCalendar:
    """Office hours used for SLA deadlines.

    ``working_days`` are ISO weekdays counted from Monday = 0. Times are local to ``zone``.
    A disabled calendar treats every instant as working time (plain wall-clock arithmetic).
    There are no holidays.
    """

    open_time: time = time(7, 30)
    close_time: time = time(16, 30)
    working_days: tuple[int, ...] = (0, 1, 2, 3, 4)
    zone: str = "UTC"
    enabled: bool = True
    _days: tuple[int, ...] = field(init=False, repr=False, compare=False, default=())

    def __post_init__(self) -> None:
        days = tuple(sorted(set(self.working_days)))
        if not days or days[0] < 0 or days[-1] > 6:
            raise ValueError("a business calendar needs working days between 0 (Monday) and 6")
        if self.close_time <= self.open_time:
            raise ValueError("office hours must close after they open")
        for t in (self.open_time, self.close_time):
            if t.second or t.microsecond:
                raise ValueError("office hours must fall on whole minutes")
        object.__setattr__(self, "_days", days)

    @property
    def days(self) -> tuple[int, ...]:
        """Sorted working weekdays."""
        return self._days

    @property
    def open_minute(self) -> int:
        return self.open_time.hour * 60 + self.open_time.minute

    @property
    def close_minute(self) -> int:
        return self.close_time.hour * 60 + self.close_time.minute

    @property
    def day_minutes(self) -> int:
        """Working minutes in one working day."""
        return self.close_minute - self.open_minute


DEFAULT_CALENDAR = BusinessCalendar()

"""Builders of small ticket, user and policy frames for tests.

All names, e-mail addresses and ids the tests build are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timezone

from deskpulse.config import CATEGORIES, PRIORITIES
from deskpulse.sources.schemas import DEPARTMENTS, SERVICE_REQUESTS, SLA_POLICIES, USERS

UTC = timezone.utc


def ts(text: str | None) -> datetime | None:
    """A UTC instant from 'YYYY-MM-DD HH:MM[:SS]'."""
    return None if text is None else datetime.fromisoformat(text).replace(tzinfo=UTC)


TICKET_DEFAULTS = dict(
    id=None, title="Printer jam", description=None, category="IT_SUPPORT", priority="HIGH", status="OPEN",
    requester_id="u1", assigned_to_id=None, department_id=None, sla_deadline=None, first_response_at=None,
    resolved_at=None, closed_at=None, is_sla_breached=False, created_at=None, updated_at=None,
)
TIMES = ("sla_deadline", "first_response_at", "resolved_at", "closed_at", "created_at", "updated_at")


def tickets(spark, *rows: dict):
    data = []
    for r in rows:
        full = {**TICKET_DEFAULTS, **r}
        for k in TIMES:
            if isinstance(full[k], str):
                full[k] = ts(full[k])
        data.append(tuple(full[f.name] for f in SERVICE_REQUESTS.fields))
    return spark.createDataFrame(data, SERVICE_REQUESTS)


def users(spark, *rows: dict):
    defaults = dict(id=None, email=None, name="Test User", role="USER", department_id=None, department_name=None,
                    is_active=True, provider="local", created_at="2024-01-01 00:00", full_name=None)
    data = []
    for r in rows:
        full = {**defaults, **r}
        if full["email"] is None:
            full["email"] = f"{full['id']}@example.test"
        if isinstance(full["created_at"], str):
            full["created_at"] = ts(full["created_at"])
        data.append(tuple(full[f.name] for f in USERS.fields))
    return spark.createDataFrame(data, USERS)


def departments(spark, *rows: tuple):
    return spark.createDataFrame(
        [(i, n, None, c, ts("2023-01-01 00:00")) for i, n, c in rows], DEPARTMENTS)


def standard_departments(spark):
    return departments(spark, ("d-it", "IT", "IT_SUPPORT"), ("d-fac", "Facilities", "FACILITIES"),
                       ("d-hr", "HR", "HR_REQUEST"))


def policies(spark, pairs=None, response=4, resolution=24):
    pairs = pairs or [(c, p) for c in CATEGORIES for p in PRIORITIES]
    return spark.createDataFrame(
        [(f"p{i}", c, p, response, resolution, ts("2023-01-01 00:00")) for i, (c, p) in enumerate(pairs)],
        SLA_POLICIES)

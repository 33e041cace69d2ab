"""Ticket and user lists: search, queues, per-requester views and paging."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.config import ACTIVE_STATUSES, DEFAULT_AS_OF, PRIORITIES, ROLES, STATUSES
from deskpulse.functions.text import java_trim, like_pattern_contains
from deskpulse.operators.ordering import with_positions
from deskpulse.operators.sla import at_risk_filter


def newest_first() -> list[Column]:
    """Ticket list order: newest first, tickets without a creation time last, then id."""
    return [F.col("created_at").desc_nulls_last(), F.col("id").asc()]


def at_risk_tickets(requests: DataFrame, as_of: datetime | Column = DEFAULT_AS_OF, hours: int = 2,
                    agent_id: str | None = None) -> DataFrame:
    """Unflagged, still-worked tickets due within ``hours``, positioned by deadline then id;
    only one agent's tickets when ``agent_id`` is given."""
    risky = requests.filter(at_risk_filter(as_of, hours))
    if agent_id is not None:
        risky = risky.filter(F.col("assigned_to_id") == agent_id)
    risky = risky.select("id", "sla_deadline", "status", "assigned_to_id")
    return with_positions(risky, [F.col("sla_deadline").asc(), F.col("id").asc()])


def critical_backlog(requests: DataFrame) -> DataFrame:
    """Active CRITICAL tickets, positioned newest first."""
    rows = requests.filter((F.col("priority") == "CRITICAL") & F.col("status").isin(*ACTIVE_STATUSES))
    return with_positions(
        rows.select("id", "title", "status", "assigned_to_id", "created_at"), newest_first())


def open_queue(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Active tickets nobody is assigned to, with the requester's name, oldest first."""
    rows = requests.filter(F.col("status").isin(*ACTIVE_STATUSES) & F.col("assigned_to_id").isNull())
    names = users.select(F.col("id").alias("requester_id"), F.col("name").alias("requester_name"))
    named = rows.join(names, "requester_id", "left").select(
        "id", "title", "priority", "department_id", "created_at", "requester_name")
    return with_positions(named, [F.col("created_at").asc_nulls_last(), F.col("id").asc()])


def requester_counts(requests: DataFrame) -> DataFrame:
    """Per requester id: tickets exactly OPEN, exactly RESOLVED and in total (pre-aggregated)."""
    return requests.filter(F.col("requester_id").isNotNull()).groupBy("requester_id").agg(
        F.count_if(F.col("status") == "OPEN").alias("open_requests"),
        F.count_if(F.col("status") == "RESOLVED").alias("resolved_requests"),
        F.count(F.lit(1)).alias("total_requests"),
    )


def requester_stats(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Per user: tickets raised that are OPEN, RESOLVED and in total; zeros for none."""
    zero = F.lit(0).cast("long")
    return (
        users.select(F.col("id").alias("user_id"))
        .join(requester_counts(requests).withColumnRenamed("requester_id", "user_id"), "user_id", "left")
        .select(
            "user_id",
            F.coalesce("open_requests", zero).alias("open_requests"),
            F.coalesce("resolved_requests", zero).alias("resolved_requests"),
            F.coalesce("total_requests", zero).alias("total_requests"),
        )
    )


def recent_requests(requests: DataFrame, limit: int | None = 5) -> DataFrame:
    """Each requester's newest tickets (all of them when ``limit`` is None), positioned.

    With a limit, the rank filter becomes a per-task group limit, so a requester raising a third
    of all tickets contributes at most ``limit`` rows per task to the shuffle. Without one, the
    full history is positioned by range partitioning, which splits a hot requester over tasks.
    """
    rows = requests.filter(F.col("requester_id").isNotNull()).select(
        "requester_id", "id", "title", "status", "created_at")
    if limit is None:
        ranked = with_positions(rows, newest_first(), group_cols=("requester_id",))
    else:
        w = Window.partitionBy("requester_id").orderBy(*newest_first())
        ranked = rows.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= limit)
    return ranked.select("requester_id", "id", "title", "status", "created_at",
                         F.col("position").cast("int").alias("position"))


def requester_dashboard(requests: DataFrame, users: DataFrame, limit: int = 5) -> DataFrame:
    """Per user: ticket counts and the ``limit`` newest tickets as an ordered list."""
    recent = (
        recent_requests(requests, limit)
        .groupBy("requester_id")
        .agg(F.sort_array(F.collect_list(F.struct("position", "id", "title", "status", "created_at"))).alias("_r"))
        .select(
            F.col("requester_id").alias("user_id"),
            F.transform("_r", lambda r: F.struct(
                r["id"].alias("id"), r["title"].alias("title"), r["status"].alias("status"),
                r["created_at"].alias("created_at"))).alias("recent"),
        )
    )
    empty = F.array().cast("array<struct<id:string,title:string,status:string,created_at:timestamp>>")
    return requester_stats(requests, users).join(recent, "user_id", "left").withColumn(
        "recent", F.coalesce(F.col("recent"), empty))


#: The most rows of a sorted list that one task may gather for a page.
TOP_ROWS = 10_000


def paginate(df: DataFrame, order: list[Column], page: int = 1, size: int = 10) -> DataFrame:
    """One page of a sorted list, with paging totals on every row.

    An early page is a top-k with offset: each task keeps only its best ``page * size`` rows. For a
    page that ends beyond ``TOP_ROWS`` the list is numbered in parallel instead. The total is one
    global count, joined to the page as a scalar subquery.
    """
    page, size = max(1 if page is None else int(page), 1), max(10 if size is None else int(size), 1)
    start = (page - 1) * size
    total = df.agg(F.count(F.lit(1))).scalar()
    pages = F.when(total > 0, F.ceil(total / F.lit(size))).otherwise(F.lit(0)).cast("long")
    if start + size <= TOP_ROWS:
        rows = df.orderBy(*order).offset(start).limit(size)
        numbered = rows.withColumn("position", F.row_number().over(Window.orderBy(*order)) + F.lit(start))
    else:
        numbered = with_positions(df, order).filter(F.col("position").between(start + 1, start + size))
    return numbered.withColumns({
        "position": F.col("position").cast("long"),
        "total_items": total.cast("long"),
        "total_pages": pages,
        "has_previous": F.lit(page > 1),
        "has_next": F.lit(page) < pages,
        "first_item": F.lit(start + 1).cast("long"),
    }).withColumn("last_item", F.least(F.lit(start + size).cast("long"), F.col("total_items")))


def paginate_requests(requests: DataFrame, page: int = 1, size: int = 10) -> DataFrame:
    """One page of the ticket list, newest first."""
    return paginate(requests.select("id", "created_at"), newest_first(), page, size).select(
        "id", "created_at", "position", "total_items", "total_pages", "has_previous", "has_next",
        "first_item", "last_item")


def search_requests(requests: DataFrame, users: DataFrame, q: str | None = None, status: str | None = None,
                    priority: str | None = None, requester_id: str | None = None,
                    assigned_to_id: str | None = None, breached: bool = False) -> DataFrame:
    """Tickets matching every supplied filter.

    ``q`` (trimmed like Java's ``trim``) is a case-insensitive LIKE pattern that may occur in the
    title, the requester's name or email, or the assignee's name. Status and priority filter
    only when given as a domain value. Names are looked up with left joins, and only when a
    text filter needs them.
    """
    rows = requests
    conds: list[Column] = []
    text = java_trim(q) if q is not None else ""
    if text:
        people = users.select("id", F.lower("name").alias("_name"), F.lower("email").alias("_email"))
        rows = (
            rows.join(people.withColumnsRenamed({"id": "_rid", "_name": "_rname", "_email": "_remail"}),
                      F.col("requester_id") == F.col("_rid"), "left")
            .join(people.select(F.col("id").alias("_aid"), F.col("_name").alias("_aname")),
                  F.col("assigned_to_id") == F.col("_aid"), "left")
        )
        conds.append(reduce(lambda a, b: a | b, [
            F.coalesce(like_pattern_contains(c, text.lower()), F.lit(False))
            for c in (F.lower("title"), F.col("_rname"), F.col("_remail"), F.col("_aname"))
        ]))
    if status is not None and status.strip() and status in STATUSES:
        conds.append(F.col("status") == status)
    if priority is not None and priority.strip() and priority in PRIORITIES:
        conds.append(F.col("priority") == priority)
    if requester_id is not None:
        conds.append(F.col("requester_id") == requester_id)
    if assigned_to_id is not None:
        conds.append(F.col("assigned_to_id") == assigned_to_id)
    if breached:
        conds.append(F.coalesce(F.col("is_sla_breached"), F.lit(False))
                     & ~F.coalesce(F.col("status").isin("RESOLVED", "CLOSED"), F.lit(False)))
    if conds:
        rows = rows.filter(reduce(lambda a, b: a & b, conds))
    return rows.select("id", "title", "status", "priority", "created_at")


def ticket_search_page(requests: DataFrame, users: DataFrame, departments: DataFrame, page: int = 1, size: int = 10,
                       **filters) -> DataFrame:
    """One page of ``search_requests``, newest first; names are looked up for that page only."""
    found = paginate(search_requests(requests, users, **filters), newest_first(), page, size)
    links = requests.select("id", "requester_id", "assigned_to_id", "department_id")

    def names(table: DataFrame, key: str, name: str) -> DataFrame:
        return table.select(F.col("id").alias(key), F.col("name").alias(name))

    return (
        found.join(links, "id").join(names(users, "requester_id", "requester_name"), "requester_id", "left")
        .join(names(users, "assigned_to_id", "agent_name"), "assigned_to_id", "left")
        .join(names(departments, "department_id", "department_name"), "department_id", "left")
        .select("position", "id", "title", "status", "priority", "created_at", "requester_name", "agent_name",
                "department_name", "total_items", "total_pages", "has_previous", "has_next")
    )


def search_users(users: DataFrame, q: str | None = None, role: str | None = None) -> DataFrame:
    """Users whose name or email contains ``q`` (a LIKE pattern, case ignored), newest first.

    Spaces around ``q`` count; a blank ``q`` matches everyone.
    """
    rows = users
    if java_trim(q or ""):
        pattern = q.lower()
        rows = rows.filter(
            F.coalesce(like_pattern_contains(F.lower("name"), pattern), F.lit(False))
            | F.coalesce(like_pattern_contains(F.lower("email"), pattern), F.lit(False)))
    if role in ROLES:
        rows = rows.filter(F.col("role") == role)
    return with_positions(
        rows.select("id", "name", "email", "role", "created_at"),
        [F.col("created_at").desc_nulls_last(), F.col("id").asc()])


def visible_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Per user: tickets visible to them (all for admins and agents) and their own tickets."""
    own = requests.filter(F.col("requester_id").isNotNull()).groupBy(
        F.col("requester_id").alias("user_id")).agg(F.count(F.lit(1)).alias("own"))
    total = requests.agg(F.count(F.lit(1))).scalar()
    own_tickets = F.coalesce(F.col("own"), F.lit(0)).cast("long")
    return (
        users.select(F.col("id").alias("user_id"), "role").join(own, "user_id", "left")
        .select(
            "user_id", "role",
            F.when(F.col("role").isin("ADMIN", "AGENT"), total.cast("long")).otherwise(own_tickets)
            .alias("visible_tickets"),
            own_tickets.alias("own_tickets"),
        )
    )

"""Bulk ticket and user changes applied to a snapshot.

The service changes one row per request; here a whole table of changes is applied to a snapshot
in one job. A change the service would refuse comes back in a ``rejected`` frame with a reason
instead of failing the job. Per-ticket sequences are resolved with grouped aggregates keyed by
the ticket (``max_by`` on the change sequence), which Spark reduces map-side, so a ticket with
very many changes does not gather them in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.config import (
    CATEGORIES, DEFAULT_AS_OF, DEFAULT_CALENDAR, PRIORITIES, ROLES, STATUSES,
    TICKET_COLUMNS, BusinessCalendar,
)
from deskpulse.functions import calendar as cal_fns
from deskpulse.functions.text import java_trim_col
from deskpulse.functions.timecols import ts_lit
from deskpulse.operators.assignment import assign_backlog, route_requests
from deskpulse.operators.ordering import with_positions
from deskpulse.operators.sla import breach_candidates, policy_per_pair
from deskpulse.sources.tables import Tables


def _first_failing(rules: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, cond in rules:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def _with_aside(requests: DataFrame, tables: Tables) -> DataFrame:
    """Requester, assignee and status of ``requests`` and of the tickets set aside."""
    counted = ("requester_id", "assigned_to_id", "status")
    rows = requests.select(*counted)
    return rows if tables.aside is None else rows.unionByName(tables.aside.select(*counted))


def _blank(c: Column) -> Column:
    """Empty or only white space (as Java's ``isBlank``)."""
    return F.regexp_replace(c, r"\s", "") == ""


def _deadline(df: DataFrame, policies: DataFrame, cal: BusinessCalendar, out: str = "sla_deadline") -> DataFrame:
    """Replace ``out`` with created_at plus the policy's resolution hours in business hours."""
    pairs = policy_per_pair(policies).select("category", "priority", F.col("resolution_time_hours").alias("_rh"))
    joined = df.join(F.broadcast(pairs), ["category", "priority"], "left")
    timed = cal_fns.with_business_hours_added(joined, "created_at", "_rh", "_due", cal)
    return timed.withColumn(out, F.col("_due")).drop("_due", "_rh")


def ingest_requests(submissions: DataFrame, tables: Tables, valid_policies: DataFrame,
                    cal: BusinessCalendar = DEFAULT_CALENDAR) -> tuple[DataFrame, DataFrame]:
    """Create tickets from submitted forms; returns (created tickets, rejected forms).

    A form needs a non-blank title, a known category and priority, a known requester, an
    existing assignee if one is named and an existing department if one is named. Accepted forms
    become OPEN, unflagged tickets created at the form's time with a trimmed title, routed, then
    assigned to the least-loaded agent of their department (in form order) and given a
    business-hours deadline. Ticket ids are derived from the form's sequence number, so a rerun
    creates the same ids.
    """
    users = tables.users.select(F.col("id").alias("_uid"))
    routed = route_requests(submissions, tables.departments)
    checked = (
        routed.join(users.withColumnRenamed("_uid", "_req"), F.col("requester_id") == F.col("_req"), "left")
        .join(users.withColumnRenamed("_uid", "_asg"), F.col("assigned_to_id") == F.col("_asg"), "left")
    )
    reason = _first_failing([
        ("blank_title", F.col("title").isNull() | _blank(F.col("title"))),
        ("invalid_category", ~F.col("category").isin(*CATEGORIES) | F.col("category").isNull()),
        ("invalid_priority", ~F.col("priority").isin(*PRIORITIES) | F.col("priority").isNull()),
        ("unknown_requester", F.col("_req").isNull()),
        ("unknown_assignee", F.col("assigned_to_id").isNotNull() & F.col("_asg").isNull()),
        ("unknown_department", F.col("route_reject_reason").isNotNull()),
    ])
    judged = checked.withColumn("reason", reason)
    rejected = judged.filter(F.col("reason").isNotNull()).select(
        F.lit("submission").alias("kind"), "seq", F.col("seq").cast("string").alias("target_id"), "reason")
    ok = judged.filter(F.col("reason").isNull())
    created = ok.select(
        _ticket_id(F.col("seq")).alias("id"),
        java_trim_col(F.col("title")).alias("title"), "description", "category", "priority",
        F.lit("OPEN").alias("status"), "requester_id", "assigned_to_id",
        F.col("routed_department_id").alias("department_id"),
        F.lit(None).cast("timestamp").alias("sla_deadline"),
        F.lit(None).cast("timestamp").alias("first_response_at"),
        F.lit(None).cast("timestamp").alias("resolved_at"), F.lit(None).cast("timestamp").alias("closed_at"),
        F.lit(False).alias("is_sla_breached"), F.col("at").alias("created_at"), F.col("at").alias("updated_at"),
        "seq",
    )
    pending = created.filter(F.col("assigned_to_id").isNull() & F.col("department_id").isNotNull())
    assigned = assign_backlog(pending, _with_aside(tables.requests, tables), tables.users, tables.departments,
                              as_of=F.col("created_at"), order=("seq",))
    untouched = created.join(pending.select("seq"), "seq", "left_anti")
    merged = untouched.unionByName(assigned.drop("assigned"))
    with_deadline = _deadline(merged, valid_policies, cal)
    return with_deadline.select(*TICKET_COLUMNS), rejected


def _ticket_id(seq: Column) -> Column:
    """A UUID-shaped id derived from a submission sequence number."""
    h = F.md5(F.concat(F.lit("submission:"), seq.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def apply_patches(patches: DataFrame, tables: Tables, valid_policies: DataFrame,
                  cal: BusinessCalendar = DEFAULT_CALENDAR) -> tuple[DataFrame, DataFrame]:
    """Apply ticket edits in sequence order; returns (tickets, rejected edits).

    An edit is refused as a whole when its ticket is unknown, its title is blank, a category,
    priority or status is outside its domain, or a named assignee or department does not exist.
    Of the accepted edits, the last non-null value of each field wins. A supplied category or
    department re-routes the ticket (an explicit department wins, else the category's), and a
    supplied category or priority recomputes the deadline from the original creation time; the
    breach flag is left as it is.
    """
    tickets = tables.requests.select(F.col("id").alias("_tid"))
    users = tables.users.select(F.col("id").alias("_asg"))
    depts = tables.departments.select(F.col("id").alias("_dep"))
    checked = (
        patches.join(tickets, F.col("request_id") == F.col("_tid"), "left")
        .join(users, F.col("assigned_to_id") == F.col("_asg"), "left")
        .join(depts, F.col("department_id") == F.col("_dep"), "left")
    )
    reason = _first_failing([
        ("not_found", F.col("_tid").isNull()),
        ("blank_title", F.col("title").isNotNull() & _blank(F.col("title"))),
        ("invalid_category", F.col("category").isNotNull() & ~F.col("category").isin(*CATEGORIES)),
        ("invalid_priority", F.col("priority").isNotNull() & ~F.col("priority").isin(*PRIORITIES)),
        ("invalid_status", F.col("status").isNotNull() & ~F.col("status").isin(*STATUSES)),
        ("unknown_assignee", F.col("assigned_to_id").isNotNull() & F.col("_asg").isNull()),
        ("unknown_department", F.col("department_id").isNotNull() & F.col("_dep").isNull()),
    ])
    judged = checked.withColumn("reason", reason)
    rejected = judged.filter(F.col("reason").isNotNull()).select(
        F.lit("patch").alias("kind"), "seq", F.col("request_id").alias("target_id"), "reason")
    ok = judged.filter(F.col("reason").isNull())

    def last(c: str) -> Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"_p_{c}")

    reroute = F.col("category").isNotNull() | F.col("department_id").isNotNull()
    merged = ok.groupBy("request_id").agg(
        *[last(c) for c in ("title", "description", "category", "priority", "status", "assigned_to_id")],
        F.max_by(F.struct(F.col("department_id").alias("d"), F.col("category").alias("c")),
                 F.when(reroute, F.col("seq"))).alias("_route"),
        F.max(F.when(reroute, F.lit(True))).alias("_rerouted"),
        F.max(F.when(F.col("category").isNotNull() | F.col("priority").isNotNull(), F.lit(True))).alias("_retime"),
        F.max("at").alias("_at"),
    )
    by_category = (
        tables.departments.filter(F.col("category").isNotNull())
        .groupBy(F.col("category").alias("_rc"))
        .agg(F.min(F.struct(F.col("created_at").isNull(), "created_at", "id")).alias("_pick"))
        .select("_rc", F.col("_pick.id").alias("_cat_dept"))
    )
    routed = merged.join(by_category, F.col("_route.c") == F.col("_rc"), "left").withColumn(
        "_new_dept", F.coalesce(F.col("_route.d"), F.col("_cat_dept")))
    current = tables.requests
    joined = current.join(routed, F.col("id") == F.col("request_id"), "left")
    changed = F.col("request_id").isNotNull()
    updated = joined.withColumns({
        "title": F.coalesce(java_trim_col(F.col("_p_title")), F.col("title")),
        "description": F.coalesce(F.col("_p_description"), F.col("description")),
        "category": F.coalesce(F.col("_p_category"), F.col("category")),
        "priority": F.coalesce(F.col("_p_priority"), F.col("priority")),
        "status": F.coalesce(F.col("_p_status"), F.col("status")),
        "assigned_to_id": F.coalesce(F.col("_p_assigned_to_id"), F.col("assigned_to_id")),
        "department_id": F.when(F.coalesce(F.col("_rerouted"), F.lit(False)), F.col("_new_dept"))
        .otherwise(F.col("department_id")),
        "updated_at": F.when(changed, F.col("_at")).otherwise(F.col("updated_at")),
        "_retime": F.coalesce(F.col("_retime"), F.lit(False)),
    })
    retimed = _deadline(updated.filter("_retime"), valid_policies, cal, out="_new_deadline")
    kept = updated.filter(~F.col("_retime")).withColumn("_new_deadline", F.col("sla_deadline"))
    out = retimed.unionByName(kept).withColumn("sla_deadline", F.col("_new_deadline"))
    return out.select(*TICKET_COLUMNS), rejected


def advance_status(commands: DataFrame, tables: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply ADVANCE commands; returns (tickets, transitions, rejected commands).

    Each command moves its ticket one workflow step, in sequence order. OPEN to ASSIGNED needs an
    automatic assignment (the ticket must be unassigned and routed, and its department must have
    an eligible agent), and then counts as the first response; IN_PROGRESS sets the first
    response if unset; RESOLVED and CLOSED set their times. A command's time is its ``at``.
    Commands on unknown tickets are rejected as not_found, commands beyond CLOSED (or on a
    status outside the workflow) as invalid_transition, and commands on an OPEN ticket that
    cannot be assigned as assignment_failed.
    """
    requests = tables.requests
    steps = {s: i for i, s in enumerate(STATUSES)}
    position = F.lit(None).cast("int")
    for s, i in steps.items():
        position = F.when(F.col("status") == s, F.lit(i)).otherwise(position)
    advances = commands.filter(F.col("command") == "ADVANCE").select("seq", "at", "request_id")
    numbered = with_positions(advances, [F.col("seq").asc()], group_cols=("request_id",), name="_n")
    start = requests.select(F.col("id").alias("_tid"), position.alias("_p0"))
    # OPEN tickets that get a command need an agent; they are assigned in order of their first command.
    first_cmd = numbered.filter(F.col("_n") == 1).select("request_id", F.col("seq").alias("_first_seq"),
                                                         F.col("at").alias("_first_at"))
    opening = (
        requests.join(first_cmd, F.col("id") == F.col("request_id"), "inner")
        .filter((F.col("status") == "OPEN") & F.col("assigned_to_id").isNull() & F.col("department_id").isNotNull())
    )
    assigned = assign_backlog(opening, _with_aside(requests, tables), tables.users, tables.departments,
                              as_of=F.col("_first_at"), order=("_first_seq",))
    agents = assigned.filter("assigned").select(F.col("id").alias("_aid"), F.col("assigned_to_id").alias("_agent"))
    judged = (
        numbered.join(start, F.col("request_id") == F.col("_tid"), "left")
        .join(agents, F.col("request_id") == F.col("_aid"), "left")
        .withColumn("_q", F.col("_p0") + F.col("_n"))
    )
    reason = _first_failing([
        ("not_found", F.col("_tid").isNull()),
        ("invalid_transition", F.col("_p0").isNull()),
        ("assignment_failed", (F.col("_p0") == 0) & F.col("_agent").isNull()),
        ("invalid_transition", F.col("_q") > 4),
    ])
    judged = judged.withColumn("reason", reason)
    rejected = judged.filter(F.col("reason").isNotNull()).select(
        F.lit("command").alias("kind"), "seq", F.col("request_id").alias("target_id"), "reason")
    ok = judged.filter(F.col("reason").isNull())
    status_at = F.element_at(F.array(*[F.lit(s) for s in STATUSES]), (F.col("_q") + 1).cast("int"))
    transitions = ok.select(
        "request_id", "seq", F.col("at").alias("changed_at"),
        F.element_at(F.array(*[F.lit(s) for s in STATUSES]), F.col("_q").cast("int")).alias("previous_status"),
        status_at.alias("status"),
    )

    def at_step(q: int) -> Column:
        return F.max(F.when(F.col("_q") == q, F.col("at")))

    per_ticket = ok.groupBy("request_id").agg(
        F.max("_q").alias("_qmax"), at_step(1).alias("_t1"), at_step(2).alias("_t2"),
        at_step(3).alias("_t3"), at_step(4).alias("_t4"), F.max("at").alias("_tlast"),
        F.first("_agent", ignorenulls=True).alias("_agent"),
    )
    joined = requests.join(per_ticket, F.col("id") == F.col("request_id"), "left")
    moved = F.col("_qmax").isNotNull()
    new_status = F.element_at(F.array(*[F.lit(s) for s in STATUSES]), (F.col("_qmax") + 1).cast("int"))
    updated = joined.withColumns({
        "assigned_to_id": F.when(F.col("_t1").isNotNull(), F.col("_agent")).otherwise(F.col("assigned_to_id")),
        "first_response_at": F.coalesce(F.col("first_response_at"), F.col("_t1"), F.col("_t2")),
        "resolved_at": F.coalesce(F.col("_t3"), F.col("resolved_at")),
        "closed_at": F.coalesce(F.col("_t4"), F.col("closed_at")),
        "status": F.when(moved, new_status).otherwise(F.col("status")),
        "updated_at": F.when(moved, F.col("_tlast")).otherwise(F.col("updated_at")),
    })
    return updated.select(*TICKET_COLUMNS), transitions, rejected


def apply_deletes(tables: Tables, ticket_deletes: DataFrame, user_deletes: DataFrame
                  ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply delete commands; returns (tickets, users, one outcome row per command).

    Ticket deletes apply first. For each target the lowest sequence number decides; later
    deletes of the same target are not_found. A user who still requests a remaining ticket is
    kept (has_requests). Tickets assigned to a deleted user lose their assignee.
    """
    def first_per_target(df: DataFrame, target: str) -> DataFrame:
        firsts = df.groupBy(target).agg(F.min("seq").alias("_first"))
        return df.join(firsts, target, "inner").withColumn("_is_first", F.col("seq") == F.col("_first"))

    t = first_per_target(ticket_deletes.select("seq", F.col("request_id").alias("target_id")), "target_id")
    t = t.join(tables.requests.select(F.col("id").alias("_tid")), F.col("target_id") == F.col("_tid"), "left")
    t_reason = F.when(~F.col("_is_first") | F.col("_tid").isNull(), F.lit("not_found"))
    ticket_out = t.select(F.lit("request").alias("kind"), "seq", "target_id", t_reason.alias("reason"))
    gone = ticket_out.filter(F.col("reason").isNull()).select(F.col("target_id").alias("_gone"))
    remaining = tables.requests.join(gone, F.col("id") == F.col("_gone"), "left_anti")

    # Only the users to delete are looked up, so the other tickets' requesters are not shuffled.
    requesters = _with_aside(remaining, tables).select(F.col("requester_id").alias("_rq")).join(
        user_deletes.select(F.col("user_id").alias("_rq")), "_rq", "left_semi").distinct()
    u = first_per_target(user_deletes.select("seq", F.col("user_id").alias("target_id")), "target_id")
    u = (
        u.join(tables.users.select(F.col("id").alias("_uid")), F.col("target_id") == F.col("_uid"), "left")
        .join(requesters, F.col("target_id") == F.col("_rq"), "left")
    )
    u_reason = (
        F.when(~F.col("_is_first") | F.col("_uid").isNull(), F.lit("not_found"))
        .when(F.col("_rq").isNotNull(), F.lit("has_requests"))
    )
    user_out = u.select(F.lit("user").alias("kind"), "seq", "target_id", u_reason.alias("reason"))
    removed = user_out.filter(F.col("reason").isNull()).select(F.col("target_id").alias("_gone"))
    users = tables.users.join(removed, F.col("id") == F.col("_gone"), "left_anti")
    tickets = remaining.join(removed, F.col("assigned_to_id") == F.col("_gone"), "left").withColumn(
        "assigned_to_id", F.when(F.col("_gone").isNotNull(), F.lit(None).cast("string"))
        .otherwise(F.col("assigned_to_id"))).drop("_gone")
    outcomes = ticket_out.unionByName(user_out).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "deleted").otherwise("rejected")
    ).select("kind", "seq", "target_id", "outcome", "reason")
    return tickets, users, outcomes


def apply_role_changes(changes: DataFrame, tables: Tables, as_of: datetime | Column = DEFAULT_AS_OF
                       ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply ROLE changes; returns (users, tickets, rejected changes).

    A user's last valid change (by sequence) sets the role; unknown users and roles outside
    USER, AGENT and ADMIN (case matters) are rejected. An agent who loses the role, even if a later
    change gives it back, loses every assigned ticket, done ones too, and those tickets are
    reassigned among the agents of the updated user table.
    """
    roles = changes.filter(F.col("change") == "ROLE").join(
        tables.users.select(F.col("id").alias("_uid")), F.col("user_id") == F.col("_uid"), "left")
    reason = _first_failing([
        ("not_found", F.col("_uid").isNull()),
        ("invalid_role", F.col("new_role").isNull() | ~F.col("new_role").isin(*ROLES)),
    ])
    judged = roles.withColumn("reason", reason)
    rejected = judged.filter(F.col("reason").isNotNull()).select(
        F.lit("role").alias("kind"), "seq", F.col("user_id").alias("target_id"), "reason")
    final_role = judged.filter(F.col("reason").isNull()).groupBy(F.col("user_id").alias("_rid")).agg(
        F.max_by("new_role", "seq").alias("_role"), F.bool_or(F.col("new_role") != "AGENT").alias("_left"))
    users = tables.users.join(final_role, F.col("id") == F.col("_rid"), "left")
    demoted = users.filter((F.col("role") == "AGENT") & F.col("_left"))
    new_users = users.withColumn("role", F.coalesce(F.col("_role"), F.col("role"))).drop("_rid", "_role", "_left")
    lost = demoted.select(F.col("id").alias("_lost"))
    flagged = tables.requests.join(lost, F.col("assigned_to_id") == F.col("_lost"), "left")
    released = flagged.filter(F.col("_lost").isNotNull()).drop("_lost").withColumn(
        "assigned_to_id", F.lit(None).cast("string"))
    kept = flagged.filter(F.col("_lost").isNull()).drop("_lost")
    base = kept.unionByName(released)
    pending = released.filter(F.col("department_id").isNotNull())
    reassigned = assign_backlog(pending, _with_aside(base, tables), new_users, tables.departments, as_of).drop("assigned")
    unroutable = released.filter(F.col("department_id").isNull())
    tickets = kept.unionByName(unroutable).unionByName(reassigned.select(*kept.columns))
    return new_users, tickets, rejected


def notification_outbox(requests: DataFrame, users: DataFrame,
                        as_of: datetime | Column = DEFAULT_AS_OF) -> DataFrame:
    """Breach messages: one row per known recipient of each ticket the sweep newly flags."""
    newly = requests.filter(breach_candidates(as_of, include_closed=True))
    base = ["title", "status", "priority", "sla_deadline"]
    to_requester = newly.select(F.col("id").alias("request_id"), F.lit("requester").alias("recipient_role"),
                                F.col("requester_id").alias("recipient_id"), *base)
    to_assignee = newly.select(F.col("id").alias("request_id"), F.lit("assignee").alias("recipient_role"),
                               F.col("assigned_to_id").alias("recipient_id"), *base)
    emails = users.select(F.col("id").alias("recipient_id"), "email")
    return (
        to_requester.unionByName(to_assignee).filter(F.col("recipient_id").isNotNull())
        .join(emails, "recipient_id", "inner")
        .select("request_id", "recipient_role", "recipient_id", "email", *base)
    )


def status_notifications(transitions: DataFrame, requests: DataFrame, users: DataFrame) -> DataFrame:
    """One message to the known requester of each completed workflow step."""
    people = requests.select(F.col("id").alias("request_id"), F.col("requester_id").alias("recipient_id"), "title")
    emails = users.select(F.col("id").alias("recipient_id"), F.col("email").alias("recipient_email"))
    return (
        transitions.join(people, "request_id", "inner").join(emails, "recipient_id", "inner")
        .select("seq", "request_id", "status", "title", "changed_at", "recipient_id", "recipient_email")
    )


def sweep(requests: DataFrame, as_of: datetime | Column, include_closed: bool = True) -> DataFrame:
    """Flag breach candidates at ``as_of`` (see ``deskpulse.operators.sla.sweep_breaches``)."""
    hit = F.coalesce(breach_candidates(as_of, include_closed), F.lit(False))
    return requests.withColumns({
        "updated_at": F.when(hit, ts_lit(as_of)).otherwise(F.col("updated_at")),
        "is_sla_breached": F.when(hit, F.lit(True)).otherwise(F.col("is_sla_breached")),
    })


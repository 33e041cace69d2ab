"""Routing tickets to departments and assigning them to the least-loaded agents.

Assigning a backlog one ticket at a time is sequential: each choice raises one agent's load and
changes the next choice. ``assign_backlog`` turns that into joins. An agent with ``L`` active
tickets offers "slots" at load levels ``L, L+1, ...``; ordering a department's slots by (level,
agent creation time, agent id) reproduces exactly the sequence of greedy choices, so the j-th
pending ticket (by creation time, then id) takes the j-th slot. Only as many levels are generated
as the backlog needs (fewer than pending tickets + agents slots per department), and slots and
tickets are numbered with range-partitioned positions, so a department holding most of the
backlog is still spread over many tasks. Only keys are numbered; whole tickets are shuffled once,
by id, to receive their agents.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from deskpulse.config import ACTIVE_STATUSES, DEFAULT_AS_OF
from deskpulse.functions.timecols import ts_lit
from deskpulse.operators.ordering import with_positions


def route_requests(submissions: DataFrame, departments: DataFrame) -> DataFrame:
    """Department of each submitted form: an explicit one must exist, else the category's.

    Adds ``routed_department_id`` and ``route_reject_reason`` (unknown_department or null).
    """
    known = departments.select(F.col("id").alias("_known_id"))
    by_category = (
        departments.filter(F.col("category").isNotNull())
        .groupBy(F.col("category").alias("_cat"))
        .agg(F.min(F.struct(F.col("created_at").isNull(), "created_at", "id")).alias("_pick"))
        .select("_cat", F.col("_pick.id").alias("_cat_dept"))
    )
    joined = (
        submissions.join(known, F.col("department_id") == F.col("_known_id"), "left")
        .join(by_category, F.col("category") == F.col("_cat"), "left")
    )
    explicit = F.col("department_id").isNotNull()
    return joined.withColumns({
        "routed_department_id": F.when(explicit, F.col("_known_id")).otherwise(F.col("_cat_dept")),
        "route_reject_reason": F.when(explicit & F.col("_known_id").isNull(), F.lit("unknown_department")),
    }).drop("_known_id", "_cat", "_cat_dept")


def eligible_agents(users: DataFrame, departments: DataFrame) -> DataFrame:
    """(department_id, agent_id, agent_created_at) for enabled agents whose department label
    equals the department's name ignoring case (no trimming; the user's department_id is not used)."""
    agents = users.filter((F.col("role") == "AGENT") & F.coalesce(F.col("is_active"), F.lit(False))).select(
        F.col("id").alias("agent_id"), F.col("created_at").alias("agent_created_at"),
        F.lower("department_name").alias("_label"))
    depts = departments.select(F.col("id").alias("department_id"), F.lower("name").alias("_label"))
    return agents.join(depts, "_label", "inner").select("department_id", "agent_id", "agent_created_at")


def active_loads(requests: DataFrame) -> DataFrame:
    """Active tickets per assignee id, in any department (pre-aggregated before the shuffle)."""
    return (
        requests.filter(F.col("status").isin(*ACTIVE_STATUSES) & F.col("assigned_to_id").isNotNull())
        .groupBy(F.col("assigned_to_id").alias("agent_id")).agg(F.count(F.lit(1)).alias("load"))
    )


def agent_pool(requests: DataFrame, users: DataFrame, departments: DataFrame) -> DataFrame:
    """Eligible agents per department with their current active-ticket load."""
    return (
        eligible_agents(users, departments).join(active_loads(requests), "agent_id", "left")
        .withColumn("load", F.coalesce(F.col("load"), F.lit(0)).cast("long"))
    )


def _pick_order(load: Column) -> Column:
    """Greedy preference: lowest load, then earliest creation (missing last), then smallest id."""
    return F.struct(load.alias("l"), F.col("agent_created_at").isNull().alias("n"),
                    F.col("agent_created_at").alias("c"), F.col("agent_id").alias("i"))


def least_loaded_agent(requests: DataFrame, users: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department: the eligible agent automatic assignment would pick next, and its load.

    A grouped ``min`` over (load, creation time, id), so it is reduced map-side.
    """
    best = agent_pool(requests, users, departments).groupBy("department_id").agg(
        F.min(_pick_order(F.col("load"))).alias("_b"))
    return (
        departments.select(F.col("id").alias("department_id"))
        .join(best, "department_id", "left")
        .select("department_id", F.col("_b.i").alias("agent_id"), F.col("_b.l").alias("active_tickets"))
    )


def _slot_ceiling(pool: DataFrame, demand: DataFrame) -> DataFrame:
    """Per department, the lowest level ``H`` with at least ``demand`` slots below it.

    With the j least-loaded agents, H_j = ceil((demand + their load sum) / j) always offers
    enough slots, and the smallest H_j is exactly the lowest sufficient level. Agents are first
    grouped by load, and within one load group the smallest H_j lies at either end, so only
    two candidates per (department, load) are evaluated.
    """
    by_load = pool.groupBy("department_id", "load").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("department_id").orderBy("load").rowsBetween(Window.unboundedPreceding, 0)
    cum = by_load.withColumns({
        "_c": F.sum("_n").over(w),
        "_s": F.sum(F.col("_n") * F.col("load")).over(w),
    }).join(demand, "department_id", "inner")
    first_j = F.col("_c") - F.col("_n") + 1
    first_s = F.col("_s") - F.col("_n") * F.col("load") + F.col("load")
    h_first = F.ceil((F.col("_demand") + first_s) / first_j)
    h_last = F.ceil((F.col("_demand") + F.col("_s")) / F.col("_c"))
    return cum.groupBy("department_id").agg(F.min(F.least(h_first, h_last)).cast("long").alias("_ceiling"))


def assign_backlog(pending: DataFrame, requests: DataFrame, users: DataFrame, departments: DataFrame,
                   as_of: datetime | Column = DEFAULT_AS_OF, order: tuple[str, ...] = ("created_at", "id")) -> DataFrame:
    """Assign pending tickets of each department to least-loaded eligible agents.

    ``pending`` are tickets to assign (department set, no assignee); loads come from
    ``requests``. Active tickets are taken in the order of the columns ``order`` (creation time, then id) and
    each raises its agent's load. Done tickets (reassigned when their agent loses the role) do
    not raise a load, so they all go to the agent that is least loaded after the active ones.
    Returns ``pending`` with ``assigned_to_id`` set (null when the department has no eligible
    agent), OPEN tickets moved to ASSIGNED with ``first_response_at`` defaulted to ``as_of``,
    ``updated_at`` = as_of on assigned rows, and a boolean ``assigned``.
    """
    taken = [F.col(c).asc_nulls_last() for c in order]
    pool = agent_pool(requests, users, departments)
    active = F.coalesce(F.col("status").isin(*ACTIVE_STATUSES), F.lit(False))
    key = F.coalesce(F.col("id"), F.lit("")).alias("_key")
    numbered = with_positions(pending.filter(active).select("department_id", key, *order),
                              taken, group_cols=("department_id",), name="_slot")
    demand = pending.groupBy("department_id").agg(
        F.count_if(active).alias("_active"),
        (F.count_if(active) + F.when(F.count_if(~active) > 0, 1).otherwise(0)).alias("_demand"))
    ceiling = _slot_ceiling(pool, demand)
    slots = (
        pool.join(ceiling, "department_id", "inner").filter(F.col("load") < F.col("_ceiling"))
        .withColumn("_level", F.explode(F.sequence(F.col("load"), F.col("_ceiling") - 1)))
        .select("department_id", "agent_id", "agent_created_at", "_level")
    )
    slot_order = [F.col("_level").asc(), F.col("agent_created_at").asc_nulls_last(), F.col("agent_id").asc()]
    ranked = with_positions(slots, slot_order, group_cols=("department_id",), name="_slot").select(
        "department_id", "_slot", F.col("agent_id").alias("_agent"))
    # An id may be repeated, so its agents are kept in the order of its tickets.
    chosen = numbered.join(ranked, ["department_id", "_slot"]).groupBy("department_id", "_key").agg(
        F.array_sort(F.collect_list(F.struct("_slot", "_agent"))).alias("_chosen"))
    after = ranked.join(demand, "department_id").filter(F.col("_slot") == F.col("_active") + 1).select(
        "department_id", F.col("_agent").alias("_after"))
    copies = Window.partitionBy("department_id", "_key").orderBy(active.desc(), *taken)
    joined = (
        pending.withColumn("_key", key).withColumn("_copy", F.row_number().over(copies))
        .join(chosen, ["department_id", "_key"], "left").join(after, "department_id", "left")
        .withColumn("_agent", F.when(active, F.get("_chosen", F.col("_copy") - 1)["_agent"]).otherwise(F.col("_after")))
        .select(*pending.columns, "_agent")
    )
    got = F.col("_agent").isNotNull()
    was_open = F.col("status") == "OPEN"
    now = ts_lit(as_of)
    return joined.withColumns({
        "assigned_to_id": F.col("_agent"),
        "first_response_at": F.when(got & was_open & F.col("first_response_at").isNull(), now)
        .otherwise(F.col("first_response_at")),
        "status": F.when(got & was_open, F.lit("ASSIGNED")).otherwise(F.col("status")),
        "updated_at": F.when(got, now).otherwise(F.col("updated_at")),
        "assigned": got,
    }).drop("_agent")


def pending_backlog(valid_requests: DataFrame) -> DataFrame:
    """Valid tickets waiting for an agent: routed, unassigned and active."""
    return valid_requests.filter(
        F.col("department_id").isNotNull() & F.col("assigned_to_id").isNull()
        & F.col("status").isin(*ACTIVE_STATUSES))


def agent_workload_balance(requests: DataFrame, users: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department: eligible agents and the spread of their active-ticket loads (least, most,
    mean and population standard deviation), to check that automatic assignment keeps loads level."""
    return agent_pool(requests, users, departments).groupBy("department_id").agg(
        F.count(F.lit(1)).alias("agents"),
        F.min("load").alias("min_active"),
        F.max("load").alias("max_active"),
        F.round(F.avg("load"), 2).alias("mean_active"),
        F.round(F.stddev_pop("load"), 2).alias("stddev_active"),
    )

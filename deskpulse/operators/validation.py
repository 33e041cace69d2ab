"""Validation and quarantine of tickets and SLA policies.

Every rule is a column expression evaluated in one narrow pass (no shuffle): a ``when`` chain
gives each row the first rule it breaks, and the valid and quarantined sides are two filters
of the same annotated frame. Callers that use both sides should stage the annotated frame once
(see ``deskpulse.sources.sinks.stage_snapshot``) rather than evaluate the scan twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.config import CATEGORIES, DONE_STATUSES, PRIORITIES, STATUSES, TICKET_TIMESTAMPS
from deskpulse.functions.timecols import MICROS_PER_MINUTE, col

# Columns a ticket extract must carry, in the order a failure names them.
REQUIRED_TICKET_COLUMNS = (
    "id", "title", "category", "priority", "status", "requester_id", "sla_deadline",
    "created_at", "updated_at", "is_sla_breached",
)
# Columns added as nulls when an extract lacks them.
OPTIONAL_TICKET_COLUMNS = (
    "first_response_at", "resolved_at", "closed_at", "assigned_to_id", "department_id",
    "department_name", "agent_name",
)
REQUIRED_POLICY_COLUMNS = ("id", "category", "priority", "response_time_hours", "resolution_time_hours")

_OPTIONAL_TYPES = {c: T.TimestampType() for c in TICKET_TIMESTAMPS} | {
    "assigned_to_id": T.StringType(), "department_id": T.StringType(),
    "department_name": T.StringType(), "agent_name": T.StringType(),
}

DATASET_FAILED = "dataset_validation_failed"


class DataValidationError(ValueError):
    """A whole data set failed validation; every row of it is quarantined."""


def require_columns(df: DataFrame, required: tuple[str, ...], frame_name: str) -> None:
    """Fail, naming the absent columns in the given order, when ``df`` lacks any of them."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise DataValidationError(f"{frame_name} is missing required columns: {', '.join(missing)}")


def missing_columns_message(df: DataFrame, required: tuple[str, ...], frame_name: str) -> str | None:
    try:
        require_columns(df, required, frame_name)
    except DataValidationError as exc:
        return str(exc)
    return None


#: A date, perhaps with a time of day, and no zone after it.
_ZONELESS = r"^\s*\d+-\d+-\d+([ T][\d:.]*)?\s*$"
#: Text that begins with a whole date. Spark would complete a bare time with today's date, and a
#: bare year or month in the session's time zone.
_DATED = r"^\s*\d+-\d+-\d+"


def _utc_instant(c: Column) -> Column:
    """A date or zoneless timestamp as an instant, read as UTC: no clock change can move it."""
    local = c.cast("timestamp_ntz")
    minutes = (F.unix_date(local.cast("date")).cast("long") * 24 + F.hour(local)) * 60 + F.minute(local)
    seconds = F.extract(F.lit("SECOND"), local) * 1_000_000
    return F.timestamp_micros(minutes * MICROS_PER_MINUTE + seconds.cast("long"))


def parse_utc_timestamp(c: Column) -> Column:
    """Parse ISO text as a UTC instant; text that does not parse or lacks a whole date becomes null.

    Text that carries its own offset or zone keeps it. Zoneless text is read as UTC whatever the
    session time zone is.
    """
    return F.when(c.rlike(_ZONELESS), _utc_instant(c.try_cast("timestamp_ntz"))).when(
        c.rlike(_DATED), F.try_to_timestamp(c))


def conform_requests(raw: DataFrame, keep_extra: bool = False) -> DataFrame:
    """Conform a raw ticket extract to the declared ticket schema.

    Fails with ``DataValidationError`` when a required column is absent. Adds absent optional
    columns as typed nulls. Timestamp columns given as text are parsed as UTC instants and bad
    text becomes null; dates and zoneless timestamps are read as UTC; others pass unchanged. Values are otherwise untouched.
    Output: the required columns, then the optional ones, then (with ``keep_extra``) any other
    input column.
    """
    require_columns(raw, REQUIRED_TICKET_COLUMNS, "requests_df")
    types = dict((f.name, f.dataType) for f in raw.schema.fields)
    out = []
    for name in REQUIRED_TICKET_COLUMNS + OPTIONAL_TICKET_COLUMNS:
        if name not in types:
            out.append(F.lit(None).cast(_OPTIONAL_TYPES[name]).alias(name))
        elif name in TICKET_TIMESTAMPS and isinstance(types[name], T.StringType):
            out.append(parse_utc_timestamp(F.col(name)).alias(name))
        elif name in TICKET_TIMESTAMPS and isinstance(types[name], (T.DateType, T.TimestampNTZType)):
            out.append(_utc_instant(F.col(name)).alias(name))
        elif name in TICKET_TIMESTAMPS and not isinstance(types[name], T.TimestampType):
            out.append(F.col(name).cast(T.TimestampType()).alias(name))
        elif name == "is_sla_breached" and not isinstance(types[name], T.BooleanType):
            out.append(F.col(name).cast(T.BooleanType()).alias(name))
        elif name in ("id", "requester_id", "assigned_to_id", "department_id") and not isinstance(
            types[name], T.StringType
        ):
            out.append(F.col(name).cast(T.StringType()).alias(name))
        else:
            out.append(F.col(name))
    if keep_extra:
        known = set(REQUIRED_TICKET_COLUMNS + OPTIONAL_TICKET_COLUMNS)
        out.extend(F.col(c) for c in raw.columns if c not in known)
    return raw.select(*out)


def outside(c: str | Column, domain: tuple[str, ...]) -> Column:
    """True when the value is null or not exactly one of ``domain``."""
    return ~F.coalesce(col(c).isin(*domain), F.lit(False))


# The ticket rules in the order they are checked, as (reason, condition).
def ticket_rules() -> list[tuple[str, Column]]:
    created, resolved = F.col("created_at"), F.col("resolved_at")
    return [
        ("invalid_category", outside("category", CATEGORIES)),
        ("invalid_priority", outside("priority", PRIORITIES)),
        ("invalid_status", outside("status", STATUSES)),
        ("null_in_required_field", reduce(
            lambda a, b: a | b,
            [F.col(c).isNull() for c in ("id", "requester_id", "created_at", "updated_at")],
        )),
        ("resolved_at_before_created_at", F.coalesce(resolved < created, F.lit(False))),
        ("first_response_at_before_created_at",
         F.coalesce(F.col("first_response_at") < created, F.lit(False))),
        ("closed_at_before_resolved_at", F.coalesce(F.col("closed_at") < resolved, F.lit(False))),
        ("resolved_status_missing_resolved_at",
         F.col("status").isin(*DONE_STATUSES) & resolved.isNull()),
        ("open_status_has_resolved_at", (F.col("status") == "OPEN") & resolved.isNotNull()),
    ]


def first_failing(rules: list[tuple[str, Column]]) -> Column:
    """The reason of the first rule that holds, or null."""
    expr = None
    for reason, cond in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def annotate_requests(conformed: DataFrame) -> DataFrame:
    """Add ``quarantine_reason``: the first ticket rule the row breaks, null when valid."""
    return conformed.withColumn("quarantine_reason", first_failing(ticket_rules()))


def split_annotated(annotated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a frame carrying ``quarantine_reason`` into (valid rows, quarantined rows)."""
    valid = annotated.filter(F.col("quarantine_reason").isNull()).drop("quarantine_reason")
    invalid = annotated.filter(F.col("quarantine_reason").isNotNull())
    return valid, invalid


def split_requests(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate tickets: (valid rows unchanged, quarantined rows plus ``quarantine_reason``)."""
    return split_annotated(annotate_requests(conform_requests(raw, keep_extra=True)))


def passes_ticket_rules() -> Column:
    """True exactly when no ticket rule holds, written as a conjunction of plain predicates.

    Equivalent to ``quarantine_reason IS NULL``, but in this form the domain checks and the
    not-null checks reach the Parquet scan as pushed filters.
    """
    created, resolved = F.col("created_at"), F.col("resolved_at")
    keep = [
        F.col("category").isin(*CATEGORIES), F.col("priority").isin(*PRIORITIES), F.col("status").isin(*STATUSES),
        F.col("id").isNotNull(), F.col("requester_id").isNotNull(), created.isNotNull(),
        F.col("updated_at").isNotNull(),
        ~F.coalesce(resolved < created, F.lit(False)),
        ~F.coalesce(F.col("first_response_at") < created, F.lit(False)),
        ~F.coalesce(F.col("closed_at") < resolved, F.lit(False)),
        ~(F.col("status").isin(*DONE_STATUSES) & resolved.isNull()),
        ~((F.col("status") == "OPEN") & resolved.isNotNull()),
    ]
    return reduce(lambda a, b: a & b, keep)


def valid_requests(raw: DataFrame) -> DataFrame:
    """Tickets passing every rule, conformed, with all their columns."""
    return conform_requests(raw, keep_extra=True).filter(passes_ticket_rules())


def request_warnings(valid: DataFrame) -> DataFrame:
    """Counts of three non-fatal problems among valid tickets, one row per warning.

    One global aggregate (partial counts per partition, one tiny final merge), then an unpivot.
    """
    handled = F.col("status").isin("ASSIGNED", "IN_PROGRESS", "RESOLVED", "CLOSED")
    late = (F.col("resolved_at") > F.col("sla_deadline")) & ~F.coalesce(F.col("is_sla_breached"), F.lit(False))
    counts = valid.agg(
        F.count_if(handled & F.col("assigned_to_id").isNull()).alias("non_open_without_assignee"),
        F.count_if(handled & F.col("department_id").isNull()).alias("non_open_without_department"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("resolved_late_unflagged"),
    )
    return counts.unpivot([], list(counts.columns), "warning", "ticket_count").select(
        "warning", F.col("ticket_count").cast("long")
    )


def policy_rules() -> list[tuple[str, Column]]:
    def bad_hours(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) <= 0)

    return [
        ("invalid_category", outside("category", CATEGORIES)),
        ("invalid_priority", outside("priority", PRIORITIES)),
        ("invalid_response_time_hours", bad_hours("response_time_hours")),
        ("invalid_resolution_time_hours", bad_hours("resolution_time_hours")),
    ]


def annotate_policies(raw: DataFrame) -> DataFrame:
    require_columns(raw, REQUIRED_POLICY_COLUMNS, "sla_policies_df")
    return raw.withColumn("quarantine_reason", first_failing(policy_rules()))


def split_policies(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate SLA policies: (valid rows, quarantined rows plus ``quarantine_reason``)."""
    return split_annotated(annotate_policies(raw))


def policy_pair_domain(spark) -> DataFrame:
    """All twelve (category, priority) pairs, as a literal 12-row frame."""
    rows = [(c, p) for c in CATEGORIES for p in PRIORITIES]
    return spark.createDataFrame(rows, "category string, priority string")


def missing_policy_pairs(valid_policies: DataFrame) -> DataFrame:
    """One row per expected (category, priority) pair: how many valid policies it has.

    The domain is a 12-row literal; the policy counts are grouped first, so the join is between
    two frames bounded by the domain size.
    """
    counts = valid_policies.groupBy("category", "priority").agg(F.count(F.lit(1)).alias("valid_policies"))
    domain = policy_pair_domain(valid_policies.sparkSession)
    return (
        domain.join(F.broadcast(counts), ["category", "priority"], "left")
        .select(
            "category", "priority",
            F.coalesce(F.col("valid_policies"), F.lit(0)).cast("long").alias("valid_policies"),
        )
        .withColumn("missing", F.col("valid_policies") == 0)
    )


def missing_pairs_message(pairs: DataFrame) -> str | None:
    """The data-set failure message for missing policy pairs, or None when none is missing.

    Reads at most twelve rows to the driver.
    """
    missing = sorted(
        f"{r['category']}/{r['priority']}"
        for r in pairs.filter("missing").select("category", "priority").collect()
    )
    if not missing:
        return None
    return "sla_policies is missing required category/priority combinations: " + ", ".join(missing)


def quarantine_dataset(raw: DataFrame, error: str) -> tuple[DataFrame, DataFrame]:
    """Reject every row of a data set that failed as a whole.

    Returns (an empty valid frame with the input's columns, every input row with
    ``quarantine_reason`` = dataset_validation_failed and ``validation_error`` = error).
    """
    invalid = raw.withColumns({
        "quarantine_reason": F.lit(DATASET_FAILED),
        "validation_error": F.lit(error),
    })
    return raw.limit(0), invalid


def split_or_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate a raw ticket extract row by row, or reject it whole when a column is missing.

    Returns (valid rows, quarantined rows). When a required column is absent, the valid side is
    empty and every row is quarantined as dataset_validation_failed with the error message in
    ``validation_error``; rows keep their other values, and repeated rows stay repeated.
    """
    error = missing_columns_message(raw, REQUIRED_TICKET_COLUMNS, "requests_df")
    if error is not None:
        return quarantine_dataset(raw, error)
    return split_requests(raw)


# Columns the operational store declares NOT NULL, per table.
NOT_NULL_COLUMNS = {
    "service_requests": ("title", "category", "priority", "status", "requester_id", "created_at", "updated_at",
                         "is_sla_breached"),
    "users": ("email", "name", "role", "is_active", "created_at"),
    "departments": ("name",),
    "sla_policies": ("category", "priority", "response_time_hours", "resolution_time_hours"),
}
# Maximum text lengths the operational store declares, per table and column.
MAX_LENGTHS = {
    "service_requests": (("title", 255), ("category", 20), ("priority", 10), ("status", 15)),
    "users": (("email", 255), ("name", 255), ("role", 20)),
    "departments": (("name", 100),),
    "sla_policies": (),
}


def _violations(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col("id").cast("string").alias("row_id"),
                     F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))


def _row_findings(df: DataFrame, table: str) -> DataFrame:
    """duplicate_key, not_null and too_long findings of one table, each once per id.

    Rows are grouped by id in one narrow pass that keeps a flag for every rule.
    """
    rules = {("not_null", "id"): F.col("id").isNull()}
    rules |= {("not_null", c): F.col(c).isNull() for c in NOT_NULL_COLUMNS[table] if c in df.columns}
    rules |= {("too_long", c): F.length(c) > n for c, n in MAX_LENGTHS[table] if c in df.columns}
    flags = {f"_{i}": F.bool_or(condition) for i, condition in enumerate(rules.values())}
    by_id = df.groupBy("id").agg(F.count(F.lit(1)).alias("_rows"), *[flag.alias(name) for name, flag in flags.items()])
    broken = {("duplicate_key", "id"): F.col("id").isNotNull() & (F.col("_rows") > 1)} | {
        rule: F.col(name) for rule, name in zip(rules, flags, strict=True)}
    found = F.array_compact(F.array(*[
        F.when(condition, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))
        for (rule, column), condition in broken.items()]))
    return by_id.select(F.lit(table).alias("table_name"), F.col("id").cast("string").alias("row_id"), F.inline(found))


# The references of each table: column and the table whose id it names.
REFERENCES = {
    "service_requests": (("requester_id", "users"), ("assigned_to_id", "users"), ("department_id", "departments")),
    "users": (("department_id", "departments"),),
}


def _missing_references(df: DataFrame, table: str, known: DataFrame) -> DataFrame:
    """missing_reference findings of one table; ``known`` holds (target, ref) of the existing rows.

    References are reduced to distinct ids before they are looked up, so a person or department that
    most rows name costs no more than others; only ids that do not exist are joined back to the rows.
    """
    refs = df.select("id", F.inline(F.array(*[
        F.struct(F.lit(column).alias("column_name"), F.lit(target).alias("target"), F.col(column).alias("ref"))
        for column, target in REFERENCES[table]]))).filter(F.col("ref").isNotNull())
    missing = refs.select("target", "ref").distinct().join(known, ["target", "ref"], "left_anti")
    return refs.join(missing, ["target", "ref"], "left_semi").select(
        F.lit(table).alias("table_name"), F.col("id").cast("string").alias("row_id"),
        F.lit("missing_reference").alias("rule"), "column_name")


def constraint_violations(requests: DataFrame, users: DataFrame, departments: DataFrame,
                          policies: DataFrame) -> DataFrame:
    """Rows breaking the store's key, uniqueness, reference, not-null and length rules.

    Keys and row rules are checked in one grouped pass per table, references by their distinct ids;
    every finding is reported once.
    """
    tables = {"service_requests": requests, "users": users, "departments": departments, "sla_policies": policies}
    by_id = reduce(DataFrame.unionByName, [_row_findings(df, name) for name, df in tables.items()])
    emails = users.filter(F.col("email").isNotNull()).groupBy("email").count().filter("count > 1").select("email")
    pairs = (policies.filter(F.col("category").isNotNull() & F.col("priority").isNotNull())
             .groupBy("category", "priority").count().filter("count > 1").select("category", "priority"))
    known = users.select(F.lit("users").alias("target"), F.col("id").alias("ref")).unionByName(
        departments.select(F.lit("departments").alias("target"), F.col("id").alias("ref")))
    others = reduce(DataFrame.unionByName, [
        _violations(users.join(emails, "email", "left_semi"), "users", "duplicate_unique", "email"),
        _violations(policies.join(pairs, ["category", "priority"], "left_semi"),
                    "sla_policies", "duplicate_unique", "category,priority"),
        *[_missing_references(tables[name], name, known) for name in REFERENCES],
    ])
    return by_id.unionByName(others.distinct())

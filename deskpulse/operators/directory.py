"""Users and departments: name lookups, profiles, label normalisation and idempotent loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.config import STANDARD_DEPARTMENTS
from deskpulse.functions.text import java_trim_col


def enrich_requests(requests: DataFrame, users: DataFrame, departments: DataFrame) -> DataFrame:
    """Add requester, agent and department names; tickets without a known requester drop out.

    Three equi-joins on unique keys; Spark picks broadcast or sort-merge per side from its size.
    """
    requester = users.select(F.col("id").alias("_rid"), F.col("name").alias("requester_name"))
    agent = users.select(F.col("id").alias("_aid"), F.col("name").alias("agent_name"))
    dept = departments.select(F.col("id").alias("_did"), F.col("name").alias("department_name"))
    return (
        requests.join(requester, F.col("requester_id") == F.col("_rid"), "inner")
        .join(agent, F.col("assigned_to_id") == F.col("_aid"), "left")
        .join(dept, F.col("department_id") == F.col("_did"), "left")
        .drop("_rid", "_aid", "_did")
    )


def active_user_directory(users: DataFrame, departments: DataFrame) -> DataFrame:
    """Enabled users with a display name and their department's name and category."""
    full_name = F.col("full_name") if "full_name" in users.columns else F.lit(None).cast("string")
    display = F.when(F.col("name").isNull() | (F.col("name") == ""), full_name).otherwise(F.col("name"))
    dept = departments.select(F.col("id").alias("_did"), F.col("name").alias("department_name"), "category")
    return (
        users.filter(F.col("is_active") == F.lit(True))
        .select("id", "email", "role", display.alias("display_name"), F.col("department_id").alias("_udid"))
        .join(dept, F.col("_udid") == F.col("_did"), "left")
        .select("id", "email", "role", "display_name", "department_name", "category")
    )


def user_profiles(users: DataFrame) -> DataFrame:
    """First and last name split at the first space of the trimmed name, initials and role label."""
    trimmed = java_trim_col(F.coalesce(F.col("name"), F.lit("")))
    staged = users.select("id", "role", trimmed.alias("_n")).withColumn("_sp", F.instr("_n", " "))
    split = staged.select(
        "id", "role",
        F.when(F.col("_sp") > 1, F.expr("substring(_n, 1, _sp - 1)")).otherwise(F.col("_n")).alias("first_name"),
        F.when(F.col("_sp") > 1, F.expr("substring(_n, _sp + 1)")).otherwise(F.lit("")).alias("last_name"),
    )
    return split.select(
        "id", "first_name", "last_name",
        F.coalesce(F.col("role"), F.lit("")).alias("role_label"),
        F.upper(F.concat(F.substring("first_name", 1, 1), F.substring("last_name", 1, 1))).alias("initials"),
    )


# Department labels users may type, each mapped (ignoring case) to its canonical name.
DEPARTMENT_LABELS = (("IT", "IT"), ("HR", "HR"), ("FACILITIES", "Facilities"))


def normalize_user_departments(users: DataFrame, departments: DataFrame) -> DataFrame:
    """Map each user's department label to IT, HR or Facilities with the department's id and
    category; unknown labels are rejected as invalid_department, null labels pass as nulls."""
    label = F.upper(F.col("department_name"))
    canonical = None
    for key, name in DEPARTMENT_LABELS:
        canonical = (F.when(label == key, F.lit(name)) if canonical is None
                     else canonical.when(label == key, F.lit(name)))
    # Several department rows could share a name ignoring case: keep the earliest one.
    dept = (
        departments.groupBy(F.lower("name").alias("_key"))
        .agg(F.min(F.struct(F.col("created_at").isNull(), "created_at", "id", "category")).alias("_d"))
        .select("_key", F.col("_d.id").alias("department_id"), F.col("_d.category").alias("category"))
    )
    mapped = users.select(F.col("id").alias("user_id"), "department_name", canonical.alias("normalized_label"))
    return (
        mapped.join(dept, F.lower("normalized_label") == F.col("_key"), "left")
        .select(
            "user_id", "normalized_label", "department_id", "category",
            F.when(F.col("department_name").isNotNull() & F.col("normalized_label").isNull(),
                   F.lit("invalid_department")).alias("reject_reason"),
        )
    )


def lookup_by_keys(keys: DataFrame, table: DataFrame, key: str, on: str = "id",
                   columns: tuple[str, ...] = (), ignore_case: bool = False) -> DataFrame:
    """Bulk lookup: each distinct key with ``found`` and the matching row's ``columns``.

    The table's key must be unique (for a case-insensitive key, unique ignoring case).
    """
    distinct = keys.select(key).distinct()
    probe = F.lower(F.col(key)) if ignore_case else F.col(key)
    target = table.select(
        (F.lower(F.col(on)) if ignore_case else F.col(on)).alias("_lk"), F.lit(True).alias("found"), *columns)
    return distinct.join(target, probe == F.col("_lk"), "left").select(
        key, F.coalesce("found", F.lit(False)).alias("found"), *columns)


def toggle_users(users: DataFrame, toggles: DataFrame) -> DataFrame:
    """Flip ``is_active`` once per toggle row: an odd count flips, an even count leaves it.

    Adds ``toggles`` (the count per user, 0 if none); toggles of unknown users are ignored.
    """
    counts = toggles.groupBy(F.col("user_id").alias("_tid")).agg(F.count(F.lit(1)).alias("toggles"))
    joined = users.join(counts, F.col("id") == F.col("_tid"), "left").drop("_tid")
    n = F.coalesce(F.col("toggles"), F.lit(0)).cast("long")
    return joined.withColumns({
        "toggles": n,
        "is_active": F.when(n % 2 == 1, ~F.col("is_active")).otherwise(F.col("is_active")),
    })


def insert_missing(existing: DataFrame, incoming: DataFrame, key: str, ignore_case: bool = False,
                   order: tuple[str, ...] = ("created_at", "id")) -> DataFrame:
    """Incoming rows whose key is in no existing row and first among incoming rows with it.

    An idempotent load: existing rows are never changed, and loading the same rows again
    inserts nothing. ``order`` (missing values last) decides which of several incoming rows
    with one key is kept; that choice is a grouped ``min``, reduced map-side, so a key repeated
    by a third of the incoming rows is not gathered in one task.
    """
    k = F.lower(F.col(key)) if ignore_case else F.col(key)
    known = existing.select(k.alias("_k")).distinct()
    rank_fields = []
    for i, c in enumerate(order):
        rank_fields += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    best = F.struct(*rank_fields, F.struct(*[F.col(c) for c in incoming.columns]).alias("row"))
    return (
        incoming.withColumn("_k", k).join(known, "_k", "left_anti")
        .groupBy("_k").agg(F.min(best).alias("_best")).select("_best.row.*")
    )


def standard_departments(spark) -> DataFrame:
    """The three standard departments as (name, category) rows."""
    return spark.createDataFrame(list(STANDARD_DEPARTMENTS), "name string, category string")


def new_standard_departments(departments: DataFrame) -> DataFrame:
    """Standard departments whose name, ignoring case, no department has yet, as department
    rows with a new id (white space is not trimmed)."""
    spark = departments.sparkSession
    incoming = standard_departments(spark).withColumns({
        "id": F.expr("uuid()"), "description": F.lit(None).cast("string"),
        "created_at": F.lit(None).cast("timestamp"),
    })
    return insert_missing(departments, incoming, "name", ignore_case=True, order=("name",))


def insert_missing_departments(departments: DataFrame) -> DataFrame:
    """Existing departments (inserted false) plus each standard one whose name, ignoring case,
    no department has yet (inserted true, with a new id)."""
    added = new_standard_departments(departments)
    return (
        departments.select("name", "category", F.lit(False).alias("inserted"))
        .unionByName(added.select("name", "category", F.lit(True).alias("inserted")))
    )

"""User directory operators on small inputs with awkward names and labels."""

from __future__ import annotations

from deskpulse.operators import directory
from helpers import departments, standard_departments, users


def test_user_profiles(spark):
    # made-up people, with the stray white space and accents real sign-up forms produce
    people = users(
        spark,
        dict(id="a", name="  Ada   Lovelace King\t", role="ADMIN"),
        dict(id="b", name="\tPlato\n", role=None),
        dict(id="c", name="", role="USER"),
        dict(id="d", name="ümit vimarlen", role="AGENT"),
        dict(id="e", name="Olzen\t Therminsa", role="AGENT"),
    )
    got = {r.id: (r.first_name, r.last_name, r.role_label, r.initials)
           for r in directory.user_profiles(people).collect()}
    assert got == {
        "a": ("Ada", "  Lovelace King", "ADMIN", "A "),
        "b": ("Plato", "", "", "P"),
        "c": ("", "", "USER", ""),
        "d": ("ümit", "vimarlen", "AGENT", "ÜV"),
        "e": ("Olzen\t", "Therminsa", "AGENT", "OT"),
    }


def test_normalize_user_departments(spark):
    people = users(spark, dict(id="a", department_name="it"), dict(id="b", department_name=" IT"),
                   dict(id="c", department_name="FACILITIES"), dict(id="d", department_name=None),
                   dict(id="e", department_name="Finance"), dict(id="f", department_name="hR"))
    got = {r.user_id: (r.normalized_label, r.department_id, r.category, r.reject_reason)
           for r in directory.normalize_user_departments(people, standard_departments(spark)).collect()}
    assert got == {
        "a": ("IT", "d-it", "IT_SUPPORT", None), "b": (None, None, None, "invalid_department"),
        "c": ("Facilities", "d-fac", "FACILITIES", None), "d": (None, None, None, None),
        "e": (None, None, None, "invalid_department"), "f": ("HR", "d-hr", "HR_REQUEST", None),
    }


def test_insert_missing_is_idempotent(spark):
    existing = users(spark, dict(id="a", email="ann@example.test"))
    incoming = users(spark, dict(id="b", email="ann@example.test"), dict(id="c", email="Ann@example.test"),
                     dict(id="d", email="dan@example.test", created_at="2024-02-01 00:00"),
                     dict(id="e", email="dan@example.test", created_at="2024-01-01 00:00"))
    fresh = directory.insert_missing(existing, incoming, "email")
    assert sorted(r.id for r in fresh.collect()) == ["c", "e"]
    again = directory.insert_missing(existing.unionByName(fresh), incoming, "email")
    assert again.count() == 0


def test_insert_missing_departments(spark):
    depts = departments(spark, ("x", "it", "IT_SUPPORT"), ("y", "Security", None))
    rows = directory.insert_missing_departments(depts).collect()
    added = sorted(r.name for r in rows if r.inserted)
    assert added == ["Facilities", "HR"] and len(rows) == 4


def test_enrich_and_directory(spark):
    people = users(spark, dict(id="u1", name="", full_name="Legacy Name"), dict(id="u2", name="Bo", is_active=False))
    rows = {r.id: r for r in directory.active_user_directory(people, standard_departments(spark)).collect()}
    assert set(rows) == {"u1"} and rows["u1"].display_name == "Legacy Name"


def test_lookup_by_keys(spark):
    keys = spark.createDataFrame([("A",), ("a",), ("z",), ("A",)], "k string")
    table = spark.createDataFrame([("a", "x")], "id string, v string")
    got = {r.k: (r.found, r.v) for r in directory.lookup_by_keys(keys, table, "k", "id", ("v",)).collect()}
    assert got == {"A": (False, None), "a": (True, "x"), "z": (False, None)}
    ci = {r.k: r.found for r in directory.lookup_by_keys(keys, table, "k", "id", ("v",), ignore_case=True).collect()}
    assert ci == {"A": True, "a": True, "z": False}

"""Text filters and paging at their limits."""

from pyspark.sql import functions as F

from deskpulse.functions.text import java_trim_col
from deskpulse.operators import search


def _users(spark):
    rows = [("1", "C:\\temp owner", "a@x", "USER"), ("2", "Ann", "ann@x", "AGENT"), ("3", "Jo ann", "jo@x", "USER"), ("4", "ends \\", "e@x", "USER")]
    return spark.createDataFrame(rows, "id string, name string, email string, role string").withColumn("created_at", F.lit(None).cast("timestamp"))


def test_backslashes_and_spaces_are_ordinary_text(spark):
    users = _users(spark)
    found = lambda q: sorted(r["id"] for r in search.search_users(users, q).collect())
    assert found("C:\\temp") == ["1"] and found("\\") == ["1", "4"]
    assert found(" ANN") == ["3"] and found("a_n") == ["2", "3"] and found("  ") == ["1", "2", "3", "4"]


def test_page_values_below_one_become_one(spark):
    rows = search.paginate(_users(spark).select("id"), [F.asc("id")], 0, 0).collect()
    assert [(r["id"], r["position"], r["total_pages"]) for r in rows] == [("1", 1, 4)]


def test_trim_removes_a_final_line_end_once_and_for_all(spark):
    text = spark.createDataFrame([("\t a b \r\n",), ("x\u2028",)], "t string").select(java_trim_col(F.col("t")).alias("t"))
    assert [r["t"] for r in text.collect()] == ["a b", "x\u2028"]

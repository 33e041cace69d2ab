"""Quality rules against plain Python."""

import collections
import re

from deskpulse.llm import rules

TEXTS = [
    None, "", " \n\t", "Too short.", "one two three four five six seven eight nine ten",
    "It is the first of the lines that we read.\nIt is not the last one.\n \nIt is the first of the lines that we read.",
    "a b c d e x a b c d e y b c d e x a b c d e", "w " * 5000, "The price of it is 5$ & more | less, #1 for all of us in the end.",
    "ALL! OF! IT! IS! LOUD! AND! NOT! FOR! THE! FAINT! OF! HEART!", "漢字 and ü words\x1ein the\x0b\x0cmiddle of a text that is long enough to be kept here 🤗."]


def measured(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = collections.Counter(windows)
    covered = {i + step for i, window in enumerate(windows) if seen[window] > 1 for step in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_python(spark):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate([*TEXTS, *TEXTS])], "doc_id long, text string, kept string")
    rows = {row["doc_id"]: row for row in rules.apply_rules(docs).collect()}
    assert len(rows) == 2 * len(TEXTS)
    for doc, text in enumerate([*TEXTS, *TEXTS]):
        row = rows[doc]
        found = measured(text)
        assert tuple(row)[1:6] == found
        assert row["base_failed"] == (found[0] < 10 or 100 * found[4] > 20 * found[0])
    assert [doc for doc in range(len(TEXTS)) if rows[doc]["kept"]] == [4, 10]
    assert rules.apply_rules(docs.limit(0)).count() == 0


def test_rules_run_without_python_workers_or_shuffles(spark):
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    plan = rules.apply_rules(docs)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)


def test_clean_documents_are_kept(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    judged = rules.judge_documents(spark, sf_mid).join(labels, "doc_id").where("not base_failed")
    right = judged.selectExpr("avg(int(kept = (quality = 1)))").first()[0]
    assert right > 0.98

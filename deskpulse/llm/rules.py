"""Quality rules: a table of thresholds, compiled into one Spark projection.

``THRESHOLDS`` bounds ratios of a text's measures, such as symbols a word or repeated lines a
line. Measures and table become column expressions, so rules run where the texts are read, without
a shuffle and without user functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE, SYMBOLS = r"[\x20\x09-\x0D]", r"[#*$%&|<>]"
#: Words in a window that must not return.
WINDOW = 5
#: The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as at be by for from have in is it not of on or that the this to was were with "
    "auf das dem den der des die ein eine es im in ist mit nicht sich und von zu "
    "au dans de des du en est et il la le les par pas pour que qui sur un une "
    "al como con de del el en es la las lo los más no para por que se su un una y").split()

#: Measure, what it is divided by, and the least and greatest ratio of a text that is kept.
THRESHOLDS: list[tuple[str, str | None, float | None, float | None]] = [
    ("n_words", None, 10, None),
    ("word_chars", "n_words", 2, 12),
    ("n_symbols", "n_words", None, 0.1),
    ("n_exclamations", "n_words", None, 0.2),
    ("n_stop_words", "n_words", 0.04, None),
    ("n_echo_words", "n_words", None, 0.3),
    ("n_repeat_words", "n_words", None, 0.2),
    ("n_dup_lines", "n_lines", None, 0.5),
    ("n_bullet_lines", "n_lines", None, 0.9),
    ("n_open_lines", "n_lines", None, 0.3),
]


def covered_words(marks: Column, window: int = WINDOW) -> Column:
    """Words covered by runs of ``window`` words whose mark stands twice or more in ``marks``."""
    order = F.array_sort(F.transform(marks, lambda mark, i: F.struct(mark.alias("mark"), i.alias("place"))))

    def covered(order: Column) -> Column:
        same = lambda a, b: F.coalesce(F.get(order, a)["mark"] == F.get(order, b)["mark"], F.lit(False))
        again = F.filter(F.transform(order, lambda run, i: F.when(same(i, i - 1) | same(i, i + 1), run["place"])), F.isnotnull)
        return F.aggregate(
            F.array_sort(again), F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
            lambda sofar, at: F.struct((sofar["words"] + F.least(F.lit(window), at + window - sofar["end"])).alias("words"), (at + window).alias("end")),
            lambda sofar: sofar["words"])

    return F.transform(F.array(order), lambda order: covered(order))[0]  # so that it is sorted once


def measure(docs: DataFrame) -> DataFrame:
    """Counts of every text beside its ``doc_id``; a null text counts as empty.

    Words are runs of characters other than ASCII white space; lines are those with a word. Runs
    of words are compared by 64-bit hashes, and only texts with equal ones are sorted to find where.
    Words, lines and hashes are columns of their own, so that each is worked out once.
    """
    text, words, marks, lines = map(F.col, ("text", "words", "marks", "lines"))
    # Words are bound by a lambda: a filter on the results may repeat their split, but never for each word.
    runs = lambda own: F.transform(F.sequence(F.lit(0), F.size(own) - WINDOW), lambda i: F.xxhash64(*[F.get(own, i + step) for step in range(WINDOW)]))
    echoes = lambda own: F.size(F.filter(own, lambda word, i: word == F.get(own, i - 1)))
    split = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.array_remove(F.split("text", WHITE + "+"), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    marked = split.withColumn("marks", F.when(F.size(words) > WINDOW, F.transform(F.array(words), runs)[0]).otherwise(F.array()))
    found = {
        "n_words": F.size(words),
        "word_chars": F.char_length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(F.size(marks) == F.size(F.array_distinct(marks)), 0).otherwise(covered_words(marks)),
        "n_lines": F.size(lines),
        "n_exclamations": F.regexp_count(text, F.lit("!")),
        "n_stop_words": F.size(F.filter(words, lambda word: F.lower(word).isin(STOP_WORDS))),
        "n_echo_words": F.transform(F.array(words), echoes)[0],
        "n_bullet_lines": F.size(F.filter(lines, lambda line: line.rlike(r"^\s*[-*•]"))),
        "n_open_lines": F.size(F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))),
    }
    return marked.select("doc_id", *[value.cast("long").alias(name) for name, value in found.items()])


def verdict(thresholds: list[tuple[str, str | None, float | None, float | None]] = THRESHOLDS) -> Column:
    """Whether a row's measures keep to every threshold.

    A ratio is compared as a product, so nothing is divided by 0; a least count is rounded down.
    """
    kept = F.lit(True)
    for name, per, least, most in thresholds:
        whole = F.col(per) if per else F.lit(1)
        if least is not None:
            kept &= F.col(name) >= F.floor(whole * least)
        if most is not None:
            kept &= F.col(name) <= whole * most
    return kept


def apply_rules(docs: DataFrame) -> DataFrame:
    """Measures of every document and whether it is kept.

    ``base_failed`` marks texts under ten words, or with over a fifth of their words in repeated
    runs. Null, empty and white texts fail so; repeated rows are judged alike; columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    found = measure(docs)
    return found.select(*found.columns[:6], failed.alias("base_failed"), (~failed & verdict()).alias("kept"), *found.columns[6:])


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the quality rules to the documents table."""
    return apply_rules(spark.read.parquet(f"{sf_dir}/documents.parquet"))

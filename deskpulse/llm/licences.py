"""Licence statements in texts, recognised sentence by sentence.

A text is cut into sentences, which are normalised: lower case, with one space for anything but
letters, digits and ``.+-``, and "version" for "v.". Every known phrase in a sentence gives its
identifier. The document's identifiers, in order, are then matched against licence rules; longer rules come
first and use up what they match. All of this is one projection of SQL functions, without a
shuffle.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_GNU = {"GPL": "general public", "LGPL": "lesser general public", "AGPL": "affero general public"}
_CC = ["by-nc-nd", "by-nc-sa", "by-nc", "by-nd", "by-sa", "by"]


def _phrases() -> list[tuple[str, str]]:
    """Identifier and phrase of the known statements; where several begin, the longest counts."""
    found = []
    for short, name in _GNU.items():
        title, low = f"gnu {name} license", short.lower()
        for version, written in (("2.1", "2.1"), ("2", "2"), ("2", "2.0"), ("3", "3"), ("3", "3.0")):
            for phrase in (f"{title} version {written}", f"version {written} of the {title}", f"{low}v{written}", f"{low}-{written}", f"{low} version {written}"):
                found.append((f"{short}-{version}", phrase))
        found.append((short, title))
    for kind in _CC:
        for version in ("4.0", "3.0"):
            found.append((f"CC-{kind.upper()}-{version}", f"cc {kind} {version}"))
            found.append((f"CC-{kind.upper()}-{version}", f"cc-{kind}-{version}"))
    return found + [
        ("CC0", "cc0"),
        ("Apache-2", "apache license version 2.0"),
        ("Apache-2", "apache-2.0"),
        ("Apache-comply", "you may not use this file except in compliance with the license"),
        ("Apache-copy", "you may obtain a copy of the license at"),
        ("Apache-as-is", "distributed under the license is distributed on an as is basis"),
        ("MIT", "mit license"),
        ("MIT-grant", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
        ("MIT-notice", "permission notice shall be included in all copies or substantial portions of the software"),
        ("MIT-as-is", "the software is provided as is without warranty of any kind"),
        ("ISC-grant", "permission to use copy modify and or distribute this software for any purpose"),
        ("BSD", "bsd license"),
        ("BSD-3", "bsd-3-clause"),
        ("BSD-2", "bsd-2-clause"),
        ("BSD-grant", "redistribution and use in source and binary forms with or without modification are permitted"),
        ("BSD-source", "redistributions of source code must retain the above copyright notice"),
        ("BSD-binary", "redistributions in binary form must reproduce the above copyright notice"),
        ("BSD-endorse", "may be used to endorse or promote products derived from this software without specific prior written permission"),
        ("MPL-2", "mozilla public license version 2.0"),
        ("MPL-2", "mpl-2.0"),
        ("public-domain", "released into the public domain"),
        ("rights-reserved", "all rights reserved"),
    ]


def _rules() -> list[tuple[str, str]]:
    """Licence and its sequence of identifiers, in the order in which rules are tried."""
    single = dict.fromkeys(name for name, _ in _phrases() if not name.startswith(("Apache-", "MIT-", "BSD-", "ISC-")))
    return [
        ("Apache-2.0", "Apache-2 Apache-comply Apache-copy Apache-as-is"),
        ("Apache-2.0", "Apache-2 Apache-comply Apache-copy"),
        ("MIT", "MIT MIT-grant MIT-notice MIT-as-is"),
        ("MIT", "MIT-grant MIT-notice MIT-as-is"),
        ("BSD-3-Clause", "BSD-grant BSD-source BSD-binary BSD-endorse"),
        ("BSD-2-Clause", "BSD-grant BSD-source BSD-binary"),
        ("BSD-3-Clause", "BSD-3"),
        ("BSD-2-Clause", "BSD-2"),
        ("ISC", "ISC-grant MIT-as-is"),
        ("ISC", "ISC-grant"),
        ("Apache-2.0", "Apache-2"),
        *[("MPL-2.0" if name == "MPL-2" else name, name) for name in single],
    ]


#: Every phrase holds one of these, so other documents need no closer look. They have no spaces, which texts write in many ways.
CUES = ("licen", "gpl", "4.0", "3.0", "cc0", "apache-", "mpl-", "software", "redistribution", "bsd-", "domain", "reserved")


def licence_sentences(lower: Column) -> Column:
    """Identifiers of the known statements of a text in lower case, in order."""
    names = {phrase: name for name, phrase in _phrases()}
    known = "|".join(re.escape(phrase) for phrase in sorted(names, key=len, reverse=True))
    # Capitals cannot be in the text, so they mark where a sentence ends.
    plain = F.regexp_replace(lower, r"(?<!\bv)[.!?;:]+(?=\s|$)|\n\s*\n", " END ")
    plain = F.concat(F.lit(" "), F.regexp_replace(plain, "[^a-zA-Z0-9.+-]+", " "), F.lit(" "))
    plain = F.regexp_replace(plain, r" v\.? ?(?=[0-9])", " version ")
    found = F.regexp_extract_all(plain, F.lit(rf"(?<= )({known})(?:-or-later|-only)?(?=[.+-]* )"), F.lit(1))
    named = F.transform(found, lambda phrase: F.element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), phrase))
    return F.when(reduce(or_, [F.contains(lower, F.lit(cue)) for cue in CUES]), named).otherwise(F.array().cast("array<string>"))


def scan(docs: DataFrame) -> DataFrame:
    """Per document: ``sentences`` recognised, by identifier, ``licences`` they make up, and the ``unmatched`` rest.

    A null or empty text has none. A licence stated repeatedly is named once. Columns of ``docs``
    other than ``doc_id`` and ``text`` are ignored; repeated rows give repeated results.
    """
    spaced = lambda names: F.concat(F.lit(" "), F.array_join(names, "  "), F.lit(" "))
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(" " + "  ".join(ids.split()) + " ").alias("ids")) for name, ids in _rules()])
    start = F.struct(spaced(F.col("sentences")).alias("left"), F.array().cast("array<string>").alias("licences"))

    def apply(state: Column, rule: Column) -> Column:
        fits = F.contains(state["left"], rule["ids"])
        return F.struct(
            F.when(fits, F.replace(state["left"], rule["ids"], F.lit(" | "))).otherwise(state["left"]).alias("left"),
            F.when(fits, F.array_union(state["licences"], F.array(rule["name"]))).otherwise(state["licences"]).alias("licences"))

    found = docs.select("doc_id", F.lower(F.coalesce("text", F.lit(""))).alias("lower"))
    found = found.select("doc_id", licence_sentences(F.col("lower")).alias("sentences"))
    found = found.withColumn("matched", F.when(F.size("sentences") > 0, F.aggregate(rules, start, apply)))
    rest = F.filter(F.split(F.trim("matched.left"), " +"), lambda x: ~x.isin("|", ""))
    none = F.array().cast("array<string>")
    return found.select("doc_id", "sentences", F.coalesce("matched.licences", none).alias("licences"), F.coalesce(rest, none).alias("unmatched"))


def scan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named in the documents table."""
    return scan(spark.read.parquet(f"{sf_dir}/documents.parquet"))

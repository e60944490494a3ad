"""Licence notices in texts.

A list of signature rules, most telling first, is matched against a text's
words.  A text is only looked at if it has the start of some rule's keyword,
and a rule is only tried if its own keyword occurs.  Where detections overlap, one
that lies inside another is dropped: "GNU General Public License, version 3"
is not also an unversioned licence.  Of two rules that match the same words
the earlier one wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varlake.llm.common import text_of
from varlake.llm.spans import matches

# Characters between words: ASCII other than letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that are always reported, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
PHRASE_SCORE = 0.5

# Licences with versions: label, keyword (whole words, the last may go on), names as regular expressions, versions.
VERSIONED = [
    ("agpl", "affero", r"(?:gnu )?affero general public licen[sc]e", "3.0 1.0"),
    ("agpl", "agpl", r"(?:gnu )?agpl", "3.0 1.0"),
    ("lgpl", "general public", r"(?:gnu )?(?:lesser|library) general public licen[sc]e", "2.0 2.1 3.0"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", "2.0 2.1 3.0"),
    ("gpl", "general public", r"(?:gnu )?general public licen[sc]e", "1.0 2.0 3.0"),
    ("gpl", "gpl", r"(?:gnu )?gpl", "1.0 2.0 3.0"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[sc]e", "1.1 1.2 1.3"),
    ("apache", "apache", r"apache(?: software)?(?: licen[sc]e)?", "1.0 1.1 2.0"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e", "1.0 1.1 2.0"),
    ("mpl", "mpl", r"mpl", "1.0 1.1 2.0"),
    ("epl", "eclipse", r"eclipse public licen[sc]e", "1.0 2.0"),
    ("cddl", "common development", r"common development and distribution licen[sc]e", "1.0 1.1"),
    ("cpl", "common public", r"common public licen[sc]e", "1.0"),
    ("eupl", "european union", r"european union public licen[sc]e", "1.0 1.1 1.2"),
    ("osl", "open software", r"open software licen[sc]e", "1.0 2.0 2.1 3.0"),
    ("afl", "academic free", r"academic free licen[sc]e", "1.1 1.2 2.0 2.1 3.0"),
    ("artistic", "artistic licen", r"artistic licen[sc]e", "1.0 2.0"),
    ("bsl", "boost", r"boost software licen[sc]e", "1.0"),
    ("busl", "business source", r"business source licen[sc]e", "1.1"),
    ("odc-by", "open data", r"open data commons attribution licen[sc]e", "1.0"),
    ("odbl", "open database", r"open database licen[sc]e", "1.0"),
    ("ofl", "open font", r"(?:sil )?open font licen[sc]e", "1.0 1.1"),
    ("lppl", "latex project", r"latex project public licen[sc]e", "1.0 1.1 1.2 1.3"),
    ("zpl", "zope", r"zope public licen[sc]e", "1.1 2.0 2.1"),
    ("psf", "python software", r"python software foundation licen[sc]e", "2.0"),
]

# Creative Commons terms, spelled out or as letters; they come in the same versions.
COMMONS_VERSIONS = "1.0 2.0 2.5 3.0 4.0"
COMMONS = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nd": "attribution no ?deriv(?:ative)?s?",
    "by-nc": "attribution non ?commercial",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?",
}

# Licences known by one wording: label, keyword, pattern.
SINGLE = [
    ("mit", "mit licen", r"(?:the )?mit licen[sc]e"),
    ("mit", "permission is", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("bsd-4-clause", "bsd", r"(?:original|old|4 clause) bsd(?: licen[sc]e)?|bsd 4 clause"),
    ("bsd-3-clause", "bsd", r"(?:new|revised|modified|3 clause) bsd(?: licen[sc]e)?|bsd 3 clause"),
    ("bsd-2-clause", "bsd", r"(?:simplified|freebsd|2 clause) bsd(?: licen[sc]e)?|bsd 2 clause"),
    ("bsd", "bsd", r"bsd(?: style)? licen[sc]e"),
    ("bsd", "redistribution and", r"redistribution and use in source and binary forms with or without modification"),
    ("isc", "isc licen", r"isc licen[sc]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("unlicense", "unlicense", r"the unlicense"),
    ("public-domain", "public domain", r"(?:released|dedicated|placed) (?:in|in ?to|to) the public domain"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("proprietary", "confidential", r"(?:proprietary and confidential|confidential and proprietary)"),
    ("copyright", "copyright", r"copyright (?:c )?(?:19|20)[0-9]{2}"),
]


def version_pattern(version: str) -> str:
    """``2.0`` as words: ``2``, ``v2`` or ``2 0``; ``2.1`` needs both numbers.

    The usual notice names the publisher between licence and version.
    """
    major, minor = version.split(".")
    return rf"(?: licen[sc]e)?(?: as published by the free software foundation(?: inc)?(?: either)?)?(?: version)? ?v? ?{major}" + (r"(?: 0)?(?! [1-9](?: |$))" if minor == "0" else f" {minor}")


def rules() -> list[tuple[str, str, str, float]]:
    """Label, keyword, pattern and score of every rule, in order of priority."""
    exact, general = [], []
    for label, keyword, name, versions in VERSIONED:
        for v in versions.split():
            exact.append((f"{label}-{v}-or-later", keyword, name + version_pattern(v) + r"(?: of the licen[sc]e)? or (?:at your option )?(?:any )?later(?: version)?", 1.0))
            exact.append((f"{label}-{v}", keyword, name + version_pattern(v), 1.0))
        general.append((label, keyword, name + ("" if "licen" in name else " licen[sc]e"), 0.8))
    for terms, spelled in COMMONS.items():
        letters = terms.replace("-", " ")
        for v in COMMONS_VERSIONS.split():
            number = v.replace(".", " ")
            exact.append((f"cc-{terms}-{v}", "cc by", f"cc {letters} {number}", 1.0))
            exact.append((f"cc-{terms}-{v}", "creative commons", f"creative commons {spelled} {number}", 1.0))
        general.append((f"cc-{terms}", "cc by", f"cc {letters}", 0.8))
        general.append((f"cc-{terms}", "creative commons", f"creative commons {spelled}", 0.8))
    return exact + [(label, keyword, pattern, 0.9) for label, keyword, pattern in SINGLE] + general


def plain_words(text: Column) -> Column:
    """The words of a text with one blank between them."""
    return F.trim(F.regexp_replace(text, BETWEEN, " "))


def whole_words(pattern: str) -> str:
    return rf"(?<![^ ])(?:{pattern})(?![^ ])"


def words_before(plain: Column, start: Column) -> Column:
    before = F.substring(plain, F.lit(1), start)
    return (F.length(before) - F.length(F.replace(before, F.lit(" "), F.lit("")))).cast("bigint")


def detected(plain: Column) -> Column:
    """Labels and scores of the detections that lie in no other."""
    listed = [
        F.struct(F.lit(i).alias("rank"), F.lit(label).alias("label"), F.lit(f" {k}").alias("keyword"), F.lit(whole_words(p)).alias("pattern"), F.lit(s).alias("score"))
        for i, (label, k, p, s) in enumerate(rules())
    ]
    lower = F.lower(plain)
    padded = F.concat(F.lit(" "), lower)
    possible = F.filter(F.array(*listed), lambda r: F.contains(padded, r["keyword"]))

    def hits(rule: Column) -> Column:
        return F.transform(
            matches(lower, rule["pattern"]),
            lambda m: F.struct(m["start"].alias("start"), (-m["end"]).alias("back"), rule["rank"].alias("rank"), rule["label"].alias("label"), rule["score"].alias("score")),
        )

    # In order of start, longest first, a detection lies in an earlier one if
    # it doesn't end later than all of them.
    ordered = F.array_sort(F.flatten(F.transform(possible, hits)))
    none = F.array().cast("array<struct<label:string,score:double>>")

    def sweep(seen: Column, hit: Column) -> Column:
        new = -hit["back"] > seen["end"]
        kept = F.array_union(seen["kept"], F.array(F.struct(hit["label"], hit["score"])))
        return F.struct(F.greatest(seen["end"], -hit["back"]).alias("end"), F.when(new, kept).otherwise(seen["kept"]).alias("kept"))

    return F.aggregate(ordered, F.struct(F.lit(0).alias("end"), none.alias("kept")), sweep)["kept"]


def license_notices(docs: DataFrame) -> DataFrame:
    """Licence labels of each document.

    One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_base`` (places
    of the phrases that are always reported), ``first_word`` and ``last_word``
    (the smallest and largest word such a place starts at, counted from 0, or
    null), ``base_labels``, ``labels`` and ``score``, the confidence of the
    surest label.  A null or empty text has no words and scores 0.
    """
    keywords = sorted({k for _, k, _, _ in rules()} | {"all rights"})
    rows = (
        docs.select("doc_id", plain_words(text_of()).alias("_plain"))
        .withColumn("_gate", F.col("_plain").rlike(f"(?i)(?<![^ ])(?:{'|'.join(keywords)})"))
        .withColumn("_length", F.length("_plain"))
    )
    plain = F.col("_plain")
    places = {label: F.transform(matches(plain, f"(?i){whole_words(phrase)}"), lambda m: m["start"]) for phrase, label in PHRASES.items()}
    nowhere = F.array().cast("array<int>")
    found = rows.withColumns({f"_{k}": F.when(F.col("_gate"), v).otherwise(nowhere) for k, v in places.items()}).withColumn(
        "_detected", F.when(F.col("_gate"), detected(plain)).otherwise(F.array().cast("array<struct<label:string,score:double>>"))
    )
    every = F.concat(*[F.col(f"_{k}") for k in places])
    base = F.array_compact(F.array(*[F.when(F.size(f"_{k}") > 0, F.lit(k)) for k in places]))
    labels = F.array_union(base, F.transform("_detected", lambda d: d["label"]))
    sure = F.array_max(F.transform("_detected", lambda d: d["score"]))
    return found.select(
        "doc_id",
        F.when(F.col("_length") == 0, 0).otherwise(words_before(plain, F.col("_length")) + 1).cast("bigint").alias("n_words"),
        F.size(every).cast("bigint").alias("n_base"),
        words_before(plain, F.array_min(every)).alias("first_word"),
        words_before(plain, F.array_max(every)).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.greatest(F.coalesce(sure, F.lit(0.0)), F.when(F.size(base) > 0, PHRASE_SCORE).otherwise(0.0)).alias("score"),
    )

"""Licences by canonical digest: equal wording is one hash lookup, whatever its layout.

A text is put into canonical form: small letters, no copyright lines, one
spelling of words that licences spell in several ways, no punctuation, single
spaces.  The digest of the entire text, of each paragraph and of each entire
line is joined with the digests of known licence texts and notices.
"""

from __future__ import annotations

import csv
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsieve.llm.expressions import bind

#: Spellings that licence texts use alike, each with the form that stands for both.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "authorisation": "authorization", "authorised": "authorized",
    "favour": "favor", "fulfil": "fulfill", "initialise": "initialize", "licence": "license", "licenced": "licensed",
    "merchantibility": "merchantability", "non commercial": "noncommercial", "non infringement": "noninfringement",
    "organisation": "organization", "sub license": "sublicense", "utilisation": "utilization", "v 2 0": "version 2 0",
}
#: Beginnings of what a line may say after its copyright statement.
_AFTER_COPYRIGHT = (r"(?:licen[sc]ed|released|distributed|available|published)\s+under\b|permission (?:is hereby|to use)\b|redistribution and use\b"
                    r"|this (?:work|project|program|library|file|software|source code|source code form) is\b|spdx-license-identifier")
_COPYRIGHT = (r"(?m)^[^\p{L}\p{N}\n]*(?:copyright|\(c\)|\x{A9})(?:[\x20\t]*(?:\(c\)|\x{A9}|[0-9])|[\x20\t]*$)"
              rf".*?(?:$|(?=\b(?:{_AFTER_COPYRIGHT})))"
              r"|^[^\p{L}\p{N}\n]*all rights reserved\W*$")
_SPDX = "SPDX-License-Identifier:"
_TERMS_END = "END OF TERMS AND CONDITIONS"
#: Headings that short licence texts often have.
TITLES = {
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"), "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License"), "ISC": ("ISC License", "The ISC License"),
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"), "Zlib": ("zlib License", "The zlib License"),
}


def _respell(plain: Column) -> Column:
    """One spelling for each word; words stand between single spaces."""
    for spelling, one in SPELLINGS.items():
        plain = F.replace(plain, F.lit(f" {spelling} "), F.lit(f" {one} "))
    return plain


def canonical_lines(text: Column) -> Column:
    """Canonical wording of each line; lines without letters and digits stay as empty strings."""
    small = F.lower(text)
    stated = small.contains("copyright") | small.contains("(c)") | small.contains("\u00a9") | small.contains("all rights reserved")
    kept = F.when(stated, F.regexp_replace(small, _COPYRIGHT, "")).otherwise(small)
    kept = F.when(small.contains(_SPDX.lower()), F.regexp_replace(kept, r"(?<=[0-9])\+", " or later ")).otherwise(kept)
    plain = F.replace(F.regexp_replace(kept, r"[^\p{L}\p{N}\n]+", " "), F.lit("\n"), F.lit(" \n "))
    return F.transform(F.split(_respell(F.concat(F.lit(" "), plain, F.lit(" "))), "\n"), lambda line: F.trim(line))


def canonical_text(lines: Column) -> Column:
    """Canonical wording of a whole text from that of its lines; words may be spelled across a line's end."""
    return F.trim(_respell(F.concat(F.lit(" "), F.array_join(F.array_remove(lines, ""), " "), F.lit(" "))))


def known_licenses(spark: SparkSession) -> DataFrame:
    """Bundled licence texts, with and without headings and appendices, notices and SPDX lines as ``(license, text)``."""
    folder = resources.files(__package__) / "license_texts"
    rows = [tuple(r) for r in csv.reader(folder.joinpath("notices.tsv").read_text("utf-8").splitlines(), delimiter="\t", quoting=csv.QUOTE_NONE)]
    rows += [(name, f"{_SPDX} {name}") for name in folder.joinpath("spdx_ids.txt").read_text("utf-8").split()]
    rows += [(name, f"{_SPDX} {name.removesuffix('-only')}") for name, _ in rows if name.endswith("-only")]
    for file in folder.iterdir():
        if file.name.endswith(".txt") and file.name != "spdx_ids.txt":
            name, text = file.name.removesuffix(".txt").partition("~")[0], file.read_text("utf-8")
            terms, end, _ = text.partition(_TERMS_END)
            rows += [(name, text), *((name, f"{title}\n\n{text}") for title in TITLES.get(name, ())), *([(name, terms), (name, terms + end)] if end else [])]
    return spark.createDataFrame(sorted(set(rows)), "license string, text string")


def _paragraphs(lines: Column) -> Column:
    """Paragraphs of several lines, unless one is the whole text, each with the number of its first line."""
    def blank(i: Column) -> Column:
        return F.coalesce(F.get(lines, i), F.lit("")) == ""

    places = F.sequence(F.lit(0), F.size(lines) - 1)
    starts = F.filter(places, lambda i: ~blank(i) & (blank(i - 1) | (i == 0)))
    ends = F.filter(places, lambda i: ~blank(i) & blank(i + 1))
    # A lambda computes all that it names anew for each element, so what concerns the whole text stays outside.
    several = bind(F.arrays_zip(starts.alias("first"), ends.alias("last")), lambda all_of_them: F.when(
        F.size(all_of_them) > 1, F.filter(all_of_them, lambda p: p["last"] > p["first"])).otherwise(F.slice(all_of_them, F.lit(1), F.lit(0))))
    return F.transform(several, lambda p: _place("paragraph", p["first"] + 1, F.array(canonical_text(F.slice(lines, p["first"] + 1, p["last"] - p["first"] + 1)))))


def _place(scope: str, line: Column, wordings: Column) -> Column:
    return F.struct(F.lit(scope).alias("scope"), line.cast("int").alias("line"), wordings.alias("wordings"))


def _spdx_parts(wording: Column) -> Column:
    """The licences of an SPDX expression as a line each; any other wording as it is."""
    tag = "spdx license identifier "
    parts = F.split(F.substring(wording, len(tag) + 1, 1 << 30), r" (?:or(?! later)|and|with) ")
    return F.when(wording.startswith(tag), F.transform(parts, lambda part: F.concat(F.lit(tag), part))).otherwise(F.array(wording))


def scan_licenses(docs: DataFrame, known: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licences that entire texts, paragraphs or lines state.

    Returns ``(doc_id, license, scope, line)``, one row per finding: ``scope``
    is ``text`` with line 0 where the whole text is a known licence, and
    ``line`` with the line's number from 1 for a line of a longer text, and
    ``paragraph`` with its first line's number for several lines between empty
    ones.  Each licence of an SPDX expression has its own row.  Texts without a licence have no
    row; nor have null and empty ones.  Repeated rows are reported each.
    ``known`` has columns ``license`` and ``text``; where two entries have the
    same canonical wording, the first name in order stands for both.
    """
    known = known if known is not None else known_licenses(docs.sparkSession)
    digests = (known.select("license", canonical_text(canonical_lines(F.col("text"))).alias("wording")).where("wording <> ''")
               .groupBy(F.sha2("wording", 256).alias("digest")).agg(F.min("license").alias("license")))
    lines = F.col("lines")
    whole = F.array(_place("text", F.lit(0), F.array(canonical_text(lines))))
    single = F.transform(lines, lambda line, i: _place("line", i + 1, _spdx_parts(line)))
    only = F.array(_place("text", F.lit(0), _spdx_parts(lines[0])))
    worded = (docs.select(F.col(id_column).alias("doc_id"), canonical_lines(F.col(text_column)).alias("lines"))
              .select("doc_id", F.explode(F.when(F.size(lines) > 1, F.concat(whole, _paragraphs(lines), single)).otherwise(only)).alias("place"))
              .select("doc_id", "place.scope", "place.line", F.explode("place.wordings").alias("wording")).where("wording <> ''"))
    return (worded.select("doc_id", "scope", "line", F.sha2("wording", 256).alias("digest")).join(digests, "digest")
            .select("doc_id", "license", "scope", "line"))

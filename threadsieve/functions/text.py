"""Character rules of the analyser, as Spark column expressions.

Word characters are the digits, '_', a-z and а-я.  Text is lower-cased, 'ё'
folds to 'е', and '-' and the soft hyphen vanish before splitting; every other
character (accented Latin letters included) separates words.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CLASS = "0-9_a-zа-я"
TOKEN_PATTERN = f"[{WORD_CLASS}]+"
# Characters dropped from words rather than splitting them: hyphen and soft hyphen.
IGNORED_CHARS = "-\u00ad"

# Control characters, which separate words: one marks found phrases, the other stands in for it where a text holds it.
_MARK, _UNMARKED = "\x01", "\x02"

# Characters of the search form that act as query operators and become spaces.
QUERY_OPERATOR_CHARS = "\\@~/()|\"!&'^$=+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_text(col) -> Column:
    """Lower-case, fold 'ё' to 'е', drop hyphens and soft hyphens."""
    # Spark's translate makes a string of every character; replace copies only texts that hold the one it looks for.
    text = F.replace(F.lower(_col(col)), F.lit("ё"), F.lit("е"))
    for char in IGNORED_CHARS:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def token_array(col) -> Column:
    """The tokens of a text in order; NULL or empty text gives an empty array."""
    return F.coalesce(F.regexp_extract_all(fold_text(col), F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))


def normalize_query(col) -> Column:
    """Search-form normalisation: trim, lower-case, operators to spaces, trim, drop hyphens."""
    c = F.lower(F.trim(_col(col)))
    c = F.translate(c, QUERY_OPERATOR_CHARS, " " * len(QUERY_OPERATOR_CHARS))
    return F.replace(F.trim(c), F.lit("-"), F.lit(""))


def _pattern_text(text: str) -> str:
    """A pattern for literal text in which a space stands for a run of spaces."""
    return "".join(" +" if ch == " " else "\\" + ch if ch in r"\^$.|?*+()[]{}&-~#" else ch for ch in text)


def _phrase_pattern(phrases: list[str]) -> str:
    """A pattern for any of the phrases, the longest first; equal beginnings are written and tried once."""
    by_letter = defaultdict(list)
    for phrase in phrases:
        if phrase:
            by_letter[phrase[0]].append(phrase)
    branches = []
    for group in by_letter.values():
        start = os.path.commonprefix(group)
        rest = [phrase[len(start):] for phrase in group]
        branches.append(_pattern_text(start) + (_phrase_pattern(rest) + "?" * ("" in rest) if any(rest) else ""))
    return "(?:" + "|".join(branches) + ")"


def exceptions_expression(col, exceptions) -> Column:
    """Replace listed words or phrases by their keyword before tokenising.

    Occurrences must be bounded by non-word characters or the text's ends; the
    longest phrase wins, matches run left to right without overlap, case is
    ignored and a space in a phrase matches a run of spaces.  All phrases form
    one pattern that branches letter by letter, so a text is searched once
    however many there are; each match is then looked up in a map.
    """
    keywords = {" ".join(src.lower().split()): dst.lower() for src, dst in dict(exceptions).items() if src.strip()}
    if not keywords:
        return _col(col)
    pattern = f"(?iu)(?<![{WORD_CLASS}ё]){_phrase_pattern(sorted(keywords))}(?![{WORD_CLASS}ё])"
    known = F.from_json(F.lit(json.dumps(keywords)), "map<string,string>")

    def keyword(phrase: Column) -> Column:
        return F.coalesce(F.element_at(known, F.regexp_replace(F.lower(phrase), " +", " ")), F.lit(""))
    # Each match is put between two marks in one search; split at the marks, every second piece is a match.
    marked = F.regexp_replace(F.replace(_col(col), F.lit(_MARK), F.lit(_UNMARKED)), pattern, f"{_MARK}$0{_MARK}")
    pieces = F.transform(F.split(marked, _MARK), lambda piece, i: F.when(i % 2 == 1, keyword(piece)).otherwise(piece))
    return F.array_join(pieces, "")

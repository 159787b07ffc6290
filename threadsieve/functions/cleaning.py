"""Markup clean-up rules applied to message bodies before indexing.

Literal rules run first, then pattern rules, each deleting what it matches so
that the neighbouring characters join.  Rules are plain data: a clean-up is a
``CleaningRules`` value, folded into one Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Literal strings deleted, in this order: two smilies, a "meh" face, then every hyphen.
DEFAULT_LITERALS = (";)", "B)", "-_-", "-")

# Quote blocks with their content: non-greedy, across lines, any case.
QUOTE_PATTERN = r"(?is)\[quote(=.*?)?\].*?\[/quote\]"

# Markup tags that may carry "=value"; opening and closing forms are removed, inner text stays.
VALUE_TAGS = ("list", "color", "size", "email", "url", "thread", "post", "img", "video")
# Markup tags without a value.
PLAIN_TAGS = ("b", "i", "u", "s", "left", "center", "code", "right", "highlight", "noparse",
              "sub", "sup", "attach", "qr")
OPEN_TAG_PATTERN = r"(?id)\[(" + "|".join(VALUE_TAGS) + r")(=.*?)?\]"
CLOSE_TAG_PATTERN = r"(?id)\[/(" + "|".join(VALUE_TAGS) + r")\]"
PLAIN_TAG_PATTERN = r"(?id)\[/?(" + "|".join(PLAIN_TAGS) + r")\]"

# Smiley codes after a colon: named codes closed by a colon, then the short faces.
SMILEY_NAMES = ("mellow", "lol", "rolleyes", "wub", "unsure", "wacko", "blink", "excl", "devil",
                "innocent", "bash", "angry", "ninja", "blush", "bleh", "coffee", "megalol", "haha",
                "clap", "harhar", "licklips", "gun_rifle", "drinks_cheers", "cry", "beer", "thumbsup",
                "wow", "confused")
SMILEY_FACES = ("?:", "D", "P", "o", ")", "(")


def _regex_literal(text: str) -> str:
    """Escape regular-expression metacharacters in a literal."""
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in text)


SMILEY_PATTERN = "(?d):(" + "|".join([name + ":" for name in SMILEY_NAMES]
                                     + [_regex_literal(face) for face in SMILEY_FACES]) + ")"

DEFAULT_PATTERNS = (QUOTE_PATTERN, OPEN_TAG_PATTERN, CLOSE_TAG_PATTERN, PLAIN_TAG_PATTERN, SMILEY_PATTERN)


@dataclass(frozen=True)
class CleaningRules:
    """Literal deletions, then regular-expression deletions (Java syntax)."""

    literals: tuple = DEFAULT_LITERALS
    patterns: tuple = DEFAULT_PATTERNS

    def apply(self, col) -> Column:
        c = F.col(col) if isinstance(col, str) else col
        for literal in self.literals:
            c = F.replace(c, F.lit(literal), F.lit(""))
        for pattern in self.patterns:
            c = F.regexp_replace(c, pattern, "")
        return c


DEFAULT_RULES = CleaningRules()
NO_RULES = CleaningRules(literals=(), patterns=())


def strip_literals(col, literals=DEFAULT_LITERALS) -> Column:
    """Delete the literal strings in order (case-sensitive)."""
    return CleaningRules(literals=tuple(literals), patterns=()).apply(col)


def strip_quotes(col) -> Column:
    """Delete quote blocks and their content; nested quotes are not balanced."""
    return CleaningRules(literals=(), patterns=(QUOTE_PATTERN,)).apply(col)


def strip_bbcode(col) -> Column:
    """Delete known opening, closing and plain markup tags, keeping the text inside."""
    return CleaningRules(literals=(), patterns=(OPEN_TAG_PATTERN, CLOSE_TAG_PATTERN, PLAIN_TAG_PATTERN)).apply(col)


def strip_smilies(col) -> Column:
    """Delete smiley codes, case-sensitively."""
    return CleaningRules(literals=(), patterns=(SMILEY_PATTERN,)).apply(col)


def clean_text(col, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """The whole rule set: literals, quotes, tags, smilies."""
    return rules.apply(col)


def repair_utf8(col) -> Column:
    """Replace invalid UTF-8 sequences by U+FFFD so no document is refused."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c)

"""Personal data in texts: patterns propose, checksums confirm, nearby words adjust the score.

Everything is Spark SQL expressions.  Patterns are written so that a match
attempt never walks the same characters twice, whatever the text holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadsieve.llm.expressions import apart_from, bind, count_kind, matches, running, span_list

#: Kinds in report order with their patterns.  ``\G`` lets a match begin where the last one ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = (r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}+|(?:\x20[A-Z0-9]{4}){2,7}+(?:\x20[A-Z0-9]{1,3})?+)"
        r"(?![A-Za-z0-9])")
LOCAL_PHONE = r"(?<![0-9A-Za-z+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9A-Za-z-])"
SOCIAL_SECURITY = r"(?<![0-9A-Za-z.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])"

_OCTET = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$"

#: Score of a confirmed pattern by itself, and the words beside it that raise the score.
SCORES = {"email": 0.9, "ip": 0.5, "card": 0.7, "phone": 0.7, "iban": 0.8, "local_phone": 0.3, "social_security": 0.3}
CONTEXT_WORDS = {
    "email": "mail|contact|write", "ip": "ip|address|host|login", "card": "card|visa|mastercard|credit|payment",
    "phone": "tel|phone|call|mobile|fax|cell", "iban": "iban|account|bank|transfer",
    "local_phone": "tel|phone|call|mobile|fax|cell", "social_security": "ssn|social security|tax id",
}
CONTEXT_BONUS = 0.3
CONTEXT_CHARS = 40
#: Confirmed base kinds are always reported; the other kinds from this score.
MIN_SCORE = 0.5
BASE_KINDS = ("email", "ip", "card", "phone")


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled and cross-summed, completes the rest to a multiple of ten."""
    def share(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + share(i)) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Whether an account number, its first four characters moved to the end and letters read as 10 to 35, leaves 1."""
    def check(plain: Column) -> Column:
        moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

        def step(rest: Column, i: Column) -> Column:
            code = F.ascii(F.substring(moved, i, F.lit(1)))
            return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97
        return F.aggregate(F.sequence(F.lit(1), F.length(plain)), F.lit(0), step) == 1
    return bind(F.replace(value, F.lit(" "), F.lit("")), check)


def _kept(spans: Column, test) -> Column:
    return F.filter(spans, lambda s: test(s["value"]))


def _base_spans(text: Column) -> Column:
    return F.concat(
        F.when(text.contains("@"), matches(text, EMAIL, "email", 0)).otherwise(F.array()),
        _kept(matches(text, IP, "ip", 1), lambda v: v.rlike(_OCTET)),
        _kept(matches(text, CARD, "card", 2), lambda v: bind(digits_of(v), lambda d: (F.length(d) <= 19) & passes_luhn(d))),
        _kept(F.when(text.contains("+"), matches(text, PHONE, "phone", 3)).otherwise(F.array()),
              lambda v: F.length(digits_of(v)).between(9, 15)),
    )


def _other_spans(text: Column) -> Column:
    return F.concat(
        _kept(matches(text, IBAN, "iban", 4), passes_mod97),
        matches(text, LOCAL_PHONE, "local_phone", 5),
        matches(text, SOCIAL_SECURITY, "social_security", 6),
    )


def _slice(raw: Column, begin: Column, end: Column) -> Column:
    """Text between two byte offsets; unlike places in code points, these are found without reading what lies before."""
    return F.substring(raw, begin + 1, end - begin).cast("string")


def _scored(raw: Column, spans: Column) -> Column:
    """Spans with their score; ``raw`` is the text's bytes, of which a character has four at most."""
    def score(s: Column) -> Column:
        base, words = F.lit(None).cast("double"), F.lit(None).cast("string")
        for kind, value in SCORES.items():
            base = F.when(s["kind"] == kind, value).otherwise(base)
            words = F.when(s["kind"] == kind, rf"(?i)\b(?:{CONTEXT_WORDS[kind]})").otherwise(words)
        before = _slice(raw, F.greatest(s["at"] - 4 * CONTEXT_CHARS, F.lit(0)), s["at"])
        after = _slice(raw, s["to"], s["to"] + 4 * CONTEXT_CHARS)
        nearby = F.concat_ws(" ", F.right(before, F.lit(CONTEXT_CHARS)), F.left(after, F.lit(CONTEXT_CHARS)))
        total = F.round(F.least(F.lit(1.0), base + F.when(F.regexp_like(nearby, words), CONTEXT_BONUS).otherwise(0.0)), 2)
        return F.struct(*(s[name].alias(name) for name in ("start", "end", "at", "to", "kind", "rank", "value")), total.alias("score"))
    return F.transform(spans, score)


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with a column ``personal_data``: spans ``(start, end, at, to, kind, rank, value, score)``.

    ``start`` and ``end`` count code points, ``at`` and ``to`` bytes of the UTF-8 text.

    E-mail addresses, IPv4 addresses, card numbers that pass the Luhn check and
    international phone numbers are always reported.  Account numbers (mod 97),
    local phone numbers and social security numbers are reported where they
    overlap none of those and reach the least score, which the latter two do
    only beside a fitting word.  A null or empty text has no spans.  Rows stay as they are;
    a column named ``personal_data`` is replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))

    def both(found: Column) -> Column:
        others = bind(_other_spans(text), lambda other: apart_from(other, found["base"]))
        return F.concat(_scored(found["raw"], found["base"]), F.filter(_scored(found["raw"], others), lambda s: s["score"] >= MIN_SCORE))
    return docs.withColumn("personal_data", bind(F.struct(_base_spans(text).alias("base"), text.cast("binary").alias("raw")), both))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["at"].alias("at"), s["to"].alias("to"), s["kind"].alias("kind"))))

    def joined(found: Column) -> Column:
        def piece(s: Column, i: Column) -> Column:
            done = F.when(i > 0, F.get(found["ends"], i - 1)).otherwise(0)
            return F.when(s["at"] >= done, F.concat(_slice(found["raw"], done, s["at"]), F.lit("<"), F.upper(s["kind"]), F.lit(">"))).otherwise("")
        end = F.element_at(found["ends"], -1)
        return F.concat(F.array_join(F.transform(found["spans"], piece), ""), _slice(found["raw"], end, F.octet_length(found["raw"])))

    def placed(spans: Column) -> Column:
        ends = running(F.transform(spans, lambda s: s["to"]), F.greatest, 0)
        return bind(F.struct(spans.alias("spans"), ends.alias("ends"), text.cast("binary").alias("raw")), joined)
    return F.when(F.size(spans) > 0, bind(ordered, placed)).otherwise(text)


def summarize_personal_data(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per row: counts of the base kinds, a digest of their spans, and all spans as text."""
    spans = F.col("personal_data")
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        F.col(id_column).alias("doc_id"), *(count_kind(spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(spans).alias("spans"))

"""Cleaning, query normalisation and tokenising rules on hand-made strings."""

import pytest
from pyspark.sql import functions as F

from threadsieve.functions import cleaning as cl
from threadsieve.functions.text import exceptions_expression, normalize_query, token_array


def _apply(spark, expr, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r["o"] for r in df.select("i", expr(F.col("t")).alias("o")).orderBy("i").collect()]


@pytest.mark.parametrize("text, expected", [
    ("a [quote=bob]x[/quote] b", "a  b"),
    ("[quote]a[quote]b[/quote]c[/quote]d", "c[/quote]d"),
    ("[url=http://x.y]site[/url]", "site"),
    ("wi[b]fi[/b] e-mail", "wifi email"),
    ("[font=arial]x[/font]", "[font=arial]x[/font]"),
    ("[email]a@b.c[/email]", "a@b.c"),
    ("ok :-) ;) ;-)", "ok   ;)"),
    ("note:one :d", "notene :d"),
    ("[QUOTE]\nmulti\nline[/Quote]kept", "kept"),
    ("[quote]never closed", "[quote]never closed"),
    ("[*] item [list=1]x[/list]", "[*] item x"),
    (None, None),
])
def test_clean_text_cases(spark, text, expected):
    assert _apply(spark, cl.clean_text, [text]) == [expected]


def test_strip_literals_order(spark):
    # ';)' goes first, then 'B)', '-_-', and finally every hyphen.
    assert _apply(spark, cl.strip_literals, ["ok :-) ;) ;-)", "x-_-y", "B)b)"]) == ["ok :)  ;)", "xy", "b)"]


def test_strip_smilies_case_sensitive(spark):
    assert _apply(spark, cl.strip_smilies, [":D :d :lol: :?: :o)"]) == [" :d   )"]


def test_strip_bbcode_keeps_inner_text(spark):
    got = _apply(spark, cl.strip_bbcode, ["[B]bold[/b] [color=red]c[/color] [img]u[/img] [qr]q[/qr] [font=x]f"])
    assert got == ["bold c u q [font=x]f"]


def test_repair_utf8_is_idempotent(spark):
    df = spark.createDataFrame([(b"ok \xff\xfe bad",), (b"\xe2\x82",), ("fine".encode(),)], "b binary")
    once = df.select(cl.repair_utf8(F.col("b").cast("string")).alias("v"))
    twice = once.select(cl.repair_utf8("v").alias("v"))
    assert [r.v for r in once.collect()] == [r.v for r in twice.collect()]
    assert "�" in once.collect()[0].v
    assert once.collect()[2].v == "fine"


@pytest.mark.parametrize("query, expected", [
    (" Wi-Fi (Router)! ", "wifi  router"),
    ("0", "0"),
    ("   ", ""),
    ("(!)", ""),
    ("Ёж & УЖ", "ёж   уж"),
    (None, None),
])
def test_normalize_query(spark, query, expected):
    assert _apply(spark, normalize_query, [query]) == [expected]


@pytest.mark.parametrize("text, tokens", [
    ("Ёлка_2 café co-op", ["елка_2", "caf", "coop"]),
    ("x86_64", ["x86_64"]),
    ("soft­hyphen, TAB\there", ["softhyphen", "tab", "here"]),
    ("", []),
    (None, []),
    ("¡¿!!", []),
])
def test_token_array(spark, text, tokens):
    assert _apply(spark, token_array, [text]) == [tokens]


def test_exceptions_longest_first_and_bounded(spark):
    ex = {"wi fi": "wifi", "e mail": "email", "c++": "cplusplus", "wi fi router": "wifirouter"}
    got = _apply(spark, lambda c: exceptions_expression(c, ex), [
        "my WI   fi router and wi fi", "e mailbox e mail", "c++ and xc++", "twi fi",
    ])
    assert got == ["my wifirouter and wifi", "e mailbox email", "cplusplus and xc++", "twi fi"]

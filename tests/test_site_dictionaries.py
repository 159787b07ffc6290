"""Word lists from raw lines, phrases in any number, and postings that follow the site's lists."""

import re
import time
from collections import defaultdict

from pyspark.sql import functions as F

from threadsieve import jobs
from threadsieve.functions.cleaning import DEFAULT_RULES
from threadsieve.functions.stemming import stem_word
from threadsieve.functions.text import exceptions_expression
from threadsieve.operators.documents import searchable_sources
from threadsieve.plans.search import Criteria, open_index, search
from threadsieve.sources.dictionaries import dictionary_analyzer, site_dictionaries
from threadsieve.sources.tables import ForumTables

from .conftest import rows

WORD = "0-9_a-zа-яё"


def tokens(text):
    return re.findall("[0-9_a-zа-я]+", text.lower().replace("ё", "е").replace("-", "").replace("­", ""))


def replace_phrases(text, phrases):
    """Left to right, trying every phrase at every place."""
    by_length = sorted(phrases, key=len, reverse=True)
    out, at = [], 0
    while at < len(text):
        if at == 0 or not re.match(f"[{WORD}]", text[at - 1]):
            found = next((m for p in by_length if p[0] == text[at] and (m := re.compile(" +".join(map(re.escape, p.split(" "))) + f"(?![{WORD}])").match(text, at))), None)
            if found:
                out.append(phrases[re.sub(" +", " ", found[0])])
                at = found.end()
                continue
        out.append(text[at])
        at += 1
    return "".join(out)


def plain_lists(lines):
    lists = {"stopwords": {}, "exceptions": {}, "wordforms": {}}
    for r in sorted(lines, key=lambda r: r["lineid"]):
        line = r["line"].lower()
        parts = line.split({"exceptions": "=>", "wordforms": ">"}.get(r["kind"], "\0"), 1)
        parts = [p.strip(" \t\n\r\f\v") for p in parts]
        if r["kind"] == "exceptions":
            entry = [re.sub(" +", " ", parts[0]), *parts[1:]]
        else:
            entry = [tokens(p)[0] if len(tokens(p)) == 1 else "" for p in parts]
        if all(entry) and len(entry) == (1 if r["kind"] == "stopwords" else 2):
            lists[r["kind"]].setdefault(entry[0], entry[-1])
    return lists


def test_lists_from_lines(spark, tiny):
    # Made-up lines with every kind of flaw.
    lines = [(1, "stopwords", " The\t"), (2, "stopwords", "two words"), (3, "stopwords", ""), (4, "exceptions", "Wi  Fi => wifi"), (5, "exceptions", "wi fi=>other"),
             (6, "exceptions", "c++ =>"), (7, "exceptions", "c++ => a => b"), (8, "wordforms", "ran > run"), (9, "wordforms", "ran > runs"), (10, "wordforms", "x-y > ёж"),
             (11, "wordforms", "a b > c"), (12, "wordforms", "nothing"), (0, "wordforms", "went > go")]
    made_up = spark.createDataFrame(lines, "lineid long, kind string, line string")
    for table in (made_up, ForumTables(spark, tiny).dictionary):
        got = defaultdict(dict)
        for r in site_dictionaries(table).collect():
            got[r["kind"] + "s"][r["entry"]] = r["value"] if r["value"] is not None else r["entry"]
        assert dict(got) == plain_lists(table.collect())


def test_ten_thousand_phrases_take_one_pass(spark):
    phrases = {f"word{i} tail{i % 7}": f"k{i}" for i in range(10_000)} | {"word1": "one", "word1 tail1 more": "longest"}
    text = "word1 tail1 more, word1  tail1 word1 word9999 tail3 xword1 word1x " * 200
    docs = spark.createDataFrame([(text,), (None,), ("",)], "t string")
    start = time.monotonic()
    got = [r[0] for r in docs.select(exceptions_expression("t", phrases)).collect()]
    assert got == ["longest, k1 one k9999 xword1 word1x " * 200, None, ""]
    assert time.monotonic() - start < 60


def test_postings_follow_the_lists(spark, tiny):
    tables = ForumTables(spark, tiny)
    lists = plain_lists(tables.dictionary.collect())
    expected = []
    docs = searchable_sources(tables).select("id", "contenttypeid", "grouptitle", DEFAULT_RULES.apply(F.lower("keywordtext")).alias("keywordtext")).collect()
    for d in docs:
        for field in ("grouptitle", "keywordtext"):
            places = defaultdict(list)
            for pos, token in enumerate(tokens(replace_phrases((d[field] or "").lower(), lists["exceptions"])), 1):
                if token not in lists["stopwords"]:
                    places[lists["wordforms"].get(token) or stem_word(token)].append(pos)
            expected += [(d["id"], d["contenttypeid"], field, term, len(at), at) for term, at in places.items()]
    got = jobs.postings_with_site_dictionaries(spark, tiny)
    assert rows(got) == sorted(expected)


def test_searches_use_the_lists_of_their_index(spark, tiny):
    jobs.postings_with_site_dictionaries(spark, tiny)
    index = open_index(spark, jobs.output_root(spark, tiny) + "/dictionary-index")
    assert index.analyzer == dictionary_analyzer(site_dictionaries(ForumTables(spark, tiny).dictionary))
    held = {r["term"] for r in index.postings.select("term").distinct().collect()}
    form, base = next((f, b) for f, b in sorted(index.analyzer.wordforms.items()) if b in held and stem_word(f) != b and f not in index.analyzer.stopwords and " " not in f)
    found = search(None, Criteria(text=form, group=False), index=index)
    holding = index.postings.where((F.col("term") == base) & (F.col("field") == "keywordtext"))
    assert rows(found, "id") == rows(holding, "id")
    assert search(None, Criteria(text=index.analyzer.stopwords[0]), index=index).isEmpty()

import random
import re

from tests.llm.samples import ODD_TEXTS, documents, sentence
from threadsieve.llm.quality_rules import judge_quality


def plain_measures(text):
    text = text or ""
    words, windows = re.findall(r"[^\x20\x09-\x0D]+", text), {}
    for i in range(len(words) - 4):
        windows.setdefault(tuple(words[i:i + 5]), []).append(i)
    covered = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_equal_a_plain_count(spark):
    texts = ODD_TEXTS + ["a b c d e a b c d e", "a a a a a a a", "x " * 40, "l w\nl w\n \n \nl w", "#*$%&|<> é\x0b\xa0 z\rq\x0cw"]
    got = {r["doc_id"]: tuple(r)[1:6] for r in judge_quality(documents(spark, texts)).collect()}
    assert got == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_prose_stays_and_noise_goes(spark):
    rng = random.Random(3)
    prose = [re.sub(r"(\w+ \w+) ", r"\1 the ", sentence(rng, 90)) + "." for _ in range(30)]
    noise = [" ".join(w + "###$$$" for w in sentence(rng, 90).split()), "too short", "again and again and again " * 9]
    rows = [(i, t, "en") for i, t in enumerate(prose + noise)]
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).orderBy("doc_id").collect()
    assert [r["kept"] for r in got] == [True] * 30 + [False] * 3
    assert [r["base_failed"] for r in got[30:]] == [False, True, True]
    assert got[31]["character_distance"] is None


def test_a_large_junk_source_does_not_become_usual(spark):
    rng = random.Random(5)
    prose = [(re.sub(r"(\w+ \w+) ", r"\1 the ", sentence(rng, 90)) + ".", f"s{i % 4}") for i in range(40)]
    symbols = [(" ".join(w + "###$$$" for w in sentence(rng, 90).split()), "junk") for _ in range(20)]
    links = [(" ".join(f"https://{w}.example/{i}" for w in sentence(rng, 90).split()), "junk") for i in range(20)]
    for junk in (symbols, links, [symbols[0]] * 200):
        rows = [(i, t, "en", source) for i, (t, source) in enumerate(prose + junk)]
        got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), source_column="source")
        assert [r["kept"] for r in got.orderBy("doc_id").collect()] == [True] * len(prose) + [False] * len(junk)


def test_no_rows(spark):
    assert judge_quality(documents(spark, ["x"]).limit(0)).count() == 0

"""Stemmers on published word pairs, and the distinct-vocabulary stemming job."""

import pytest

from threadsieve.functions.stemming import porter_stem, russian_stem, stem_word
from threadsieve.operators.analysis import stem_terms

# Examples given with each step of Porter's 1980 paper.
PORTER_PAIRS = [
    ("caresses", "caress"), ("ponies", "poni"), ("ties", "ti"), ("caress", "caress"), ("cats", "cat"),
    ("feed", "feed"), ("agreed", "agre"), ("plastered", "plaster"), ("bled", "bled"), ("motoring", "motor"),
    ("sing", "sing"), ("conflated", "conflat"), ("troubled", "troubl"), ("sized", "size"), ("hopping", "hop"),
    ("tanned", "tan"), ("falling", "fall"), ("hissing", "hiss"), ("fizzed", "fizz"), ("failing", "fail"),
    ("filing", "file"), ("happy", "happi"), ("sky", "sky"), ("relational", "relat"), ("conditional", "condit"),
    ("rational", "ration"), ("valenci", "valenc"), ("hesitanci", "hesit"), ("digitizer", "digit"),
    ("conformabli", "conform"), ("radicalli", "radic"), ("differentli", "differ"), ("vileli", "vile"),
    ("analogousli", "analog"), ("vietnamization", "vietnam"), ("predication", "predic"), ("operator", "oper"),
    ("feudalism", "feudal"), ("decisiveness", "decis"), ("hopefulness", "hope"), ("callousness", "callous"),
    ("formaliti", "formal"), ("sensitiviti", "sensit"), ("sensibiliti", "sensibl"), ("triplicate", "triplic"),
    ("formative", "form"), ("formalize", "formal"), ("electriciti", "electr"), ("electrical", "electr"),
    ("hopeful", "hope"), ("goodness", "good"), ("revival", "reviv"), ("allowance", "allow"),
    ("inference", "infer"), ("airliner", "airlin"), ("gyroscopic", "gyroscop"), ("adjustable", "adjust"),
    ("defensible", "defens"), ("irritant", "irrit"), ("replacement", "replac"), ("adjustment", "adjust"),
    ("dependent", "depend"), ("adoption", "adopt"), ("homologou", "homolog"), ("communism", "commun"),
    ("activate", "activ"), ("angulariti", "angular"), ("homologous", "homolog"), ("effective", "effect"),
    ("bowdlerize", "bowdler"), ("probate", "probat"), ("rate", "rate"), ("cease", "ceas"),
    ("controll", "control"), ("roll", "roll"), ("generalizations", "gener"), ("oscillators", "oscil"),
]

# Snowball Russian: endings are removed inside RV, the part after the first vowel.
RUSSIAN_PAIRS = [
    ("важнейшими", "важн"), ("величественно", "величествен"), ("вазы", "ваз"), ("ваня", "ван"),
    ("взяла", "взял"), ("говорила", "говор"), ("дорогой", "дорог"), ("книги", "книг"), ("вопросы", "вопрос"),
    ("взглядом", "взгляд"), ("вдохновение", "вдохновен"), ("вдруг", "вдруг"), ("красивая", "красив"),
    ("ведь", "вед"),
]


@pytest.mark.parametrize("word, stem", PORTER_PAIRS)
def test_porter(word, stem):
    assert porter_stem(word) == stem


@pytest.mark.parametrize("word, stem", RUSSIAN_PAIRS)
def test_russian(word, stem):
    assert russian_stem(word) == stem


@pytest.mark.parametrize("token, stem", [
    ("cats", "cat"), ("cat", "cat"), ("its", "its"), ("x86_64", "x86_64"), ("abcабв", "abcабв"),
    ("книги", "книг"), ("дом", "дом"), ("router2", "router2"), ("", ""),
])
def test_stem_word_dispatch(token, stem):
    assert stem_word(token) == stem


def test_stem_terms_job_matches_python(spark):
    words = [w for w, _ in PORTER_PAIRS] + [w for w, _ in RUSSIAN_PAIRS] + ["a", "x86_64", "cats", "cats"]
    df = spark.createDataFrame([(w,) for w in words], "term string")
    got = {r.term: r.stem for r in stem_terms(df).collect()}
    assert len(got) == len(set(words))
    assert got == {w: stem_word(w) for w in words}
    assert all(len(s) <= len(t) for t, s in got.items())

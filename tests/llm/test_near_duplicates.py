import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import ODD_TEXTS, documents, near_copies
from threadsieve.llm.components import connected_components
from threadsieve.llm.near_duplicates import near_duplicate_classes
from threadsieve.llm.shingles import shingle_sets


def plain_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def plain_classes(texts, percent):
    sets = [plain_shingles(t) for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(i, len(sets[i]), label[i], label[i] == i) for i in range(len(texts))]


def test_shingles_equal_word_tuples():
    texts = [*ODD_TEXTS, "a b c d e f", "A b  c\nd e", "a b c d e f a b c d e f"]
    hashed, plain = list(shingle_sets(pa.array(texts))), [plain_shingles(t) for t in texts]
    for i in range(len(texts)):
        for j in range(len(texts)):
            assert len(np.intersect1d(hashed[i], hashed[j])) == len(plain[i] & plain[j])


@pytest.mark.parametrize("percent", [80, 85])
def test_classes_equal_all_pairs(spark, percent):
    texts = near_copies() + ODD_TEXTS + ["one"]
    got = sorted(tuple(r) for r in near_duplicate_classes(documents(spark, texts), percent).collect())
    assert got == plain_classes(texts, percent)


def test_no_rows_and_rows_without_ids(spark):
    docs = documents(spark, ["same words in both of these rows", "same words in both of these rows"])
    assert near_duplicate_classes(docs.limit(0)).count() == 0
    unnamed = docs.selectExpr("cast(null as long) doc_id", "text", "1 component_id")
    assert [tuple(r) for r in near_duplicate_classes(unnamed).collect()] == [(None, 3, None, True)] * 2


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 199)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 21)}, **{k: 100 for k in range(101, 140)}, 200: 199}

"""Small document tables for the tests; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " \n\t\x0b ", "one", "Four words are here", "é\xa0ü # 1", "x" * 5000, "\n\n a \n a \n"]


def sentence(rng, n):
    letters = "abcdefghijklmnopqrstuvwxyz"
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def documents(spark, texts, first=0):
    rows = [(first + i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def near_copies(seed=1, families=6, copies=8, words=120):
    """Texts in families of copies with a few changed words each, and exact copies."""
    rng, texts = random.Random(seed), []
    for _ in range(families):
        base = sentence(rng, words).split()
        for k in range(copies):
            changed = list(base)
            for at in rng.sample(range(words), k):
                changed[at] = sentence(rng, 1)
            texts.append(" ".join(changed))
        texts.append(" ".join(base).upper())
    return texts

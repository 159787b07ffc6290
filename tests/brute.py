"""Plain-Python versions of the ranking rules, computed from collected tokens.

They restate the rules directly (every document, every term, one loop) so the
distributed plans can be checked against them on small data.
"""

import math
import re
from collections import defaultdict

from threadsieve.functions.stemming import stem_word

OPERATORS = "\\@~/()|\"!&'^$=+"
TOKEN = re.compile("[0-9_a-zа-я]+")


def query_terms(text):
    if text is None:
        return []
    t = text.strip(" ").lower()
    for ch in OPERATORS:
        t = t.replace(ch, " ")
    t = t.strip(" ").replace("-", "")
    t = t.replace("ё", "е").replace("\u00ad", "")
    return sorted({stem_word(w) for w in TOKEN.findall(t)})


def round_half_away(x):
    return int(math.floor(abs(x) + 0.5)) * (1 if x >= 0 else -1)


class Corpus:
    """Tokens of one field: {id: [terms in order]}, stemmed, for every document id given."""

    def __init__(self, ids, token_rows, field):
        self.ids = set(ids)
        self.terms = defaultdict(list)
        for r in token_rows:
            if r["field"] == field and r["id"] in self.ids:
                self.terms[r["id"]].append((r["pos"], stem_word(r["term"])))
        self.terms = {k: [t for _, t in sorted(v)] for k, v in self.terms.items()}

    def holding(self, terms):
        return {i for i, ts in self.terms.items() if set(ts) & set(terms)}

    def bm25(self, terms, among=None):
        """{id: weight} over documents holding a term; statistics over every id of the corpus."""
        n = len(self.ids)
        avgdl = sum(len(v) for v in self.terms.values()) / n
        df = {t: sum(1 for ts in self.terms.values() if t in ts) for t in terms}
        out = {}
        for i, ts in self.terms.items():
            if among is not None and i not in among:
                continue
            dl = len(ts)
            w, hit = 0, False
            for t in terms:
                tf = ts.count(t)
                if tf:
                    hit = True
                    idf = math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5))
                    w += round_half_away(1e6 * idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)))
            if hit:
                out[i] = w
        return out


def best_per_group(weights, group_of):
    best = {}
    for i, w in weights.items():
        g = group_of[i]
        if g not in best or (w, -i) > (best[g][1], -best[g][0]):
            best[g] = (i, w)
    return best

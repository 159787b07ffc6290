"""Stemmers for English and Russian words, applied once per distinct term.

English follows M. F. Porter, "An algorithm for suffix stripping" (Program 14(3),
1980), as published.  Russian follows the Snowball Russian stemming algorithm
(M. F. Porter, 2001).  Both are small per-word helpers: Spark finds the distinct
vocabulary, and a vectorised UDF stems each term once.
"""

from __future__ import annotations

import re

MIN_STEM_LENGTH = 4
_LATIN = re.compile(r"^[a-z]+$")
_CYRILLIC = re.compile(r"^[а-я]+$")


# English (Porter 1980) -------------------------------------------------------

def _cons(w: str, i: int) -> bool:
    ch = w[i]
    if ch in "aeiou":
        return False
    if ch == "y":
        return i == 0 or not _cons(w, i - 1)
    return True


def _measure(stem: str) -> int:
    """m in [C](VC){m}[V]."""
    n, i, m = len(stem), 0, 0
    while i < n and _cons(stem, i):
        i += 1
    while i < n:
        while i < n and not _cons(stem, i):
            i += 1
        if i >= n:
            break
        while i < n and _cons(stem, i):
            i += 1
        m += 1
    return m


def _has_vowel(stem: str) -> bool:
    return any(not _cons(stem, i) for i in range(len(stem)))


def _double_cons(w: str) -> bool:
    return len(w) >= 2 and w[-1] == w[-2] and _cons(w, len(w) - 1)


def _cvc(w: str) -> bool:
    n = len(w)
    return n >= 3 and _cons(w, n - 3) and not _cons(w, n - 2) and _cons(w, n - 1) and w[-1] not in "wxy"


def _replace_longest(w: str, rules, min_m: int):
    """Apply the rule with the longest matching suffix, if its stem has m > min_m."""
    for suffix, repl in rules:
        if w.endswith(suffix):
            stem = w[: len(w) - len(suffix)]
            if _measure(stem) > min_m:
                return stem + repl
            return w
    return w


_STEP2 = sorted([
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
    ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
    ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
    ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
], key=lambda r: -len(r[0]))
_STEP3 = sorted([
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"), ("ful", ""),
    ("ness", ""),
], key=lambda r: -len(r[0]))
_STEP4 = sorted(["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
                 "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize"], key=lambda s: -len(s))


def porter_stem(word: str) -> str:
    w = word
    # Step 1a
    if w.endswith("sses") or w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    # Step 1b
    again = False
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
    elif w.endswith("ed"):
        if _has_vowel(w[:-2]):
            w, again = w[:-2], True
    elif w.endswith("ing"):
        if _has_vowel(w[:-3]):
            w, again = w[:-3], True
    if again:
        if w.endswith("at") or w.endswith("bl") or w.endswith("iz"):
            w += "e"
        elif _double_cons(w) and w[-1] not in "lsz":
            w = w[:-1]
        elif _measure(w) == 1 and _cvc(w):
            w += "e"
    # Step 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    # Steps 2 and 3
    w = _replace_longest(w, _STEP2, 0)
    w = _replace_longest(w, _STEP3, 0)
    # Step 4
    for suffix in _STEP4:
        if w.endswith(suffix):
            stem = w[: len(w) - len(suffix)]
            if _measure(stem) > 1 and (suffix != "ion" or (stem and stem[-1] in "st")):
                w = stem
            break
    # Step 5a
    if w.endswith("e"):
        m = _measure(w[:-1])
        if m > 1 or (m == 1 and not _cvc(w[:-1])):
            w = w[:-1]
    # Step 5b
    if w.endswith("ll") and _measure(w) > 1:
        w = w[:-1]
    return w


# Russian (Snowball) ----------------------------------------------------------

_RU_VOWELS = set("аеиоуыэюя")

_PERFECTIVE_GERUND_1 = ("в", "вши", "вшись")
_PERFECTIVE_GERUND_2 = ("ив", "ивши", "ившись", "ыв", "ывши", "ывшись")
_ADJECTIVE = ("ее", "ие", "ые", "ое", "ими", "ыми", "ей", "ий", "ый", "ой", "ем", "им", "ым", "ом",
              "его", "ого", "ему", "ому", "их", "ых", "ую", "юю", "ая", "яя", "ою", "ею")
_PARTICIPLE_1 = ("ем", "нн", "вш", "ющ", "щ")
_PARTICIPLE_2 = ("ивш", "ывш", "ующ")
_REFLEXIVE = ("ся", "сь")
_VERB_1 = ("ла", "на", "ете", "йте", "ли", "й", "л", "ем", "н", "ло", "но", "ет", "ют", "ны", "ть",
           "ешь", "нно")
_VERB_2 = ("ила", "ыла", "ена", "ейте", "уйте", "ите", "или", "ыли", "ей", "уй", "ил", "ыл", "им",
           "ым", "ен", "ило", "ыло", "ено", "ят", "ует", "уют", "ит", "ыт", "ены", "ить", "ыть",
           "ишь", "ую", "ю")
_NOUN = ("а", "ев", "ов", "ие", "ье", "е", "иями", "ями", "ами", "еи", "ии", "и", "ией", "ей", "ой",
         "ий", "й", "иям", "ям", "ием", "ем", "ам", "ом", "о", "у", "ах", "иях", "ях", "ы", "ь", "ию",
         "ью", "ю", "ия", "ья", "я")
_SUPERLATIVE = ("ейш", "ейше")
_DERIVATIONAL = ("ост", "ость")


def _ru_regions(w: str):
    n = len(w)
    pv = p2 = n
    i = 0
    while i < n and w[i] not in _RU_VOWELS:
        i += 1
    if i >= n:
        return pv, p2
    pv = i + 1
    j = pv
    while j < n and w[j] in _RU_VOWELS:
        j += 1
    if j >= n:
        return pv, p2
    r1 = j + 1
    k = r1
    while k < n and w[k] not in _RU_VOWELS:
        k += 1
    if k >= n:
        return pv, p2
    k += 1
    while k < n and w[k] in _RU_VOWELS:
        k += 1
    if k >= n:
        return pv, p2
    return pv, k + 1


def _longest(w: str, start: int, *groups):
    """The longest suffix of w[start:] among the groups, with its group number (1-based)."""
    region = w[start:]
    best, best_group = None, 0
    for g, suffixes in enumerate(groups, 1):
        for s in suffixes:
            if region.endswith(s) and (best is None or len(s) > len(best)):
                best, best_group = s, g
    return best, best_group


def _preceded_by_a(w: str, suffix: str, start: int) -> bool:
    pos = len(w) - len(suffix) - 1
    return pos >= start and w[pos] in "ая"


def _ru_conditional(w: str, start: int, group1, group2):
    """Remove the longest ending of two groups; group 1 needs 'а' or 'я' before it. None if it fails."""
    s, g = _longest(w, start, group1, group2)
    if s is None:
        return None
    if g == 1 and not _preceded_by_a(w, s, start):
        return None
    return w[: len(w) - len(s)]


def russian_stem(word: str) -> str:
    w = word.replace("ё", "е")
    pv, p2 = _ru_regions(w)
    # Step 1
    done = _ru_conditional(w, pv, _PERFECTIVE_GERUND_1, _PERFECTIVE_GERUND_2)
    if done is not None:
        w = done
    else:
        s, _ = _longest(w, pv, _REFLEXIVE)
        if s is not None:
            w = w[: len(w) - len(s)]
        s, _ = _longest(w, pv, _ADJECTIVE)
        if s is not None:
            w = w[: len(w) - len(s)]
            after = _ru_conditional(w, pv, _PARTICIPLE_1, _PARTICIPLE_2)
            if after is not None:
                w = after
        else:
            after = _ru_conditional(w, pv, _VERB_1, _VERB_2)
            if after is not None:
                w = after
            else:
                s, _ = _longest(w, pv, _NOUN)
                if s is not None:
                    w = w[: len(w) - len(s)]
    # Step 2
    if w[pv:].endswith("и"):
        w = w[:-1]
    # Step 3
    s, _ = _longest(w, pv, _DERIVATIONAL)
    if s is not None and len(w) - len(s) >= p2:
        w = w[: len(w) - len(s)]
    # Step 4
    s, _ = _longest(w, pv, _SUPERLATIVE, ("н",), ("ь",))
    if s in _SUPERLATIVE:
        w = w[: len(w) - len(s)]
        if w[pv:].endswith("нн"):
            w = w[:-1]
    elif s == "н":
        if w[pv:].endswith("нн"):
            w = w[:-1]
    elif s == "ь":
        w = w[:-1]
    return w


def stem_series(terms):
    """Stem a pandas Series of terms (the body of the vectorised UDF)."""
    return terms.map(stem_word)


def stem_arrays(arrays):
    """Stem a pandas Series of token arrays; each distinct token is stemmed once."""
    known = {}

    def stem(token):
        if token not in known:
            known[token] = stem_word(token)
        return known[token]
    return arrays.map(lambda tokens: None if tokens is None else [stem(t) for t in tokens])


def base_or_stem_arrays(forms: dict):
    """``stem_arrays`` for a dictionary: listed forms become their base, other tokens their stem."""
    def convert(arrays):
        known = dict(forms)

        def term(token):
            if token not in known:
                known[token] = stem_word(token)
            return known[token]
        return arrays.map(lambda tokens: None if tokens is None else [term(t) for t in tokens])
    return convert


def posting_batches(forms: dict, dropped):
    """A converter of Arrow batches of texts into batches of their postings.

    Texts come as token lists ``toks``; every distinct term of a text becomes a
    row with the text's other columns, ``tf`` and its ascending positions from 1.
    Listed forms become their base, other tokens their stem; each distinct token
    of a batch is looked up once.  ``dropped`` tokens are left out, but counted.
    A batch's rows are ordered by type, term and id, as an index stores them, so
    that a later sort has only to merge batches.
    """
    dropped = frozenset(dropped)

    def convert(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        for batch in batches:
            lists = batch.column("toks")
            tokens = lists.flatten().dictionary_encode()
            lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            words = tokens.dictionary.to_pylist()
            terms = pa.array([None if w in dropped else forms[w] if w in forms else stem_word(w) for w in words], pa.string()).dictionary_encode()
            by_name = pc.sort_indices(terms.dictionary).to_numpy()
            place_of = np.append(np.argsort(by_name), -1)  # a dropped token's index is -1
            place = place_of[terms.indices.fill_null(-1).to_numpy(zero_copy_only=False)]

            ids = pc.fill_null(batch.column("id"), 0).to_numpy(zero_copy_only=False)
            by_id, types = np.argsort(ids, kind="stable"), ids % 64
            owner = np.repeat(np.arange(len(ids)), lengths)
            position = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + 1
            term = place[tokens.indices.to_numpy(zero_copy_only=False)] if len(tokens) else np.zeros(0, np.int64)
            kept = term >= 0
            key = ((types[owner] * len(by_name) + term) * len(ids) + np.argsort(by_id)[owner])[kept]
            order = np.argsort(key, kind="stable")
            key, position = key[order], position[kept][order]
            first = np.flatnonzero(np.diff(key, prepend=-1))
            rows, ends = pa.array(owner[kept][order][first]), np.append(first, len(key))
            columns = {name: batch.column(name).take(rows) for name in batch.schema.names if name != "toks"}
            columns["term"] = terms.dictionary.take(pa.array(by_name[term[kept][order][first]]))
            columns["tf"] = pa.array(np.diff(ends), pa.int64())
            columns["positions"] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(position, pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)
    return convert


def stem_word(token: str) -> str:
    """Stem a lower-case token: Porter for a-z words, Russian for а-я words, of 4+ characters."""
    if token is None:
        return None
    if len(token) < MIN_STEM_LENGTH:
        return token
    if _LATIN.match(token):
        return porter_stem(token)
    if _CYRILLIC.match(token):
        return russian_stem(token)
    return token


def _ship_by_value() -> None:
    # Executors may not have this package installed; pickling the module's
    # functions by value lets the stemming UDF run wherever Python runs.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

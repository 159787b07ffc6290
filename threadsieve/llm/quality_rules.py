"""Quality rules: repetition and length rules, and divergence from the language's usual histograms.

Two histograms describe a text: how its characters spread over classes, and
how its common words, the language's function words, share its
words with the rest.  They are
compared by Jensen-Shannon distance with the usual histograms of their
language: medians, first over the different texts of each source and then over
the sources, so that neither one large source nor many copies decide what is
usual.  Only texts long enough for a histogram to
mean something are judged by it.  Everything is Spark SQL expressions; each
text is read once, and only its counts go on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadsieve.llm.expressions import bind
from threadsieve.llm.lineage import cut

SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Character classes besides white space; what is in none of them, mostly small letters, is the last class.
CHARACTER_CLASSES = (SYMBOLS, r"[A-Z]", r"[0-9]", r"[.,;:!?'\"()-]")
#: Frequent function words, by language.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "is", "that", "for", "it", "was", "with", "as"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist", "ein", "eine"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "est", "que"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "se", "del", "las", "un", "por"),
}
_COMMON_BINS = max(map(len, COMMON_WORDS.values()))

#: Shortest texts that the histograms judge, and the distances (0 to 1) from which a text is rejected.
MIN_HISTOGRAM_WORDS = 50
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.25
#: Shares are rounded to so many digits for their medians, which bounds the different values that a median has to count.
MEDIAN_DIGITS = 3


def _window_hashes(words: Column) -> Column:
    """A hash of the five words that begin at each position of a longer word list."""
    def joined(left: Column, right: Column, shift: int) -> Column:
        return F.zip_with(left, F.slice(right, F.lit(shift + 1), F.size(right)), lambda a, b: F.xxhash64(a, b))

    single = F.transform(words, lambda w: F.xxhash64(w))
    fives = bind(single, lambda one: bind(joined(one, one, 1), lambda two: joined(joined(two, two, 2), one, 4)))
    return F.when(F.size(words) > WINDOW_WORDS, F.slice(fives, F.lit(1), F.size(words) - WINDOW_WORDS + 1)).otherwise(
        F.expr("cast(array() as array<bigint>)"))


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows whose hash occurs more than once."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def repeated(ordered: Column) -> Column:
        def same(x: Column, j: Column) -> Column:
            return F.coalesce(F.get(ordered, j)["hash"] == x["hash"], F.lit(False))
        return F.sort_array(F.transform(F.filter(ordered, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["at"]))

    def step(done: Column, at: Column) -> Column:
        end = at + WINDOW_WORDS
        return F.struct(end.alias("end"), (done["words"] + end - F.greatest(at, done["end"])).alias("words"))

    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
        F.aggregate(bind(placed, repeated), start, step, lambda done: done["words"]))


def _common_counts(words: Column, language: Column) -> Column:
    """How often each function word of the language occurs."""
    every = sorted({w for listed in COMMON_WORDS.values() for w in listed})
    bins = F.expr("cast(array() as array<string>)")
    for name, listed in COMMON_WORDS.items():
        bins = F.when(language == name, F.array(*map(F.lit, listed))).otherwise(bins)
    return bind(F.filter(words, lambda w: w.isin(every)), lambda found: F.transform(
        bins, lambda word: F.size(F.filter(found, lambda w: w == word))))


def _measure(texts: DataFrame) -> DataFrame:
    """Counts of each text; ``texts`` has doc_id, language, source and text, the last three without nulls."""
    text, words = F.col("text"), F.col("words")
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    return (
        texts.withColumn("words", F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
        .withColumns({"windows": _window_hashes(words), "lines": lines})
        .select("doc_id", "language", "source",
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                _repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
                F.length(text).cast("long").alias("n_chars"),
                F.array(*(F.regexp_count(text, F.lit(pattern)) for pattern in CHARACTER_CLASSES)).alias("classes"),
                _common_counts(words, F.col("language")).alias("common"))
    )


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance of two histograms of shares: 0 if equal, 1 if they have no bin in common."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    bits = F.aggregate(F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a)), F.lit(0.0), lambda total, x: total + x)
    return bind(bits, lambda b: F.when(b > 0, F.sqrt(b / 2)).when(b <= 0, 0.0))


def _usual_histograms(shares: DataFrame) -> DataFrame:
    """Each language's usual histograms, from texts that pass the base rules.

    A source weighs as much as the square root of its number of different
    texts: a large one cannot outvote many others, nor a tiny one a large one.
    Texts are counted by rounded share before any median is taken, so a median
    sees a bounded number of values however large its source is.
    """
    kinds = {"characters": len(CHARACTER_CLASSES) + 2, "words": _COMMON_BINS + 1}
    different = shares.where(F.col("characters").isNotNull() & ~F.col("base_failed")).select("language", "source", *kinds).distinct()
    counted = (different.select("language", "source", F.posexplode(F.concat(*kinds)).alias("bin", "share"))
               .groupBy("language", "source", "bin", F.round("share", MEDIAN_DIGITS).alias("share")).agg(F.count("*").alias("texts")))
    sources = counted.groupBy("language", "source", "bin").agg(
        F.percentile("share", F.lit(0.5), F.col("texts")).alias("share"), F.ceil(F.sqrt(F.sum("texts"))).alias("weight"))
    usual = sources.groupBy("language", "bin").agg(F.percentile("share", F.lit(0.5), F.col("weight")).alias("share"))
    bins = usual.groupBy("language").agg(F.array_sort(F.collect_list(F.struct("bin", "share")))["share"].alias("bins"))

    def whole(kind: str, first: int) -> Column:
        def scaled(part: Column) -> Column:
            total = F.aggregate(part, F.lit(0.0), lambda done, x: done + x)
            return bind(total, lambda t: F.transform(part, lambda x: x / t))
        return bind(F.slice("bins", first, kinds[kind]), scaled).alias(f"usual_{kind}")
    return bins.select("language", whole("characters", 1), whole("words", kinds["characters"] + 1))


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
                  source_column: str | None = None) -> DataFrame:
    """Measures and verdict for every row.

    Returns ``(doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, character_distance, word_distance)``.
    ``base_failed`` marks texts under ten words or with over a fifth of their
    words in repeated five-word windows.  ``kept`` is false for those and for
    texts whose character classes or common words lie too far from what is usual
    in their language.  Name the ``source_column`` if there is one: without it
    all rows count as one source, and a kind of junk that holds a large part of
    them shifts what is usual.

    A null text has no words and fails.  A null language is a language of its
    own without common words, like any that has no word list.  Distances are
    null where a text is too short to judge, or no text of its language passes
    the base rules.  Repeated rows are judged each.
    """
    measured = cut(_measure(docs.select(
        F.col(id_column).alias("doc_id"), F.coalesce(F.col(language_column).cast("string"), F.lit("")).alias("language"),
        F.coalesce(F.col(source_column).cast("string") if source_column else F.lit(None), F.lit("")).alias("source"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"))))

    classes = [F.col("classes")[k] for k in range(len(CHARACTER_CLASSES))]
    classes = [*classes, F.col("n_chars") - F.col("word_chars"), F.col("word_chars") - sum(classes, F.lit(0))]
    common = [F.coalesce(F.get("common", F.lit(k)), F.lit(0)) for k in range(_COMMON_BINS)]
    common.append(F.col("n_words") - sum(common, F.lit(0)))
    long_enough = F.col("n_words") >= MIN_HISTOGRAM_WORDS
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    shares = measured.select(
        "doc_id", "language", "source", "n_words", "word_chars", F.col("classes")[0].cast("long").alias("n_symbols"), "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        F.when(long_enough, F.array(*(c / F.col("n_chars") for c in classes))).alias("characters"),
        F.when(long_enough, F.array(*(c / F.col("n_words") for c in common))).alias("words"))

    far = F.coalesce(F.col("character_distance") > MAX_CHARACTER_DISTANCE, F.lit(False)) | F.coalesce(F.col("word_distance") > MAX_WORD_DISTANCE, F.lit(False))
    return (shares.join(_usual_histograms(shares), "language", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    jensen_shannon(F.col("characters"), F.col("usual_characters")).alias("character_distance"),
                    jensen_shannon(F.col("words"), F.col("usual_words")).alias("word_distance"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~(F.col("base_failed") | far)).alias("kept"), "character_distance", "word_distance"))

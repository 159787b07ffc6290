"""Allow or block web addresses: host and path rules first, a learned model for the rest.

The model is gradient-boosted trees over lexical features of the address:
lengths, depth, digit ratio, entropy, parameters, and how often addresses
under the same suffix were bad among the labelled ones.
"""

from __future__ import annotations

import random
import string

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = ("url_length", "host_length", "labels", "depth", "digit_ratio", "host_digits", "hyphens", "entropy",
            "parameters", "longest_part", "suffix_risk")
#: Strength of the overall rate in a suffix's own rate, in addresses.
SUFFIX_PRIOR = 10

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def match_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule ``host/path`` that fits a host, or a subdomain of it, and the beginning of the path."""
    found = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


#: Words of which the labelled examples are made; addresses of ordinary sites name subjects, those of link farms promise gains.
_SUBJECTS = ("garden history music science travel kitchen library weather football city museum language planet river school engine theatre "
             "market health design camera bicycle chess poetry bridge climate").split()
_LURES = "free win casino bonus pills cheap loan prize crypto hot deal slots jackpot adult viagra rich".split()


def example_addresses(count: int = 800, seed: int = 5) -> list[tuple[str, int]]:
    """Invented addresses, labelled 1 for link farms, scams, trackers and what is no web address, 0 for ordinary pages.

    Ordinary ones follow common conventions of news sites, wikis, shops, forums,
    manuals and archives; the others what guides to unwanted mail and links warn of.
    """
    pick = random.Random(seed)
    code = lambda n: "".join(pick.choice(string.ascii_lowercase + string.digits) for _ in range(n))
    words = lambda n, mark="-": mark.join(pick.choice(_SUBJECTS) for _ in range(n))
    number = lambda digits: pick.randint(1, 10 ** digits)
    # A third of both kinds has a rare ending, so that the trees learn not to judge by endings they do not know.
    suffix = lambda usual: pick.choice(usual.split()) if pick.random() < 0.65 else pick.choice(string.ascii_lowercase) + pick.choice(string.ascii_lowercase)

    def ordinary() -> str:
        host = pick.choice(["", "www.", "blog.", "docs.", "forum.", "en.", "shop."]) + words(pick.randint(1, 2), pick.choice(["", "-"]))
        path = pick.choice([
            f"{pick.randint(1998, 2026)}/{pick.randint(1, 12):02d}/{words(4)}", f"wiki/{words(2, '_').title()}", f"{words(1)}/{words(3)}.html", f"news/{words(5)}-{number(6)}",
            f"products/{number(5)}/{words(2)}", f"threads/{words(4)}.{number(6)}/", f"docs/v{number(1)}/{words(1)}/{words(2)}", f"{pick.choice(['about', 'contact', 'archive', ''])}",
            f"index.php?id={number(4)}", f"search?q={words(1)}&page={number(1)}", f"{words(1)}/{number(4)}#{words(1)}", f"~{words(1)}/{words(1)}.pdf",
            f"{pick.choice(['node', 'questions', 'p', 'item', 'story', 'photo'])}/{number(pick.randint(2, 7))}{pick.choice(['', '', '/', '.html'])}"])
        return f"{pick.choice(['http', 'https', 'https'])}://{host}.{suffix('com org net edu de fr es co.uk info')}/{path}"

    def unwanted() -> str:
        if pick.random() < 0.1:
            return pick.choice(["", f"javascript:open({number(3)})", f"mailto:{words(1)}@{words(1)}.com", words(1), f"/{words(1)}"])
        host = "-".join(pick.sample(_LURES, pick.randint(2, 3)) + [str(number(4))] * pick.randint(0, 1))
        end = suffix("xyz top click info biz online com net org")
        return pick.choice([
            f"http://{pick.choice(['', code(8) + '.', 'www.'])}{host}.{end}/{pick.choice(['', code(12) + '/', 'go/' + code(20)])}",
            f"http://{code(14)}.{end}/{code(10)}.php?{'&'.join(f'{code(3)}={code(pick.randint(8, 30))}' for _ in range(pick.randint(2, 6)))}",
            f"http://{'.'.join(str(pick.randint(1, 254)) for _ in range(4))}/{pick.choice(_LURES)}/{code(8)}.exe",
            f"https://{host}.{end}/?{code(4)}={code(24)}&{pick.choice(['aff', 'clickid', 'subid'])}={number(9)}"])

    return [(unwanted(), 1) if k % 2 else (ordinary(), 0) for k in range(count)]


def _lexical(urls: DataFrame) -> DataFrame:
    """``urls`` with the lexical features of its columns url, host and path."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    size = F.greatest(F.length(url), F.lit(1))
    letters = F.array_distinct(F.split(url, ""))

    def surprise(letter: Column) -> Column:
        share = (F.length(url) - F.length(F.replace(url, letter, F.lit("")))) / size
        return F.when(share > 0, -share * F.log2(share)).otherwise(0.0)
    return urls.withColumns({
        "url_length": F.length(url), "host_length": F.length(host), "labels": F.size(F.split(host, r"\.")),
        "depth": F.size(F.array_remove(F.split(path, "/"), "")), "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / size,
        "host_digits": F.regexp_count(host, F.lit("[0-9]")), "hyphens": F.regexp_count(host, F.lit("-")),
        "entropy": F.aggregate(letters, F.lit(0.0), lambda total, letter: total + surprise(letter)),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")),
        "longest_part": F.array_max(F.transform(F.split(url, "[/?&=.-]"), lambda part: F.length(part))),
        "suffix": F.substring_index(host, ".", -1),
    })


def _features(urls: DataFrame, risks: dict[str, float], usual: float) -> DataFrame:
    risk = F.lit(usual)
    for suffix, value in sorted(risks.items()):
        risk = F.when(F.col("suffix") == suffix, value).otherwise(risk)
    return _lexical(urls).withColumn("suffix_risk", risk)


class UrlModel:
    """Boosted trees fitted to a bounded table of labelled addresses ``(url, bad)``."""

    def __init__(self, labelled: DataFrame, trees: int = 12, depth: int = 3):
        parsed = labelled.select("url", F.col("bad").cast("double").alias("bad"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
        rates = _lexical(parsed).groupBy("suffix").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()
        self.usual = sum(r["bad"] for r in rates) / sum(r["n"] for r in rates)
        self.risks = {r["suffix"]: (r["bad"] + SUFFIX_PRIOR * self.usual) / (r["n"] + SUFFIX_PRIOR) for r in rates}
        steps = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                 GBTClassifier(labelCol="bad", maxIter=trees, maxDepth=depth, seed=1)]
        self.model: PipelineModel = Pipeline(stages=steps).fit(_features(parsed, self.risks, self.usual).coalesce(1))

    def mark(self, urls: DataFrame) -> DataFrame:
        """``urls`` (url, host, path and more) with a column ``bad``: 1.0 for addresses that look bad."""
        scored = self.model.transform(_features(urls, self.risks, self.usual))
        return scored.select(*urls.columns, F.col("prediction").alias("bad"))


def example_model(spark: SparkSession) -> UrlModel:
    return UrlModel(spark.createDataFrame(example_addresses(), "url string, bad int"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], model: UrlModel | None = None,
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Verdict for every row's address.

    ``rules`` are pairs of a verdict (``allow`` or ``block``) and ``host/path``;
    the longest rule that fits decides, else the model.  Returns ``(page_id,
    host, path, rule, verdict)``.  An address that is null or has no ``://``
    has an empty host and path and fits no rule; the model judges it as an empty
    address.  Repeated rows are judged each.
    """
    model = model or example_model(pages.sparkSession)
    urls = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"),
                        host_of(F.col(url_column)).alias("host"), path_of(F.col(url_column)).alias("path"))
    verdict = F.when(F.col("bad") > 0, "block").otherwise("allow")
    for name, rule in rules:
        verdict = F.when(F.col("rule") == rule, name).otherwise(verdict)
    return (model.mark(urls).withColumn("rule", match_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", "rule", verdict.alias("verdict")))

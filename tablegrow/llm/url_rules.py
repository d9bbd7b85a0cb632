"""Allowing and blocking pages by URL: explicit rules first, a learned model for the rest.

The model is a logistic regression on hashed character n-grams of host and path,
fitted to a small table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules of the page filter: a host with its subdomains, and how the path begins.
PAGE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

#: Words in the host names of sites to block: gambling, adult content, medicine and money offers, spam, tracking, pirated software.
BLOCKED_WORDS = (
    "casino poker slots bets betting jackpot roulette adult porn xxx sex cams escort pills viagra pharma loans payday "
    "spam linkfarm clickbait ads adserver tracking tracker popads warez crack keygen torrent cheats"
).split()
#: Words in the host names of ordinary sites.
ALLOWED_WORDS = (
    "news garden recipes museum science travel library school music history weather sports football cinema theatre poems "
    "cooking kitchen health hospital doctor city county river mountain forest farm animals birds horses dogs physics "
    "chemistry biology maths astronomy nature climate energy solar trains cars bicycle flights hotels maps photos camera "
    "painting design fashion shoes books reading writing language grammar dictionary radio podcast journal magazine "
    "university college research students teachers children parents family wedding church community charity council "
    "zeitung garten rezepte reise schule musik jardin cuisine voyage ecole noticias cocina viajes escuela"
).split()
#: What both kinds of names have around such a word, and before and after them.
_BESIDE = ("best", "my", "online", "world", "club", "24", "top", "the", "daily", "shop", "free", "new")
_BEFORE, _ENDINGS = ("", "www.", "m.", "blog."), ("example.com", "example.org", "example.net", "test", "com", "org")
_PATHS = ("en/1", "de/2.html", "fr/3?page=2", "es/4/", "", "it/5#top")


def labelled_urls() -> list[tuple[str, int]]:
    """Made-up URLs that show the model what to block (1) and what to allow (0).

    Every word is in twelve names, with words, beginnings, endings and paths dealt alike to
    both kinds, so that only the words tell them apart.
    """
    out = []
    for label, words in ((1, BLOCKED_WORDS), (0, ALLOWED_WORDS)):
        for k, word in enumerate(words):
            for turn, beside in enumerate(_BESIDE):
                name = (f"{word}-{beside}", f"{beside}-{word}", word, f"{beside}{word}")[(k + turn) % 4]
                before, ending = _BEFORE[(k + turn // 4) % 4], _ENDINGS[(k + turn) % 6]
                out.append((f"https://{before}{name}.{ending}/{_PATHS[(k + turn // 2) % 6]}", label))
    return out


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else null."""

    def fits(rule: str) -> Column:
        site, slash, start = rule.partition("/")
        return ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)

    longest_first = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in longest_first], F.lit(None).cast("string"))


def _ngrams(text: Column, n: int) -> Column:
    """All runs of ``n`` characters; a shorter text is its own."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - (n - 1), F.lit(1)))
    return F.transform(starts, lambda start: F.substring(text, start, F.lit(n)))


def _with_ngrams(urls: DataFrame) -> DataFrame:
    text = F.concat(F.lit("^"), url_host(F.col("url")), url_path(F.col("url")), F.lit("$"))
    return HashingTF(inputCol="ngrams", outputCol="features", numFeatures=1 << 16, binary=True).transform(
        urls.withColumn("ngrams", F.concat(*[_ngrams(text, n) for n in (3, 4, 5)]))
    )


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``allow`` or ``block`` for every URL.

    Columns ``id_col``, ``host``, ``path``, ``rule`` (null if none fits),
    ``block_score`` (the model's) and ``verdict``: the rule's, else block from a
    score of 0.5.  ``labelled`` is a small table of ``url`` and ``label`` (1 is
    block); unless it shows both kinds, only rules block.  Null URLs have an empty
    host and path; repeated rows stay; an empty table gives no rows.
    """
    known = labelled.where("url IS NOT NULL AND label IS NOT NULL")
    if known.select("label").distinct().count() < 2:
        score = lambda urls: urls.withColumn("block_score", F.lit(0.0))
    else:
        model = LogisticRegression(maxIter=50, regParam=0.05).fit(_with_ngrams(known))
        score = lambda urls: model.transform(_with_ngrams(urls)).withColumn("block_score", F.get(vector_to_array("probability"), F.lit(1)))
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    scored = score(urls)
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = scored.select(
        F.col("id").alias(id_col),
        host.alias("host"),
        path.alias("path"),
        matching_rule(host, path, rules).alias("rule"),
        "block_score",
    )
    by_rule = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()], F.lit(None))
    return judged.withColumn("verdict", F.coalesce(by_rule, F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")))


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on every page's URL."""
    labelled = spark.createDataFrame(labelled_urls(), "url string, label int")
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), labelled, PAGE_RULES)

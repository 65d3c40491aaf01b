"""URL filter: host and path rules first, then a logistic regression on hashed character n-grams.

Everything runs in Spark's own operators: string functions cut the urls,
Spark ML hashes their n-grams and fits and applies the regression.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Name parts of sites that text corpora leave out (gambling, pharmacy spam, adult pages, link farms, ad servers), and of ordinary sites.
UNWANTED = """casino casino-win poker-room jackpot slots bets free-bets sports-betting win-cash lottery-win cheap-pills pills-online
pharmacy-deals viagra-shop adult adult-x adult-video xxx-tube sex-cams escort-dates spam spam-farm link-farm seo-farm click-farm ads
ads-track ad-server adserver ads-click tracker track-pixel popunder warez-crack free-download-crack payday-loans""".split()
ORDINARY = """news daily-news weather library museum archive university school research science history journal magazine recipes garden travel
maps health hospital council parliament law courts museum-shop books music theatre cinema football chess astronomy physics chemistry biology
geology languages dictionary encyclopedia forum questions manuals software kernel compiler docs developer blog notes letters poetry essays
painting photos trains buses airport harbour bridge river mountain forest island village city community family kitchen baker farmer
carpenter workshop tools bicycle sailing running stadium festival radio orchestra notary insurance bank exchange market tenders jobs
weather-station northern-theatre the-herald the-tribune national-post brother-and-son""".split()


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a url; both empty if it is null or has no ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path`` without a scheme) that fits: its host or a subdomain, and a path that starts with the rule's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def labelled_urls(spark: SparkSession) -> DataFrame:
    """A small labelled table, ``url`` and ``label`` (1: unwanted), of sites named after the lists above."""
    site = F.explode(F.array(*[F.struct(F.lit(float(label)).alias("label"), F.lit(n).alias("name")) for label, names in ((1, UNWANTED), (0, ORDINARY)) for n in names]))
    page = F.explode(F.array(*map(F.lit, ("://{}.example.com/en/1234", "://www.{}.example.net/de/77.html", "://m.{}.example.org/fr/905/", "://blog.{}.example.com/es/6310"))))
    return spark.range(1).select(site.alias("site")).select("site", page.alias("page")).select(F.replace("page", F.lit("{}"), F.col("site.name")).alias("url"), "site.label")


def _ngrams(text: Column, size: int, mark: str) -> Column:
    places = F.sequence(F.lit(1), F.greatest(F.length(text) - (size - 1), F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(size))))


def _with_ngrams(urls: DataFrame, host: str, path: str, sizes: tuple[int, ...]) -> DataFrame:
    """Adds ``url_ngrams``: distinct character n-grams of host and path, each marked with the part it comes from."""
    parts = [_ngrams(F.concat(F.lit("^"), F.col(c), F.lit("$")), n, mark) for mark, c in (("h", host), ("p", path)) for n in sizes]
    return urls.withColumn("url_ngrams", F.array_distinct(F.flatten(F.array(*parts))))


def fit_url_model(labelled: DataFrame, buckets: int = 1 << 14, sizes: tuple[int, ...] = (3, 4), penalty: float = 0.002) -> PipelineModel:
    """Fit the regression on a table of ``url`` and ``label``; null labels are left out."""
    host, path = host_and_path(F.col("url"))
    rows = _with_ngrams(labelled.where("label is not null").select(host.alias("url_host"), path.alias("url_path"), F.col("label").cast("double").alias("label")), "url_host", "url_path", sizes)
    return Pipeline(stages=[
        HashingTF(inputCol="url_ngrams", outputCol="url_features", numFeatures=buckets, binary=True),
        LogisticRegression(featuresCol="url_features", labelCol="label", regParam=penalty, maxIter=60, standardization=False, probabilityCol="url_probability", rawPredictionCol="url_raw", predictionCol="url_prediction"),
    ]).fit(rows)


def judge_urls(pages: DataFrame, rules: dict[str, str], model: PipelineModel, threshold: float = 0.5, sizes: tuple[int, ...] = (3, 4), key: str = "page_id", url: str = "url") -> DataFrame:
    """Judge every url: ``key``, ``host``, ``path``, ``rule``, ``score`` (chance of an unwanted site), ``verdict``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest fitting
    rule decides, else the model does.  A null url, or one without ``://``, has
    an empty host and path and is judged like any other.  Repeated rows stay.
    """
    host, path = host_and_path(F.col(url))
    rows = pages.select(F.col(key).alias("page_key"), host.alias("host"), path.alias("path"))
    scored = model.transform(_with_ngrams(rows, "host", "path", sizes)).withColumn("score", vector_to_array("url_probability")[1])
    verdict = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(decision)).otherwise(verdict)
    return scored.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).select(F.col("page_key").alias(key), "host", "path", "rule", "score", verdict.alias("verdict"))

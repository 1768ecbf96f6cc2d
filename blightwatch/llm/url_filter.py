"""Judge URLs: rules for hosts and paths first, then gradient-boosted trees on the URL's letters.

All steps are DataFrame expressions and Spark ML stages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blightwatch.plans.output import stored

#: (rule, verdict): a host, then the start of a path.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
# The trees are fitted on at most this many labelled URLs, drawn by a hash.
TRAINING_ROWS = 20_000
# The table of suffixes is broadcast up to this many rows (a few MB); above, Spark chooses the join.
BROADCAST_ROWS = 100_000

FEATURES = ("length", "host_length", "depth", "host_parts", "digit_ratio", "entropy", "parameters", "hyphens", "longest_part", "suffix_share", "suffix_length")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of a URL; both empty if it is NULL or has no ``://``."""
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, _PARTS, 1), _UPPER, _LOWER), F.regexp_extract(text, _PARTS, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits (rule, verdict), or NULL.  A rule fits its host and all subdomains."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the FEATURES that a URL shows by itself, and its suffix, to rows with url, host and path.

    NULL and empty URLs have zeros.  ``with_suffix_share`` adds the last feature.
    """
    text = F.coalesce(F.col("url"), F.lit(""))
    size = F.greatest(F.length(text), F.lit(1)).cast("double")
    digits = F.length(F.regexp_replace(text, "[^0-9]", ""))
    letters = F.array_sort(F.split(text, ""))
    # entropy from the sorted letters: a run that ends at i and began at b adds its length times its logarithm
    runs = F.aggregate(
        letters,
        F.struct(F.lit("").alias("last"), F.lit(0.0).alias("run"), F.lit(0.0).alias("sum")),
        lambda a, c: F.when(a["last"] == c, F.struct(c.alias("last"), (a["run"] + 1).alias("run"), a["sum"].alias("sum"))).otherwise(
            F.struct(c.alias("last"), F.lit(1.0).alias("run"), (a["sum"] + a["run"] * F.log2(F.greatest(a["run"], F.lit(1.0)))).alias("sum"))
        ),
        lambda a: a["sum"] + a["run"] * F.log2(F.greatest(a["run"], F.lit(1.0))),
    )
    suffix = F.element_at(F.split("host", r"\."), -1)
    return urls.withColumns(
        {
            "length": F.length(text).cast("double"),
            "host_length": F.length("host").cast("double"),
            "depth": F.length(F.regexp_replace("path", "[^/]", "")).cast("double"),
            "host_parts": F.size(F.split("host", r"\.")).cast("double"),
            "digit_ratio": digits / size,
            "entropy": F.log2(size) - runs / size,
            "parameters": F.when(text.contains("?"), F.size(F.split(F.substring_index(text, "?", -1), "&"))).otherwise(0).cast("double"),
            "hyphens": F.length(F.regexp_replace(text, "[^-]", "")).cast("double"),
            "longest_part": F.array_max(F.transform(F.split("path", "/"), F.length)).cast("double"),
            "suffix": suffix,
            "suffix_length": F.length(suffix).cast("double"),
        }
    )


def suffix_shares(urls: DataFrame, labelled: DataFrame) -> DataFrame:
    """Each suffix's share of all URLs: suffix, suffix_share.

    Left out are suffixes whose labels are all alike.  They would say no more than that the labels' authors
    looked at one side of them, and the trees would pass that on to every other URL there.
    """
    total = max(urls.count(), 1)
    shares = urls.groupBy("suffix").agg((F.count("*") / total).alias("suffix_share"))
    one_sided = labelled.groupBy("suffix").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low = high")
    return shares.join(one_sided, "suffix", "left_anti")


def with_suffix_share(rows: DataFrame, shares: DataFrame) -> DataFrame:
    """Add suffix_share, 0 for a suffix that ``shares`` (a stored table) does not have."""
    small = F.broadcast(shares) if shares.count() <= BROADCAST_ROWS else shares
    return rows.join(small, "suffix", "left").fillna(0.0, ["suffix_share"])


def train(labelled: DataFrame, limit: int = TRAINING_ROWS) -> PipelineModel:
    """Fit the trees on rows with FEATURES and a 0/1 label, at most ``limit`` of them."""
    drawn = labelled.orderBy(F.xxhash64("url"), "url").limit(limit)
    trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=10, maxDepth=4, seed=1)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), trees]).fit(drawn)


def judge_urls(spark: SparkSession, pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) for rows with page_id and url.

    The longest fitting rule decides.  The trees judge the other URLs; they learn from ``labelled`` (url, and
    label 1 to block or 0 to allow), or without it from the URLs of ``pages`` that rules fit.  If no URL is
    labelled or all are alike, the others take the one verdict there is, or allow.  Every row of ``pages``
    gives one row, repeats included; a NULL URL has an empty host and path.  Other columns are ignored.
    """

    def features(df: DataFrame, *more: Column | str) -> DataFrame:
        host, path = host_and_path(F.col("url"))
        return lexical_features(df.select(F.col("url").cast("string"), host.alias("host"), path.alias("path"), *more))

    rows = features(pages, "page_id").withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    rows = stored(spark, rows, "url-features")
    if labelled is None:
        known = rows.where("found IS NOT NULL").withColumn("label", (F.col("found.verdict") == "block").cast("double"))
    else:
        known = stored(spark, features(labelled.where("label IN (0, 1)"), F.col("label").cast("double")), "labelled-urls")
    seen = known.agg(F.min("label"), F.max("label")).first()
    if seen[0] == seen[1]:
        judged = rows.withColumn("prediction", F.lit(seen[0] or 0.0))
    else:
        shares = stored(spark, suffix_shares(rows, known), "suffix-shares")
        judged = train(with_suffix_share(known, shares).select("url", *FEATURES, "label")).transform(with_suffix_share(rows, shares))
    learned = F.when(F.col("prediction") > 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", learned).alias("verdict"))

"""URL filters: rules on hosts and path prefixes, matched through hashed expressions.

A rule names a host, which stands for all its subdomains, and the start of a
path. Each URL is expanded into the host suffixes and path prefixes that a rule
could name. The expressions meet the rules in an equi-join on the first 32 bits
of their SHA-256; the full digest then confirms a match, and the longest rule
wins. The work is done once per distinct host and path.

Defined results: a null URL, or one without ``://``, has an empty host and path
and matches no rule; a null or empty rule host never matches; of two equal
rules, ``block`` wins; an empty rule table allows everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.session import table_path

RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url):
    """Host (A-Z lower-cased) and path of a URL column, empty where there is none."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.regexp_extract(url, _PARTS, 2)


def rule_table(spark: SparkSession, rules=RULES) -> DataFrame:
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def judge_urls(urls: DataFrame, rules: DataFrame, otherwise: str = "allow", url: str = "url") -> DataFrame:
    """``urls`` with host, path, rule and verdict; ``otherwise`` is the verdict where no rule fits.

    What is known about the rules beforehand is only which pairs of label count
    and path length occur in them. A URL is expanded into those shapes alone, so
    the expansion is bounded by the rules and finds every rule that fits.
    """
    rules = rules.where("host <> '' and path is not null and verdict is not null").groupBy("host", "path").agg(
        F.max("verdict").alias("rule_verdict")
    )
    labels = F.size(F.split("host", r"\."))
    shapes = [(r[0], r[1]) for r in rules.select(labels, F.length("path")).distinct().collect()]
    digest = lambda host, path: F.sha2(F.concat(host, F.lit("\n"), path), 256)
    keyed = rules.select(
        F.concat("host", "path").alias("rule"), "rule_verdict", digest(F.col("host"), F.col("path")).alias("rule_digest")
    ).withColumn("prefix", F.substring("rule_digest", 1, 8))

    host, path = host_and_path(F.col(url))
    own = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    rows = urls.select(F.struct(*own).alias("page"), host.alias("host"), path.alias("path"))
    if not shapes:
        return rows.select("page.*", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    places = rows.select("host", "path").distinct()
    fits = lambda n, size: (labels >= n) & (F.length("path") >= size)
    expressions = F.array_compact(
        F.array(*[F.when(fits(n, size), digest(F.substring_index("host", ".", -n), F.substring("path", 1, size))) for n, size in shapes])
    )
    found = (
        places.select("host", "path", F.explode(expressions).alias("digest"))
        .withColumn("prefix", F.substring("digest", 1, 8))
        .join(keyed, "prefix")
        .where("digest = rule_digest")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule"), "rule", "rule_verdict")).alias("best"))
        .select("host", "path", "best.rule", "best.rule_verdict")
    )
    verdict = F.coalesce("rule_verdict", F.lit(otherwise)).alias("verdict")
    return rows.join(found, ["host", "path"], "left").select("page.*", "host", "path", "rule", verdict)


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every stored page's URL."""
    pages = spark.read.parquet(table_path(base_dir, "pages")).select("page_id", "url")
    return judge_urls(pages, rule_table(spark)).select("page_id", "host", "path", "rule", "verdict")

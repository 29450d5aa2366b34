"""URL filters: fixed host and path rules, and token combinations mined from labelled pages."""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.storage import settled
from settlekit.sources.tables import read_table


class SiteRule(NamedTuple):
    """Verdict for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


SITE_RULES = (
    SiteRule("net", "/", "block"),
    SiteRule("example.net", "/en/", "allow"),
    SiteRule("example.com", "/de/", "block"),
    SiteRule("org", "/fr/", "allow"),
)
UNWANTED = "is unwanted"
PAGE_NUMBER = r"^path (?:.*[^A-Za-z0-9])?[0-9]+(?:[^A-Za-z0-9]|$)"


def url_part(url: str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def with_parts(pages: DataFrame) -> DataFrame:
    """Add host (A to Z in lower case), path and tokens; a url that is null or has no ``://`` has empty parts.

    Tokens are the labels of the host and the parts of the path. Parts of the path with a number of its own,
    such as ``12`` or ``page-12.html``, number single pages and are left out.
    """
    named = F.concat(
        F.transform(F.split("host", r"\."), lambda t: F.concat(F.lit("host "), t)),
        F.transform(F.split("path", "/"), lambda t: F.concat(F.lit("path "), t)))
    return (
        pages.withColumn("host", F.translate(url_part("url", 1), string.ascii_uppercase, string.ascii_lowercase))
        .withColumn("path", url_part("url", 2))
        .withColumn("tokens", F.array_sort(F.array_distinct(F.filter(named, lambda t: ~t.rlike(PAGE_NUMBER + "| $")))))
    )


def longest_rule(rules: tuple[SiteRule, ...], value: str) -> Column:
    """``value`` ("verdict", or "name" such as ``example.net/en/``) of the longest rule that fits, else null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        found = rule.host + rule.path if value == "name" else rule.verdict
        chosen = F.when(fits & F.col("path").startswith(rule.path), F.lit(found)).otherwise(chosen)
    return chosen


def mine_rules(labelled: DataFrame, min_pages: int = 20, min_confidence: float = 0.6) -> DataFrame:
    """Token combinations that mark unwanted pages: columns rule (number), token, and tokens (how many it has).

    ``labelled`` has tokens and unwanted. A rule is kept if at least ``min_pages`` labelled pages,
    however many there are in all, hold all its tokens and are unwanted, and these are ``min_confidence``
    of all pages that hold them. The result is an inverted index: one row for each token of a rule.
    """
    baskets = settled(labelled.where("unwanted is not null").select(
        F.when(F.col("unwanted"), F.concat("tokens", F.array(F.lit(UNWANTED)))).otherwise(F.col("tokens")).alias("items")))
    pages = baskets.count()
    if pages < min_pages:
        return baskets.sparkSession.createDataFrame([], "rule long, token string, tokens int")
    support = (min_pages - 0.5) / pages  # rounded up to min_pages when counted
    rules = FPGrowth(minSupport=support, minConfidence=min_confidence).fit(baskets).associationRules
    return rules.where(F.element_at("consequent", 1) == UNWANTED).select(
        F.xxhash64(F.array_sort("antecedent")).alias("rule"), F.explode("antecedent").alias("token"),
        F.size("antecedent").alias("tokens"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[SiteRule, ...] = SITE_RULES) -> DataFrame:
    """Allow or block every page by its url.

    ``pages`` has page_id and url; ``labelled`` has url and unwanted. The longest fitting site rule decides. Where
    none fits, a page is blocked if its url holds all tokens of a mined rule, and allowed otherwise.
    Returns page_id, host, path, rule (that decided, else null) and verdict. Null urls have empty
    parts and are allowed; repeated rows stay; with no or few labels only site rules block.
    """
    mined = settled(mine_rules(with_parts(labelled)))
    parts = with_parts(pages.select("page_id", "url"))
    # Pages of one site section share their tokens, so each different set is looked up once.
    caught = (
        parts.select("tokens").distinct().select(F.col("tokens").alias("held"), F.explode("tokens").alias("token"))
        .join(mined, "token").groupBy("held", "rule").agg(F.count(F.lit(1)).alias("n"), F.first("tokens").alias("tokens"))
        .where("n = tokens").select("held").distinct().withColumn("caught", F.lit(True))
    )
    return parts.join(caught, F.col("tokens") == F.col("held"), "left").select(
        "page_id", "host", "path", longest_rule(rules, "name").alias("rule"),
        F.coalesce(longest_rule(rules, "verdict"), F.when(F.col("caught"), "block").otherwise("allow")).alias("verdict"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's url, with rules mined from the labels of the documents that pages show.

    A page's path ends with the number of its document; toxic and low-quality ones are unwanted.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("unwanted"))
    number = F.regexp_extract(url_part("url", 2), r"([0-9]{1,18})[^0-9/]*/?$", 1)
    labelled = pages.withColumn("doc_id", number.try_cast("bigint")).join(labels, "doc_id")
    return judge_urls(pages, labelled.select("url", "unwanted"))

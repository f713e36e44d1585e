"""URL filters: explicit host and path rules, then rules mined from labelled pages.

Spark's FP-growth finds combinations of URL tokens that occur with a bad label;
combinations with enough support and confidence block a page.  Pages are
matched through an inverted index from a rule's rarest token to the rule.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import run_folder
from quarry.sources.tables import read_table

# (host, path, verdict): a rule holds for the host, its subdomains and all paths below.
HOST_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
              ("org", "/fr/", "allow")]
BAD = "label:bad"
MIN_SUPPORT = 0.002
# A combination seen on fewer labelled pages than this says nothing, however small the table.
MIN_PAGES = 30
MIN_CONFIDENCE = 0.6


def url_parts(url: Column) -> tuple[Column, Column]:
    """``(host, path)``: what follows the first ``://``; both empty without one."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    whole = F.coalesce(url, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.translate(F.regexp_extract(whole, pattern, 1), upper, upper.lower()),
            F.regexp_extract(whole, pattern, 2))


def explicit_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """``(rule, verdict)`` of the longest rule that fits, null where none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for h, p, v in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == h) | host.endswith("." + h)) & path.startswith(p)
        rule, verdict = F.when(fits, h + p).otherwise(rule), F.when(fits, v).otherwise(verdict)
    return rule, verdict


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels, hyphenated words and path segments; numbers are left out."""
    pieces = F.split(F.concat_ws("/", host, F.lower(path)), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(pieces, lambda t: (t != "") & ~t.rlike(r"^\p{N}+$")))


def mine_rules(pages: DataFrame, min_support: float = MIN_SUPPORT, min_pages: int = MIN_PAGES,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame | None:
    """Token combinations that mark bad pages: columns tokens, confidence, support.

    ``pages`` has tokens and bad (boolean) for every labelled page.  None when
    there are too few labelled pages for any combination to count.
    """
    n = pages.count()
    if n < min_pages:
        return None
    items = F.when(F.col("bad"), F.array_append("tokens", F.lit(BAD))).otherwise(F.col("tokens"))
    model = FPGrowth(itemsCol="items", minSupport=max(min_support, min_pages / n), minConfidence=min_confidence).fit(
        pages.where(F.size("tokens") > 0).select(items.alias("items")))
    return (model.associationRules.where(F.col("consequent") == F.array(F.lit(BAD)))
            .select(F.sort_array("antecedent").alias("tokens"), "confidence", "support"))


def matched_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Ids of pages that hold every token of some rule, each once.

    A rule is found by its rarest token alone, so a very common token (a top
    level domain) brings up only the rules that have nothing rarer.
    """
    count = rules.select(F.explode("tokens").alias("token")).groupBy("token").count()
    index = (rules.select("tokens", F.explode("tokens").alias("token")).join(count, "token")
             .groupBy("tokens").agg(F.min_by("token", F.struct("count", "token")).alias("token")))
    found = pages.select("page_id", "tokens", F.explode("tokens").alias("token")).join(
        index.withColumnRenamed("tokens", "needed"), "token")
    return found.where(F.size(F.array_except("needed", "tokens")) == 0).select("page_id").distinct()


def judge_urls(pages: DataFrame, labels: DataFrame, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Every page's host, path, explicit rule and verdict.

    ``labels`` has page_id and bad (boolean, null: unlabelled).  The verdict is
    that of the longest explicit rule; else ``block`` where a mined combination
    matches, and ``allow`` otherwise.  Null URLs and URLs without ``://`` have
    an empty host and path and no tokens, so they are allowed.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    tokens = parts.withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    known = labels.where("bad is not null").groupBy("page_id").agg(F.max("bad").alias("bad"))
    mined = mine_rules(tokens.join(known, "page_id").select("tokens", "bad"))
    rule, verdict = explicit_rule(F.col("host"), F.col("path"), rules or HOST_RULES)
    judged = parts.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("explicit"))
    if mined is None:
        return judged.select("page_id", "host", "path", "rule", F.coalesce("explicit", F.lit("allow")).alias("verdict"))
    # Written once: the rules are few, and mining is not repeated for each use.
    folder = run_folder(pages.sparkSession, "url-rules")
    mined.write.parquet(folder)
    hits = matched_pages(tokens, pages.sparkSession.read.parquet(folder)).withColumn("mined", F.lit("block"))
    return judged.join(hits, "page_id", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("explicit", "mined", F.lit("allow")).alias("verdict"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every page's URL; a page is bad where the quality label of its id is 0."""
    labels = read_table(spark, tables, "labels").select(
        F.col("doc_id").alias("page_id"), (F.col("quality") == 0).alias("bad"))
    return judge_urls(read_table(spark, tables, "pages"), labels)

"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

Every distinct address is expanded into its host suffixes times its path
prefixes. The expansions meet the rules in an equi-join on the first digits
of their digests, as in safe-browsing lists; the full digest and the rest of
the rule's path are compared afterwards, and the longest fitting rule wins.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGEST_PREFIX = 8


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z lower-cased."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Text from the end of the host up to the first ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def _count(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def _expressions(rules: DataFrame) -> DataFrame:
    """Rules with the digest of their host and the folder part of their path."""
    folder = F.regexp_extract("path", r"(?s)^.*/", 0)
    return rules.select(
        F.col("host").alias("rule_host"),
        F.col("path").alias("rule_path"),
        F.col("verdict").alias("rule_verdict"),
        F.sha2(F.concat("host", folder), 256).alias("rule_digest"),
    ).withColumn("prefix", F.substring("rule_digest", 1, DIGEST_PREFIX))


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """One row per page row: its id, host, path, the rule that decides, and the verdict.

    ``rules`` has host, path and verdict (``allow`` or ``block``). A rule fits
    its host and all subdomains when the URL's path starts with the rule's;
    the longest rule wins, then the longer host, then ``block``. A URL that no
    rule fits has a null rule and the ``default`` verdict. Null URLs and those
    without ``://`` have an empty host and path. Repeated rows stay; other
    columns of ``pages`` are not read.
    """
    judged = pages.select(
        F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path")
    )
    rules = rules.filter(F.col("host").isNotNull() & F.col("path").isNotNull())
    # No expansion deeper than the deepest rule can match, so two numbers bound the expansion.
    depth = rules.agg(
        F.max(_count(F.col("host"), ".") + 1).alias("labels"), F.max(_count(F.col("path"), "/")).alias("folders")
    ).first()
    labels, folders = depth["labels"] or 1, depth["folders"] or 0
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(_count(F.col("host"), ".") + 1, F.lit(labels))),
        lambda k: F.call_function("substring_index", F.col("host"), F.lit("."), -k),
    )
    prefixes = F.transform(
        F.sequence(F.lit(0), F.least(_count(F.col("path"), "/"), F.lit(folders))),
        lambda k: F.when(k == 0, "").otherwise(
            F.concat(F.call_function("substring_index", F.col("path"), F.lit("/"), k), F.lit("/"))
        ),
    )
    expanded = (
        judged.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("folders"))
        .select("host", "path", "suffix", F.explode("folders").alias("folder"))
        .select("host", "path", F.sha2(F.concat("suffix", "folder"), 256).alias("digest"))
        .withColumn("prefix", F.substring("digest", 1, DIGEST_PREFIX))
    )
    winner = F.max(
        F.struct(
            (F.length("rule_host") + F.length("rule_path")).alias("size"),
            F.length("rule_host").alias("host_size"),
            F.col("rule_verdict").alias("verdict"),
            F.concat("rule_host", "rule_path").alias("rule"),
        )
    )
    fitting = (
        expanded.join(_expressions(rules), "prefix")
        .filter((F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path")))
        .groupBy("host", "path")
        .agg(winner.alias("winner"))
    )
    return judged.join(fitting, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("winner.rule").alias("rule"),
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )

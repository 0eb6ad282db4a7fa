"""Allow or block page addresses by rules on hosts and paths.

A rule such as ``example.org/en/`` fits the host and all its subdomains where the path begins
with the rule's.  Each address is expanded into every pair of a host suffix and a path prefix
that a rule could have; the pairs meet the rules on a short hash prefix, full digests confirm
the match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadops.llm.texts import ascii_lower, keeps_names

HASH_PREFIX = 8  # hex digits that the join compares before whole digests are


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


@keeps_names
def filter_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the winning ``rule`` and its ``verdict``.

    ``rules`` holds (``host``, ``path``, ``verdict``) with hosts in lower case.  The longest rule
    wins; among equally long ones (or one rule given twice) ``block`` does, then the first by
    code point.  An address that no rule fits, also a NULL or malformed one, gets a NULL rule
    and ``otherwise``.  Input columns with an output's name are replaced.

    Addresses are matched once each, so repeated rows cost one match.  The longest path of a
    rule bounds the number of prefixes; it is read from the rules when the plan runs.
    """
    known = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        _digest(F.col("host"), F.col("path")).alias("rule_digest"), F.concat("host", "path").alias("rule"),
        F.col("verdict").alias("rule_verdict"), F.length("path").alias("path_length"))
    lengths = known.select("path_length").distinct().agg(F.collect_set("path_length").alias("lengths"))

    urls = pages.select(F.col(url_col).alias("address")).where(F.col("address").isNotNull()).distinct()
    parts = urls.select("address", url_host(F.col("address")).alias("h"), url_path(F.col("address")).alias("p"),
                        lengths.scalar().alias("lengths"))
    labels = F.split("h", r"\.", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.transform(F.filter("lengths", lambda n: n <= F.length("p")), lambda n: F.substring(F.col("p"), F.lit(1), n))
    expressions = (parts.where(F.col("h") != "")
                   .select("address", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
                   .select("address", "suffix", F.explode("prefixes").alias("prefix"))
                   .select("address", _digest(F.col("suffix"), F.col("prefix")).alias("digest")))

    rank = F.struct(F.length("rule").alias("length"), (F.col("rule_verdict") == "block").alias("blocks"))
    confirmed = F.when(F.col("digest") == F.col("rule_digest"), F.struct(rank.alias("rank"), "rule", "rule_verdict"))
    won = (expressions.join(known, F.substring("digest", 1, HASH_PREFIX) == F.substring("rule_digest", 1, HASH_PREFIX))
           .groupBy("address").agg(F.max(confirmed).alias("best")))
    return (pages.join(won, F.col(url_col) == F.col("address"), "left")
            .select(*pages.columns, url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"),
                    F.col("best.rule").alias("rule"),
                    F.coalesce("best.rule_verdict", F.lit(otherwise)).alias("verdict")))

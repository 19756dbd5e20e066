"""Verdicts on URLs from pattern rules, of which each URL tries only those it may match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Parts of a URL between signs; rules are found by one of them.
TOKEN = "[a-z0-9]+"
RULE_FIELDS = "rule string, pattern string, literals array<string>, verdict string, weight int"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_path_rule(rule: str, verdict: str) -> tuple[str, str, list[str], str, int]:
    """A rule such as ``example.org/en/``: the host and its subdomains, and paths that start so.

    The longest such rule wins, and any of them over a plain pattern.
    """
    host, _, path = rule.partition("/")
    quoted = lambda text: "".join(c if c.isalnum() or c in "/-_" else f"\\{c}" for c in text)
    # Only whole tokens can fetch a rule; the path's last one may go on in the URL.
    whole = host.split(".") + [part for part in path.split("/")[:-1] if part]
    literals = [t for t in whole if t.isascii() and t.isalnum() and t == t.lower()]
    return rule, f"^([^/]*\\.)?{quoted(host)}/{quoted(path)}", literals, verdict, 1000 + len(rule)


def pattern_rule(name: str, pattern: str, literals: list[str], verdict: str) -> tuple[str, str, list[str], str, int]:
    """A regular expression on host and path; a URL that it matches has all ``literals`` as tokens."""
    return name, pattern, literals, verdict, 0


def rule_table(spark: SparkSession, rules: list[tuple]) -> DataFrame:
    """The rules as a table of literals, which no Python worker has to read."""
    names = [field.split()[0] for field in RULE_FIELDS.split(", ")]
    value = lambda v: F.array(*map(F.lit, v)).cast("array<string>") if isinstance(v, list) else F.lit(v)
    rows = F.array(*[F.struct(*[value(v).alias(name) for name, v in zip(names, rule)]) for rule in rules])
    return spark.range(1).select(F.inline(rows))


def judge_urls(pages: DataFrame, id_col: str, url_col: str, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Return id, host, path, rule and verdict of each page.

    Each rule is filed under the rarest of its literal tokens, counted over all URLs.  The
    tokens of a URL's host and path fetch the rules filed under them, and only these run their
    regular expressions.  The rule of the largest weight decides, then the first by name; with
    none, rule is null and the verdict is ``default``.  A URL that is null or has no ``://``
    has an empty host and path.  Pages that share a URL are judged once.
    """
    rows = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url"))
    parts = rows.withColumns({"host": url_host(F.col("_url")), "path": url_path(F.col("_url"))}).drop("_url")
    places = parts.select("host", "path").distinct()
    tokens = F.array_distinct(F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit(TOKEN), F.lit(0)))
    asked = places.select("host", "path", F.explode(tokens).alias("_token"))

    literals = rules.select("rule", F.explode("literals").alias("_token"))
    counts = asked.join(literals.select("_token").distinct(), "_token").groupBy("_token").agg(F.count("*").alias("_urls"))
    filed = (
        literals.join(counts, "_token", "left")
        .groupBy("rule").agg(F.min(F.struct(F.coalesce("_urls", F.lit(0)).alias("n"), "_token")).alias("_rarest"))
        .select("rule", F.col("_rarest._token").alias("_token")).join(rules, "rule").drop("literals")
    )
    matched = asked.join(filed, "_token").where(F.expr("rlike(concat(host, path), pattern)"))
    best = matched.groupBy("host", "path").agg(F.min(F.struct((-F.col("weight")).alias("w"), "rule", "verdict")).alias("_best"))
    return parts.join(best, ["host", "path"], "left").select(
        F.col("_id").alias(id_col), "host", "path", F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict"),
    )

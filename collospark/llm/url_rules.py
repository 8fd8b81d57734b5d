"""Blocking and allowing pages by pattern rules on their URLs.

A rule names a host (with all its subdomains) and the beginning of a path, such
as ``example.com/ads/``; ``*`` stands for any text. Rules are compiled to
regular expressions, but no URL meets more than a few of them: each rule is
indexed under its rarest literal token, counted over the URLs at hand, the
tokens of a URL fetch the rules filed under them, and only those are matched.
The work grows with the URLs and with the rules that could apply, not with
their product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collospark.llm.text import unused
from collospark.operators.joins import join_small

#: Rule and verdict. The longest rule that fits a URL decides.
SITE_RULES = [
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
]
DEFAULT_VERDICT = "allow"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TOKEN_BREAK = r"[^\p{L}\p{N}*]+"
NO_TOKEN = ""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII letters lower-cased; empty without one."""
    return F.translate(F.substring_index(_address(url), "/", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    address = _address(url)
    return F.substr(address, F.length(F.substring_index(address, "/", 1)) + F.lit(1))


def _address(url: Column) -> Column:
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + F.lit(3))).otherwise("")
    return F.substring_index(F.substring_index(rest, "?", 1), "#", 1)


def literal_tokens(rule: Column) -> Column:
    """Tokens that every URL fitting the rule holds whole: none cut off at the rule's end or at a ``*``."""
    tokens = F.split(F.lower(rule), TOKEN_BREAK)
    whole = F.slice(tokens, F.lit(1), F.size(tokens) - F.lit(1))
    return F.array_distinct(F.filter(whole, lambda t: (t != NO_TOKEN) & ~F.contains(t, F.lit("*"))))


def address_tokens(address: Column) -> Column:
    """Lower-case tokens of a host and path, and the one under which rules without a literal are filed."""
    return F.array_distinct(F.concat(F.split(F.lower(address), r"[^\p{L}\p{N}]+"), F.array(F.lit(NO_TOKEN))))


def rule_pattern(rule: Column) -> Column:
    """The regular expression of a rule, matched from the start of host and path."""
    return F.concat(F.lit(r"^(?:[^/]*\.)?\Q"), F.replace(rule, F.lit("*"), F.lit(r"\E.*\Q")), F.lit(r"\E"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest fitting ``rule`` and its ``verdict``.

    ``rules`` has ``rule`` and ``verdict``. Every row of ``pages`` stays, repeated
    ones included. A URL that no rule fits is allowed and has a null rule; so is a
    null or relative URL, whose host and path are empty. Of equally long rules the
    first in text order decides. Columns of ``pages`` named like the new ones
    are replaced.
    """
    seen = pages.select(F.col(url).alias("seen_url")).where(F.col("seen_url").isNotNull()).distinct()
    seen = seen.select("seen_url", F.concat(url_host(F.col("seen_url")), url_path(F.col("seen_url"))).alias("address"))
    tokens = seen.select("seen_url", "address", F.explode(address_tokens(F.col("address"))).alias("token"))

    rules = rules.select("rule", "verdict").where(F.col("rule").isNotNull()).distinct()
    literals = rules.select("rule", F.explode_outer(literal_tokens(F.col("rule"))).alias("token")).fillna(NO_TOKEN, ["token"])
    frequency = join_small(tokens, literals.select("token").distinct(), "token").groupBy("token").agg(F.count(F.lit(1)).alias("urls"))
    index = (literals.join(frequency, "token", "left").fillna(0, ["urls"])
             .groupBy("rule").agg(F.min(F.struct("urls", "token")).alias("rarest")).join(rules, "rule")
             .select("rule", "verdict", F.col("rarest.token").alias("token"), rule_pattern(F.col("rule")).alias("pattern")))

    fitting = join_small(tokens, index, "token").where(F.expr("address rlike pattern"))
    seen_url, found = (unused(name, pages.columns) for name in ("seen_url", "best"))
    best = fitting.groupBy(F.col("seen_url").alias(seen_url)).agg(
        F.min(F.struct((-F.length("rule")).alias("shortness"), "rule", "verdict")).alias(found))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return pages.select(*kept).join(best, F.col(url) == F.col(seen_url), "left").select(
        *kept, F.coalesce(url_host(F.col(url)), F.lit("")).alias("host"), F.coalesce(url_path(F.col(url)), F.lit("")).alias("path"),
        F.col(f"{found}.rule").alias("rule"), F.coalesce(f"{found}.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))

"""URL filters: allow or block each URL by a list of pattern rules.

Every rule is stored under its rarest literal token, counted over the URLs at
hand.  A URL looks up the rules stored under its own tokens and runs only those
rules' regular expressions.  The rule index is one row that Spark computes and
hands to every task, so URLs are judged where they are read: nothing is
exchanged, and no Python runs on the executors.

Rules are of two kinds:

* ``host/path`` (:func:`host_rule`) holds for a host with all its subdomains
  and the paths that start with the given one;
* a filter-list line (:func:`pattern_rule`): literal text in which ``*`` stands
  for anything, ``^`` for a separator or the end, ``||`` in front for the start
  of a host label and ``|`` for either end; ``@@`` in front makes an exception.

Host rules decide before patterns, longer host rules before shorter ones and
exceptions before blocking patterns.  A URL that nothing fits is allowed.
"""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

#: Patterns for addresses that rarely hold running text: advertising, gambling and adult pages.
DEFAULT_PATTERNS = [
    "||ads.", "||adserver.", "/banner/", "/ads/", "||casino", "||free-bets.", "||porn", "||xxx.", "/wp-login.php", "/cgi-bin/",
    "@@/ads/about^",
]

RULE_TYPE = "array<struct<rule:string,verdict:string,rank:int,length:int,regex:string,host_rule:boolean,tokens:array<string>>>"


@dataclass(frozen=True)
class Rule:
    """``regex`` is searched in ``host + path``; all ``tokens`` occur, as whole
    alphanumeric runs in lower case, in whatever it fits.  The fitting rule of
    highest ``rank``, then greatest ``length``, decides."""

    rule: str
    verdict: str
    rank: int
    length: int
    regex: str
    host_rule: bool
    tokens: tuple[str, ...]


def _whole_tokens(literal: str, open_start: bool, open_end: bool) -> list[str]:
    """Alphanumeric runs of a literal that cannot go on beyond it."""
    found = [m for m in re.finditer("[0-9A-Za-z]+", literal)]
    return [m.group().lower() for m in found
            if not (open_start and m.start() == 0) and not (open_end and m.end() == len(literal))]


def host_rule(rule: str, verdict: str) -> Rule:
    """A rule like ``example.org/en/``: a host, and the start of a path."""
    host, slash, path = rule.partition("/")
    literal = host.lower() + slash + path
    return Rule(rule, verdict, 2, len(rule), rf"^(?:[^/]*\.)?{_quoted(literal)}", True,
                tuple(_whole_tokens(literal, False, True)))


def pattern_rule(line: str) -> Rule:
    """A rule in the syntax of filter lists; letters fit in either case."""
    allow, body = line.startswith("@@"), line.removeprefix("@@")
    start = r"^(?:[^/]*\.)?" if body.startswith("||") else "^" if body.startswith("|") else ""
    end = "$" if body.endswith("|") and len(body) > 2 else ""
    body = body.lstrip("|").removesuffix("|") if end else body.lstrip("|")
    regex, tokens, parts = "(?i)" + start, [], re.split(r"([*^])", body)
    for i, part in enumerate(parts):
        if part in ("*", "^"):
            regex += ".*" if part == "*" else r"(?:[^0-9A-Za-z_.%-]|$)"
            continue
        regex += _quoted(part)
        tokens += _whole_tokens(part, parts[i - 1] == "*" if i else not start, parts[i + 1] == "*" if i + 1 < len(parts) else not end)
    return Rule(line, ALLOW if allow else BLOCK, int(allow), len(line), regex + end, False, tuple(tokens))


def _quoted(literal: str) -> str:
    return "".join(c if c.isalnum() else f"\\x{{{ord(c):x}}}" for c in literal)


def url_host(url: Column) -> Column:
    """The host in lower case (A-Z only); empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """The path without query and fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(address, F.lit("([0-9A-Za-z]+)"), 1), F.lower))


def rule_index(addresses: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row ``buckets``: rules by a hash of their rarest token.

    ``addresses`` has a column ``address``.  Only counts of tokens that occur
    in rules are kept; rules without a whole token are stored under ``''``."""
    spark, size = addresses.sparkSession, max(1, 2 * len(rules))
    listed = (spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps([asdict(r) for r in rules])), RULE_TYPE)).alias("r"))
              .select("r.*"))
    wanted = listed.select(F.explode("tokens").alias("token")).distinct()
    seen = (addresses.select(F.explode(_tokens(F.col("address"))).alias("token")).join(F.broadcast(wanted), "token")
            .groupBy("token").count())
    stored = (listed.select("*", F.explode_outer("tokens").alias("token")).join(F.broadcast(seen), "token", "left")
              .groupBy("rule", "verdict", "rank", "length", "regex", "host_rule")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), F.coalesce("token", F.lit("")).alias("token")))["token"].alias("token")))
    buckets = (stored.groupBy(_bucket(F.col("token"), size).alias("b"))
               .agg(F.collect_list(F.struct("token", "rank", "length", "rule", "verdict", "regex", "host_rule")).alias("rules")))
    numbers = spark.range(size).select(F.col("id").alias("b"))
    return (numbers.join(F.broadcast(buckets), "b", "left")
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("b", "rules"))), lambda x: x["rules"]).alias("buckets")))


def _bucket(token: Column, size: int) -> Column:
    return F.pmod(F.xxhash64(token), F.lit(size))


def filter_urls(pages: DataFrame, rules: list[Rule], id: str = "page_id", url: str = "url") -> DataFrame:
    """Judges every row: id, ``host``, ``path``, ``rule`` (the deciding host
    rule, else null), ``verdict``, ``pattern`` (the deciding pattern, else null).

    A null URL or one without ``://`` has an empty host and path and is
    allowed unless a pattern fits the empty text.  Repeated rows and ids keep
    their own result rows; other columns are left out."""
    judged = pages.select(F.col(id).alias(id), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    judged = judged.withColumn("address", F.concat("host", "path"))
    size = max(1, 2 * len(rules))
    looked_up = judged.withColumn("buckets", rule_index(judged, rules).scalar())
    candidates = F.flatten(F.transform(
        F.array_append(_tokens(F.col("address")), F.lit("")),
        lambda t: F.filter(F.coalesce(F.get("buckets", _bucket(t, size).cast("int")), F.array()), lambda r: r["token"] == t)))
    fitting = F.filter(candidates, lambda r: F.regexp(F.col("address"), r["regex"]))
    best = F.array_max(F.transform(fitting, lambda r: F.struct(r["rank"], r["length"], r["rule"], r["verdict"], r["host_rule"])))
    found = looked_up.withColumn("best", best)
    return found.select(
        id, "host", "path", F.when(F.col("best.host_rule"), F.col("best.rule")).alias("rule"),
        F.coalesce("best.verdict", F.lit(ALLOW)).alias("verdict"),
        F.when(~F.col("best.host_rule"), F.col("best.rule")).alias("pattern"))

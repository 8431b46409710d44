"""Allow and block rules for URLs, passed on to the pages that redirect to each other.

A rule holds for a host, its subdomains and every path that begins with the rule's; the longest
one that fits decides. A page that no rule fits may still be an alias of one that a rule blocks:
redirects and canonical links join pages into groups, and a block holds for the whole group unless
a rule explicitly allows a member. Everything here is DataFrame expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotstats.operators.identity import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"
_TAG = r"(?is)<{0}\b(?=[^>]*\b{1}\s*=\s*[\"']?{2}\b)[^>]*\b{3}\s*=\s*"
#: Target of a canonical link and of a refresh with an address.
_CANONICAL = _TAG.format("link", "rel", "canonical", "href") + r"(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))"
_REFRESH = _TAG.format("meta", "http-equiv", "refresh", "content") + r"[\"']?\s*[\d.]+\s*[;,]\s*url\s*=\s*[\"']?([^\"'>]+)"


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, _AFTER_SCHEME, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def _address(url: Column) -> Column:
    """What identifies a resource: host, path and query, without scheme and fragment."""
    return F.concat(host_of(url), path_of(url), F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 3), F.lit("")))


def _resolved(target: Column, url: Column) -> Column:
    """``target`` as a full address, read relative to the page at ``url``."""
    target = F.trim(F.replace(target, F.lit("&amp;"), F.lit("&")))
    origin = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.concat(origin, F.regexp_replace(path_of(url), r"[^/]*$", ""))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target).when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(target.startswith("/"), F.concat(origin, target)).when(target.rlike(r"^([?#]|$)"), F.concat(origin, path_of(url), target))
            .otherwise(F.concat(F.when(folder.endswith("/"), folder).otherwise(F.concat(folder, F.lit("/"))), target)))


def page_links(pages: DataFrame) -> DataFrame:
    """``(url, target)`` of each canonical link and redirect in ``pages (url, html)``."""
    canonical = F.concat(*(F.regexp_extract("html", _CANONICAL, i) for i in (1, 2, 3)))
    targets = F.filter(F.array(canonical, F.regexp_extract("html", _REFRESH, 1)), lambda t: t != "")
    return (pages.filter(F.col("html").rlike(r"(?i)canonical|http-equiv") & F.col("url").contains("://"))
            .select("url", F.explode(targets).alias("target")).select("url", _resolved(F.col("target"), F.col("url")).alias("target")))


def fitting_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, path, rule, __ruling)`` of the longest rule for each distinct ``(host, path)`` that has one.

    Each place looks up its own parent domains and only the prefix lengths that rules of such a
    domain have, so a long list of rules isn't compared with every page. Of equally long rules, one
    that allows wins.
    """
    rules = rules.select(F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("__ruling"))
    lengths = rules.groupBy("rule_host").agg(F.collect_set(F.length("rule_path")).alias("lengths"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = (places.select("host", "path").distinct().withColumn("rule_host", F.explode(parents)).join(lengths, "rule_host")
                .withColumn("n", F.explode("lengths")).filter(F.length("path") >= F.col("n"))
                .withColumn("rule_path", F.when(F.col("n") > 0, F.substring("path", F.lit(1), F.col("n"))).otherwise("")))
    found = prefixes.join(rules, ["rule_host", "rule_path"]).withColumn("rule", F.concat("rule_host", "rule_path"))
    best = F.max_by(F.struct("rule", "__ruling"), F.struct(F.length("rule"), (F.col("__ruling") == "allow").alias("allows"), "rule"))
    return found.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.__ruling")


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) of its ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``; ``links`` has ``url`` and ``target``. A page's
    own rule comes first. Without one, a page is blocked if its group of aliases holds a blocked
    address and no allowed one, and allowed otherwise. A null url, or one without ``://``, has an
    empty host and path and is allowed. Repeated rows are judged alike. Columns named like the new
    ones are replaced.
    """
    made = {"host", "path", "rule", "verdict"}
    kept = pages.select(*[c for c in pages.columns if c.lower() not in made])
    url = F.col("url")
    placed = kept.withColumns({"host": host_of(url), "path": path_of(url), "__address": _address(url)})
    ruled = placed.join(fitting_rules(placed, rules), ["host", "path"], "left")
    edges = links.select(_address(F.col("url")).alias("node"), _address(F.col("target")).alias("key")).filter("node != '' and key != '' and node != key")
    edges = edges.distinct().checkpoint()
    verdict, out = F.coalesce("__ruling", F.lit("allow")), [*kept.columns, "host", "path", "rule"]
    if edges.isEmpty():
        return ruled.select(*out, verdict.alias("verdict"))
    groups = connected_components(edges.union(edges.select("key", "key")).distinct())
    members = groups.withColumns({"host": host_of(F.concat(F.lit("x://"), "node")), "path": path_of(F.concat(F.lit("x://"), "node"))})
    decided = (members.join(fitting_rules(members, rules), ["host", "path"]).groupBy("component")
               .agg(F.bool_or(F.col("__ruling") == "allow").alias("allowed")).filter("not allowed"))
    blocked = groups.join(decided, "component").select(F.col("node").alias("__address"), F.lit("block").alias("__inherited"))
    return ruled.join(blocked, "__address", "left").select(*out, F.coalesce("__ruling", "__inherited", F.lit("allow")).alias("verdict"))

"""URL filters: which pages a crawl may keep, by their address.

Rules are patterns.  Each rule is filed under the rarest of its literal
tokens, counted over the addresses at hand.  The tokens of an address fetch
the few rules filed under them, and only those run their regular expression.
All of it is one projection of built-in functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledeworks.llm.literals import LookupTable, bind
from ledeworks.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A rule for a site or for a pattern.

    ``text`` of a site rule is ``host/path``: it fits the host and its
    subdomains where the path starts with ``/path``.  In a pattern, ``*`` is
    anything and ``^`` is the end or one character other than a letter, digit
    or ``_.%-``; letter case does not matter."""

    text: str
    allow: bool = False
    site: bool = False

    def expression(self) -> str:
        if self.site:
            return r"^(?:[^/?#]*\.)?" + re.escape(self.text)
        parts = {"*": ".*", "^": r"(?:[^a-z0-9_.%-]|$)"}
        return "(?is)" + "".join(parts.get(c, re.escape(c)) for c in self.text)

    def tokens(self) -> list[str]:
        """Letters and digits that any address that fits has as a whole token."""
        text = f"/{self.text}" if self.site else self.text
        return re.findall(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", text.lower())


SITES = [Rule("net/", site=True), Rule("example.net/en/", True, True), Rule("example.com/de/", site=True), Rule("org/fr/", True, True)]
# Pages that hold no article: accounts, shops, searches, advertising, files.
PATTERNS = [Rule(p) for p in (
    "/login^", "/signin^", "/signup^", "/register^", "/logout^", "/cart^", "/checkout^", "/basket^", "/wishlist^",
    "/search?", "/search/", "?phpsessid=", "&phpsessid=", "/wp-admin/", "/wp-login.", "/cgi-bin/", "/ads/", "/adserver/",
    "/banner/", "/tracking/", "/porn^", "/xxx^", "/casino^", "/poker^", ".zip^", ".exe^", ".jpg^", ".png^", ".gif^", ".mp4^",
)]


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """Host (A-Z lower-cased), path, and all that follows ``://`` with the
    host lower-cased; all empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    tail = F.substr(rest, F.length(host) + 1)
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(tail, r"(?s)^[^?#]*", 0), F.concat(host, tail)


def url_tokens(address: Column) -> Column:
    """Distinct lower-cased runs of ASCII letters and digits."""
    return F.array_distinct(F.split(F.lower(address), "[^a-z0-9]+"))


def rule_index(urls: DataFrame, url_column: str, rules: list[Rule]) -> LookupTable:
    """The rules, each under its rarest token; one without a token is under
    the empty one, which every address has."""
    known = sorted({t for r in rules for t in r.tokens()})
    tokens = F.explode(F.array_intersect(url_tokens(url_parts(F.col(url_column))[2]), F.array(*map(F.lit, known))))
    counts = dict(urls.select(tokens.alias("token")).groupBy("token").count().collect()) if known else {}  # one row a rule token at most
    rarest = lambda r: min(r.tokens(), key=lambda t: (counts.get(t, 0), t), default="")
    return LookupTable([
        {"key": rarest(r), "rank": [int(r.site), len(r.text)], "text": r.text, "regex": r.expression(), "site": r.site, "allow": r.allow}
        for r in rules], "rank:array<int>,text:string,regex:string,site:boolean,allow:boolean")


def judge_urls(pages: DataFrame, url_column: str = "url", rules: list[Rule] | None = None, into: str = "judged") -> DataFrame:
    """``pages`` with a struct column ``into``: host, path, rule (the site rule
    that decided), pattern (the pattern that decided) and verdict.

    The longest site rule that fits decides, else the longest pattern, else
    the verdict is allow.  A null address, or one without ``://``, has an
    empty host and path and is allowed."""
    rules = SITES + PATTERNS if rules is None else rules
    index = rule_index(pages, url_column, rules)
    host, path, address = url_parts(F.coalesce(F.col(url_column), F.lit("")))

    def judged(address: Column) -> Column:
        fetched = F.flatten(F.transform(F.array_union(url_tokens(address), F.array(F.lit(""))), lambda t: index[t]))
        fits = F.filter(fetched, lambda r: F.regexp_like(address, r["regex"]))
        return F.array_max(F.transform(fits, lambda r: F.struct(r["rank"].alias("rank"), r["text"].alias("text"), r["site"].alias("site"), r["allow"].alias("allow"))))

    result = bind(bind(address, judged), lambda r: F.struct(
        F.when(r["site"], r["text"]).alias("rule"), F.when(~r["site"], r["text"]).alias("pattern"),
        F.when(F.coalesce(r["allow"], F.lit(True)), "allow").otherwise("block").alias("verdict")))
    found = pages.withColumn(into, result)
    return found.withColumn(into, F.struct(host.alias("host"), path.alias("path"), *(F.col(into)[c].alias(c) for c in ("rule", "pattern", "verdict"))))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Verdict on the address of each of the pages."""
    judged = judge_urls(read_table(spark, base, "pages").select("page_id", "url"))
    return judged.select("page_id", "judged.host", "judged.path", "judged.rule", "judged.verdict", "judged.pattern")

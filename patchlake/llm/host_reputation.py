"""Filter pages by rules and by what is known of their host.

A few labelled pages say little about one host, so a host's rate of bad pages
is shrunk towards that of its registered domain, a domain's towards that of
its suffix, and a suffix's towards that of all pages. Each level has a beta
prior whose weight comes from how much the rates differ at that level. A host
is blocked when even the lower bound of its rate is above ``MOST_BAD``, so
hosts with few or mixed outcomes stay. A host without outcomes is judged by the
bound of its registered domain, else of its suffix, else of all pages.

A url that is null or has no "://" has an empty host, which is judged like
any other. Repeated pages count each time.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchlake.llm.staging import stage

#: verdict and host/path. A rule fits the host, its subdomains and all paths that begin so.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Suffixes of several labels under which domains are registered, in the notation of the public suffix list.
#: These are common ones; a full list can be given instead.
SUFFIXES = tuple(
    f"{second}.{country}"
    for country, seconds in {
        "ar": "com", "au": "com edu gov net org", "br": "com gov net org", "cn": "ac com edu gov net org", "co": "com", "hk": "com",
        "id": "ac co", "il": "ac co org", "in": "ac co gov net org", "jp": "ac co go ne or", "ke": "co", "kr": "ac co go or", "mx": "com",
        "my": "com", "ng": "com", "nz": "ac co govt net org", "pe": "com", "ph": "com", "pk": "com", "pl": "com", "sa": "com", "sg": "com edu gov",
        "th": "ac co", "tr": "com edu gov org", "tw": "com edu org", "ua": "com", "uk": "ac co gov org", "vn": "com", "za": "ac co org",
    }.items()
    for second in seconds.split()
)
MOST_BAD = 0.5
#: Standard deviations between a rate and its lower bound.
CAUTION = 1.645

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    found = F.coalesce(F.regexp_extract(url, _URL, 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """(verdict, rule) of the longest rule that fits, else null."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, _, rest = rule.partition("/")
        here = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        fits.append(F.when(here, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<verdict:string,rule:string>")


def levels_of(host: Column, suffixes: Collection[str] = SUFFIXES) -> dict[str, Column]:
    """The groups of a host. ``suffixes`` may have wildcards (``*.ck``) and exceptions (``!www.ck``)."""
    named, wild, exempt = defaultdict(list), defaultdict(list), defaultdict(list)
    for rule in suffixes:
        kind = exempt if rule.startswith("!") else wild if rule.startswith("*.") else named
        kind[rule.count(".") + 1].append(rule.removeprefix("!").removeprefix("*."))
    last = lambda labels: F.substring_index(host, ".", -labels)
    fits = [F.when(last(k).isin(exempt[k]), k - 1) for k in sorted(exempt, reverse=True)]
    for k in sorted({*named, *wild} - {1}, reverse=True):
        fits.append(F.when(last(k).isin(named[k]) | last(k - 1).isin(wild[k]), k))
    labels = F.coalesce(*fits, F.lit(1))
    end = lambda n: F.call_function("substring_index", host, F.lit("."), -n)
    return {"all_pages": F.lit("all"), "suffix": end(labels), "domain": end(labels + 1)}


def _rates(outcomes: DataFrame, suffixes: Collection[str]) -> dict[str, DataFrame]:
    """For each level, from all pages to hosts: (name, n, rate, known, bound) of what has outcomes."""
    known = outcomes.where("bad is not null").groupBy("host").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    hosts = stage(known.select("*", *(c.alias(k) for k, c in levels_of(F.col("host"), suffixes).items())), "host-outcomes")
    spread = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("known") + 1))
    bound = (F.col("rate") - CAUTION * spread).alias("bound")
    pages = hosts.groupBy("all_pages").agg(F.sum("n").alias("n"), (F.sum("bad") / F.sum("n")).alias("rate"), F.sum("n").cast("double").alias("known"))
    found = {"all_pages": pages.select("*", bound)}
    for parent, level in (("all_pages", "suffix"), ("suffix", "domain"), ("domain", "host")):
        above = found[parent].select(parent, F.col("rate").alias("prior"), "known")
        groups = hosts.groupBy(parent, level).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).join(above, parent)
        # A prior weighs no more than what is known of the level above.
        weighted = groups.crossJoin(_prior_weight(groups)).withColumn("weight", F.least("weight", "known"))
        rate = (F.col("bad") + F.col("weight") * F.col("prior")) / (F.col("n") + F.col("weight"))
        shrunk = weighted.select(level, "n", rate.alias("rate"), (F.col("n") + F.col("weight")).alias("known"))
        found[level] = stage(shrunk.select("*", bound), f"rates-by-{level}")
    return found


def reputation(outcomes: DataFrame, suffixes: Collection[str] = SUFFIXES) -> DataFrame:
    """(host, n, rate, bound) for outcomes (host, bad 0 or 1), one row per labelled host."""
    return _rates(outcomes, suffixes)["host"].select("host", "n", "rate", "bound")


def host_bounds(hosts: DataFrame, outcomes: DataFrame, suffixes: Collection[str] = SUFFIXES) -> DataFrame:
    """(host, bound) of each distinct host, by the nearest level with outcomes; null if there are none at all."""
    found = hosts.select("host").distinct().select("host", *(c.alias(k) for k, c in levels_of(F.col("host"), suffixes).items()))
    rates = _rates(outcomes, suffixes)
    for level, rate in rates.items():
        found = found.join(rate.select(level, F.col("bound").alias(f"by_{level}")), level, "left")
    # Staged, so that pages, of which one host may have very many, are joined by broadcast if the hosts are few.
    return stage(found.select("host", F.coalesce(*(f"by_{level}" for level in reversed(rates))).alias("bound")), "host-bounds")


def _prior_weight(groups: DataFrame) -> DataFrame:
    """One row: how many pages the prior counts for, by the moments of the beta-binomial.

    With rates that differ by more than chance the weight is small.
    """
    p = F.col("prior")
    chance = p * (1 - p)
    # Over groups of n pages, (bad - n p)^2 is n p (1 - p) (1 + (n - 1) r) on average, with r = 1 / (weight + 1).
    seen = F.sum(F.pow(F.col("bad") - F.col("n") * p, 2) - F.col("n") * chance)
    # Groups of one page each, or outcomes that are all alike, show no difference.
    r = F.coalesce(seen / F.nullif(F.sum(chance * F.col("n") * (F.col("n") - 1)), F.lit(0.0)), F.lit(0.0))
    return groups.agg((1 / F.greatest(F.least(r, F.lit(0.5)), F.lit(0.001)) - 1).alias("weight"))


def judge(pages: DataFrame, outcomes: DataFrame, suffixes: Collection[str] = SUFFIXES) -> DataFrame:
    """pages with host, path, rule and verdict, in place of columns that have these names."""
    located = pages.select(F.struct("*").alias("page"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    found = located.join(host_bounds(located, outcomes, suffixes), "host", "left").withColumn("rule", rule_for(F.col("host"), F.col("path")))
    by_host = F.when(F.col("bound") > MOST_BAD, "block").otherwise("allow")
    others = [f"page.`{c}`" for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return found.select(*others, "host", "path", "rule.rule", F.coalesce("rule.verdict", by_host).alias("verdict"))


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """(host, bad) of the pages whose document is labelled; its number is the url's first numeric path part."""
    number = F.regexp_extract(path_of(F.col("url")), r"/(\d{1,18})(?:\D|$)", 1)
    shown = pages.select(host_of(F.col("url")).alias("host"), number.try_cast("long").alias("doc_id"))
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    return shown.join(labels.select("doc_id", bad.alias("bad")), "doc_id").select("host", "bad")

"""Judge URLs by allow and block rules, and by what is known of their hosts.

Rules name a host and a path, as `example.org/en/`; the longest that fits decides. Where none
fits, labelled pages do: the share of good pages of a host is estimated with a beta-binomial model
whose prior comes from its registered domain, the domain's from its suffix, and the suffix's from all pages.
A host with few labelled pages so stays near its domain. It is blocked only when even the upper bound
of its share is low. Everything is a DataFrame expression, join or aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: A host is blocked when the upper bound of its good share, so many deviations up, is below the least share.
LEAST_GOOD_SHARE, DEVIATIONS = 0.5, 2.0
#: Second-level labels under which countries register domains (`co.uk`).
SHARED_LABELS = ["ac", "co", "com", "edu", "gov", "net", "org"]

_SUFFIX = rf"(?:(?:{'|'.join(SHARED_LABELS)})\.[a-z]{{2}}|[^.]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first `://` and `/`, `?`, `#` or the end, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffix(host: Column) -> Column:
    """The last label, or the last two where a country registers below a shared label."""
    return F.regexp_extract(host, rf"(?:^|\.)({_SUFFIX})$", 1)


def registered_domain(host: Column) -> Column:
    """The suffix with the label before it."""
    return F.regexp_extract(host, rf"(?:^|\.)((?:[^.]*\.)?{_SUFFIX})$", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of the (verdict, rule) pairs that fits, as a struct; null if none does.

    A rule fits its host and all subdomains when the path starts with the rule's.
    """
    fitting = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        fitting.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,verdict:string>")


def _beta_prior(groups: DataFrame) -> tuple[float, float]:
    """Overall good share, and how many pages it counts for as a prior: few if groups differ by more than chance."""
    pages, good, squares, spread, count = (
        groups.where("pages > 0").agg(F.sum("pages"), F.sum("good"), F.sum(F.col("pages") ** 2), F.sum(F.col("good") ** 2 / F.col("pages")), F.count("*")).first()
    )
    if not pages:
        return 0.5, 2.0
    share = (good + 1) / (pages + 2)
    chance = share * (1 - share)
    weight = pages - squares / pages
    variance = (spread - good**2 / pages - (count - 1) * chance) / weight if weight > 0 else 0.0
    return share, min(1000.0, max(2.0, chance / variance - 1)) if variance > 0 else 1000.0


def _posterior(groups: DataFrame, prior: Column, strength: float) -> DataFrame:
    share = (F.col("good") + prior * strength) / (F.col("pages") + strength)
    return groups.withColumn("share", share)


def host_reputation(hosts: DataFrame) -> DataFrame:
    """Per row of `hosts` (host, pages, good): the posterior mean `reputation` of its good share, and its `upper` bound."""
    hosts = hosts.withColumns({"domain": registered_domain(F.col("host")), "suffix": host_suffix(F.col("host"))})
    sums = [F.sum("pages").alias("pages"), F.sum("good").alias("good")]
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    overall, strength = _beta_prior(suffixes)
    above = _posterior(suffixes, F.lit(overall), strength).select("suffix", F.col("share").alias("prior"))
    above = _posterior(domains.join(above, "suffix"), F.col("prior"), _beta_prior(domains)[1]).select("domain", F.col("share").alias("prior"))
    strength = _beta_prior(hosts)[1]
    share, size = F.col("share"), F.col("pages") + strength
    upper = share + DEVIATIONS * F.sqrt(share * (1 - share) / (size + 1))
    return _posterior(hosts.join(above, "domain"), F.col("prior"), strength).select("host", share.alias("reputation"), upper.alias("upper"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str]], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: id, `host`, `path`, `rule` (null if none fits), `verdict` (allow or block), and the host's `reputation`.

    `outcomes` lists judged pages (id, 1 for good or 0). Null URLs and those without `://` have an empty host
    and path; their pages share one reputation. Null outcomes and those of unknown pages do not count.
    """
    rows = pages.select(F.col(id_column).alias("page"), url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"))
    judged = outcomes.toDF("page", "good").dropna().groupBy("page").agg(F.min("good").alias("good"))
    labelled = rows.join(judged, "page").groupBy("host").agg(F.count("*").alias("pages"), F.sum("good").alias("good"))
    hosts = rows.groupBy("host").agg(F.lit(0).alias("none")).join(labelled, "host", "left").select("host", F.coalesce("pages", F.lit(0)).alias("pages"), F.coalesce("good", F.lit(0)).alias("good"))
    reputation = host_reputation(hosts.checkpoint())
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    blocked = F.when(F.col("upper") < LEAST_GOOD_SHARE, "block").otherwise("allow")
    return rows.join(reputation, "host").withColumn("match", rule).select(
        F.col("page").alias(id_column), "host", "path", F.col("match.rule").alias("rule"), F.coalesce("match.verdict", blocked).alias("verdict"), "reputation"
    )

"""Judge URLs by rules and, where no rule speaks, by the reputation of their host.

A host's share of good pages is estimated from labelled pages. Few labels prove
little, so each estimate leans on a beta prior: the host's on its registered
domain, the domain's on its suffix, the suffix's on all pages. How much it
leans is read from the data: the more the shares of one level differ beyond
chance, the weaker the prior. A URL passes if the lower bound of its host's
posterior reaches the demanded share.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.text import lower_ascii, whole
from salesframe.sources.tables import read_table


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host with all its subdomains, for paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


RULES = (UrlRule("allow", "org"), UrlRule("block", "example.org", "/es/"), UrlRule("block", "example.org", "/en/1"),
         UrlRule("allow", "com", "/fr/"), UrlRule("block", "com", "/de/"))

# Suffixes such as co.uk, com.au and ne.jp.
_SORTED = r"(?:^|\.)(?:ac|co|com|edu|go|gob|gov|ltd|mil|ne|net|nom|or|org|plc|sch)\.[a-z]{2}$"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty without ``://``."""
    return lower_ascii(F.regexp_extract(whole(url), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    return F.regexp_extract(whole(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def public_suffix(host: Column) -> Column:
    """What registrars sell names under: the last label, or the last two where a country sorts its names by kind."""
    return F.when(host.rlike(_SORTED), F.substring_index(host, ".", -2)).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: Column) -> Column:
    """The public suffix of a host and the label before it."""
    return F.when(host.rlike(_SORTED), F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def _shrink(groups: DataFrame) -> DataFrame:
    """Add the posterior ``share`` and its ``strength`` to groups of (good, n, prior).

    The strength of the prior, in pages, comes from how far the groups' shares
    lie from their priors beyond what chance explains: the intra-class
    correlation of a beta-binomial, by moments.
    """
    chance = F.col("n") * F.col("prior") * (1 - F.col("prior"))
    moments = groups.where("n > 0").agg(
        F.sum(F.pow(F.col("good") - F.col("n") * F.col("prior"), 2) / chance).alias("spread"),
        F.count(F.lit(1)).alias("groups"), F.sum(F.col("n") - 1).alias("free")).first()
    correlation = ((moments["spread"] or 0.0) - moments["groups"]) / max(1, moments["free"] or 0)
    lean = 1 / min(max(correlation, 0.001), 0.5) - 1
    return groups.select("*", (F.col("n") + F.lit(lean)).alias("strength"),
                         ((F.col("good") + F.lit(lean) * F.col("prior")) / (F.col("n") + F.lit(lean))).alias("share"))


def host_reputation(pages: DataFrame, outcomes: DataFrame, deviations: float = 2.0) -> DataFrame:
    """(host, share, bound) for each host of ``pages``, learned from ``outcomes`` of (host, good).

    ``share`` is the posterior mean of the host's share of good pages,
    ``bound`` lies so many standard deviations below it. A host without labels
    has the share of its domain, or else of its suffix, or of all pages.
    """
    labels = (outcomes.where("good is not null").groupBy("host")
              .agg(F.sum(F.col("good").cast("long")).alias("good"), F.count(F.lit(1)).alias("n")))
    hosts = (pages.select("host").distinct().join(labels, "host", "left").fillna(0, ["good", "n"])
             .withColumn("domain", registered_domain(F.col("host")))
             .withColumn("suffix", public_suffix(F.col("host"))).checkpoint())
    total = hosts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    counts = [F.sum("good").alias("good"), F.sum("n").alias("n")]
    suffixes = _shrink(hosts.groupBy("suffix").agg(*counts).withColumn(
        "prior", F.lit(((total["good"] or 0) + 1) / ((total["n"] or 0) + 2))))
    domains = _shrink(hosts.groupBy("domain", "suffix").agg(*counts)
                      .join(suffixes.select("suffix", F.col("share").alias("prior")), "suffix"))
    ranked = _shrink(hosts.join(domains.select("domain", F.col("share").alias("prior")), "domain"))
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("strength") + 1))
    return ranked.select("host", "share", (F.col("share") - deviations * deviation).alias("bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[UrlRule] = RULES, min_bound: float = 0.6,
               url_col: str = "url", into: str = "verdict") -> DataFrame:
    """Add a struct ``into`` of (host, path, rule, share, bound, verdict) to every page.

    ``outcomes`` are labelled pages: a column ``url_col`` and a boolean
    ``good``; unlabelled rows are ignored. Of the rules that fit, the longest
    decides, and of equally long ones the first by name; otherwise a page is
    allowed if its host's ``bound`` is at least ``min_bound``. A missing URL,
    or one without ``://``, has an empty host, which has a reputation like any
    other. Repeated rows get equal verdicts. An input column named like
    ``into`` is replaced; other columns stay.
    """
    known = host_reputation(pages.select(url_host(F.col(url_col)).alias("host")),
                            outcomes.select(url_host(F.col(url_col)).alias("host"), "good"))
    known = known.select(F.struct("host", "share", "bound").alias("_known"))
    out = pages.drop(into).withColumn("_host", url_host(F.col(url_col))).withColumn("_path", url_path(F.col(url_col)))
    out = out.join(known, F.col("_host") == F.col("_known.host"), "left")
    by_length = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host + r.path))
    found = F.coalesce(F.lit(None).cast("struct<rule: string, verdict: string>"), *(
        F.when(r.fits(F.col("_host"), F.col("_path")),
               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in by_length))
    own = F.when(F.col("_known.bound") >= min_bound, "allow").otherwise("block")
    return out.withColumn("_rule", found).withColumn(into, F.struct(
        F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_rule.rule").alias("rule"),
        F.col("_known.share").alias("share"), F.col("_known.bound").alias("bound"),
        F.coalesce(F.col("_rule.verdict"), own).alias("verdict"))).drop("_host", "_path", "_rule", "_known")


def url_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL; a page is good if the document it shows, named in its path, is labelled so."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))
    shown = pages.select("url", F.regexp_extract(url_path(F.col("url")), "^/[a-z]+/([0-9]{1,18})", 1).alias("number"))
    outcomes = (shown.where("number != ''").select("url", F.col("number").cast("long").alias("doc_id"))
                .join(labels, "doc_id"))
    return judge_urls(pages, outcomes).select("page_id", "verdict.*")

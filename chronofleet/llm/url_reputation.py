"""Classify URLs by explicit rules, falling back to host reputation when no rule matches.

A host's bad-page rate has a beta prior centred on its registered domain's rate. That rate is
shrunk towards the suffix's, which is in turn shrunk towards the crawl-wide rate. The prior
strength at each level is estimated from the data. As a result, a single bad page does not block
a host, and unseen hosts inherit the estimate of their nearest known ancestor.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofleet.llm.workers import get_temp_column_name
from chronofleet.operators.skew import lookup_join
from chronofleet.storage.scratch import materialize

# Common public suffixes of two labels. Any other host's suffix is its last label.
COMMON_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "com.tw",
    "edu.au",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

_HIERARCHY_LEVELS = ("crawl", "suffix", "domain", "site")
# Prior strength in pages: the default (used when it cannot be estimated), minimum and maximum.
_DEFAULT_STRENGTH = 10.0
_LEAST_STRENGTH = 2.0
_MOST_STRENGTH = 1000.0


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError("A rule's verdict is allow or block.")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class ReputationModel:
    """Beta posteriors of the bad-page rate.

    ``posteriors`` holds a ``mean`` and a ``weight`` (in pages) for each ``lineage``, the path of
    hashed names from the crawl root down to a suffix, domain or host. ``strengths`` holds the
    prior strength at each of these levels.
    """

    posteriors: DataFrame
    strengths: Sequence[float]
    suffixes: Sequence[str]


def extract_url_host(url: Column | str) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_url_path(url: Column | str) -> Column:
    """Extract the path that follows the host, up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))


def fit_reputation(
    outcomes: DataFrame, suffixes: Sequence[str] = COMMON_SUFFIXES
) -> ReputationModel:
    """Fit the model on all pages (``url``, boolean ``is_bad``) that have a host and an outcome.

    Counts are aggregated bottom-up, with each node discounted to its effective sample size so
    that a large host cannot dominate its domain. Estimates are then propagated top-down.
    """
    counts = (
        outcomes.select(extract_url_host("url").alias("host"), "is_bad")
        .where((F.col("host") != "") & F.col("is_bad").isNotNull())
        .groupBy("host")
        .agg(F.count_if("is_bad").alias("bad"), F.count("*").alias("pages"))
        .select(_hash_host_lineage(suffixes).alias("lineage"), "bad", "pages")
    )
    levels, strengths = [], []
    for level in reversed(range(len(_HIERARCHY_LEVELS))):
        sums = [F.sum(name).cast("double").alias(name) for name in ("bad", "pages")]
        nodes = materialize(counts.groupBy("lineage").agg(*sums))
        nodes = nodes.withColumn("parent", F.slice("lineage", 1, level))
        strength = _estimate_prior_strength(nodes) if level else _LEAST_STRENGTH
        discount = (strength + 1) / (strength + F.col("pages"))
        discounted = [(F.col(name) * discount).alias(name) for name in ("bad", "pages")]
        counts = nodes.select(F.col("parent").alias("lineage"), *discounted)
        levels.insert(0, nodes)
        strengths.insert(0, strength)

    posteriors = parents = None
    for nodes, strength in zip(levels, strengths):
        if parents is None:
            nodes = nodes.withColumn("prior", F.lit(0.5))
        else:
            priors = parents.select(
                F.col("lineage").alias("parent"), F.col("mean").alias("prior")
            )
            nodes = lookup_join(nodes, priors, "parent")
        weight = F.col("pages") + strength
        mean = (F.col("bad") + strength * F.col("prior")) / weight
        parents = nodes.select("lineage", mean.alias("mean"), weight.alias("weight"))
        posteriors = parents if posteriors is None else posteriors.union(parents)
    return ReputationModel(materialize(posteriors), strengths, suffixes)


def classify_urls(
    pages: DataFrame,
    reputation: ReputationModel,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and ``bad_share_bound``.

    The longest matching rule applies, with ties broken by rule order. If none matches, a page is
    blocked if its host's bad-page rate exceeds ``max_bad_share`` at the given confidence.
    ``bad_share`` is the posterior mean, and ``bad_share_bound`` its Wilson lower bound.

    A ``url`` that is null or lacks ``://`` gets an empty host and path, and is treated as a host
    with an unknown suffix. With an empty model, the rate is 0.5 and no page is blocked by
    reputation. All rows are preserved, including duplicates, and existing columns with the
    output names are overwritten.
    """
    join_key = get_temp_column_name(pages)
    hosts = pages.select(extract_url_host("url").alias("host")).distinct()
    estimates = _estimate_host_posteriors(hosts, reputation).select(
        F.sha2("host", 256).alias(join_key),
        F.col("mean").alias("bad_share"),
        _wilson_bound(F.col("mean"), F.col("weight"), confidence).alias(
            "bad_share_bound"
        ),
    )
    parsed = pages.drop("bad_share", "bad_share_bound").withColumns(
        {"host": extract_url_host("url"), "path": extract_url_path("url")}
    )
    scored = lookup_join(
        parsed.withColumn(join_key, F.sha2("host", 256)), estimates, join_key
    ).drop(join_key)

    fallback_verdict = F.when(
        F.col("bad_share_bound") > max_bad_share, "block"
    ).otherwise("allow")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    host = F.concat(F.lit("."), "host")
    path = F.col("path")
    matches = [
        host.endswith(f".{rule.host}") & path.startswith(rule.path)
        for rule in sorted_rules
    ]
    names = [
        F.when(is_match, rule.name) for is_match, rule in zip(matches, sorted_rules)
    ]
    verdicts = [
        F.when(is_match, rule.verdict) for is_match, rule in zip(matches, sorted_rules)
    ]
    return scored.withColumns(
        {
            "rule": F.coalesce(*names, F.lit(None).cast("string")),
            "verdict": F.coalesce(*verdicts, fallback_verdict),
        }
    )


def _hash_host_lineage(suffixes: Sequence[str]) -> Column:
    """Hash each level of the hierarchy for ``host``. All IP addresses share one suffix."""
    site = F.regexp_replace("host", r"(?s)^.*@|\.?(:\d*)?\z", "")
    labels = F.split(site, r"\.")
    depths = sorted({suffix.count(".") + 1 for suffix in suffixes}, reverse=True)
    matched_depths = [
        F.when(F.substring_index(site, ".", -n).isin(*suffixes), n) for n in depths
    ]
    depth = F.coalesce(*matched_depths, F.lit(1))

    def get_last_labels(count: Column) -> Column:
        return F.array_join(
            F.slice(labels, -F.least(count, F.size(labels)), count), "."
        )

    names = F.when(
        site.rlike(r"^(\[.*|[\d.]+)\z"), F.array(F.lit(""), F.lit("[ip]"), site, site)
    )
    names = names.otherwise(
        F.array(F.lit(""), get_last_labels(depth), get_last_labels(depth + 1), site)
    )
    return F.transform(names, lambda name: F.xxhash64(name))


def _estimate_prior_strength(nodes: DataFrame) -> float:
    """Estimate the beta prior strength from the variation in rates among sibling nodes.

    The method-of-moments estimate is the ratio of within-node to between-node variance. Nodes
    are weighted by effective sample size under the default prior, so no large node dominates.
    """
    pages = F.col("pages")
    rate = F.col("bad") / F.col("pages")
    weight = pages / (pages + _DEFAULT_STRENGTH)

    def bias_corrected_sum(value: Column) -> Column:
        return F.sum(weight * value) - F.sum(weight * weight * value) / F.sum(weight)

    sibling_stats = nodes.groupBy("parent").agg(
        F.count("*").alias("siblings"),
        (F.sum(weight * rate**2) - F.sum(weight * rate) ** 2 / F.sum(weight)).alias(
            "between"
        ),
        F.sum(pages * rate * (1 - rate)).alias("within"),
        F.sum(pages - 1).alias("repeats"),
        bias_corrected_sum(1 / pages).alias("by_chance"),
        bias_corrected_sum(F.lit(1)).alias("size"),
    )
    totals = sibling_stats.where("siblings > 1").agg(
        *map(F.sum, sibling_stats.columns[2:])
    )
    ss_between, ss_within, dof_within, sampling_factor, effective_size = totals.first()
    if dof_within is None or dof_within < 1:
        return _DEFAULT_STRENGTH
    within_variance = ss_within / dof_within
    between_variance = (ss_between - sampling_factor * within_variance) / effective_size
    if between_variance <= 0:
        return _MOST_STRENGTH
    return min(max(within_variance / between_variance, _LEAST_STRENGTH), _MOST_STRENGTH)


def _estimate_host_posteriors(
    hosts: DataFrame, reputation: ReputationModel
) -> DataFrame:
    """Return each host's ``mean`` and ``weight``, falling back to its nearest known ancestor.

    Each fallback level adds the variance of its prior, which lowers the weight.
    """
    depth = F.col("depth")
    ancestors = materialize(
        hosts.withColumn("lineage", _hash_host_lineage(reputation.suffixes))
        .withColumn(
            "depth", F.explode(F.sequence(F.lit(1), F.lit(len(_HIERARCHY_LEVELS))))
        )
        .withColumn("lineage", F.slice("lineage", 1, depth))
    )
    posteriors = (
        ancestors.select("lineage")
        .distinct()
        .join(reputation.posteriors, "lineage", "left")
    )
    nearest = F.max(
        F.when(F.col("mean").isNotNull(), F.struct(depth, "mean", "weight"))
    )
    uniform_prior = F.struct(
        F.lit(1).alias("depth"),
        F.lit(0.5).alias("mean"),
        F.lit(_LEAST_STRENGTH).alias("weight"),
    )
    estimates = lookup_join(ancestors, posteriors, "lineage").groupBy("host")
    estimates = estimates.agg(F.coalesce(nearest, uniform_prior).alias("found")).select(
        "host", "found.*"
    )
    reliability = F.col("weight") / (F.col("weight") + 1)
    for level, strength in enumerate(reputation.strengths):
        reliability *= F.when(depth <= level, strength / (strength + 1)).otherwise(1.0)
    return estimates.select(
        "host", "mean", (reliability / (1 - reliability)).alias("weight")
    )


def _wilson_bound(rate: Column, sample_size: Column, confidence: float) -> Column:
    z = NormalDist().inv_cdf(confidence)
    margin = z * F.sqrt(rate * (1 - rate) * sample_size + z * z / 4)
    return (rate * sample_size + z * z / 2 - margin) / (sample_size + z * z)

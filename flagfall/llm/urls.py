"""Allow or block URLs by rules, and where no rule fits, by the reputation of their host. Built-in functions only.

A host's share of bad pages has a beta prior centred on the share in its registered domain, whose own prior is centred
on its public suffix, and that on all pages. How firm each level's prior is follows from how much siblings differ in
the labelled pages. A host is blocked only if even the lower bound of its posterior is too high, so a few bad pages do
not condemn it, while an unseen host inherits the record of its domain.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from flagfall.llm.tables import (
    LookupTable,
    column,
    lookup,
    store,
    text_or_empty,
    unique_column_name,
)

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
HOST_LEVELS = ("suffix", "domain", "site")
# The commonest public suffixes of more than one label. Pass the full public list where it matters.
COMMON_SUFFIXES = (
    "ac.jp ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr edu.au "
    "github.io gov.uk net.au org.au org.uk"
).split()
# A prior's strength, in pages: its limits, and its value where no two siblings can be compared.
MIN_STRENGTH = 2.0
MAX_STRENGTH = 1000.0
DEFAULT_STRENGTH = 10.0


@dataclass(frozen=True)
class ReputationModel:
    """Beta posteriors of the share of bad pages: a table for each of the ``LEVELS``, and what they started from."""

    posteriors: dict[str, LookupTable]
    strengths: dict[str, float]
    overall_rate: float
    suffixes: Sequence[str]


def extract_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, ``?`` or ``#``, with A-Z in lower case. Empty without ``://``."""
    return _lower_ascii(regexp_extract(url, HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return regexp_extract(url, HOST_AND_PATH_PATTERN, 2)


def fit_reputation(
    outcomes: DataFrame,
    url_column: str = "url",
    bad_column: str = "bad",
    suffixes: Sequence[str] = COMMON_SUFFIXES,
) -> ReputationModel:
    """Learn from all labelled pages. Each row counts once, except those with a null outcome or without a host.

    Going up, a name passes on only as many pages as its siblings' differences make them worth, so one huge host
    cannot speak for its whole domain. Going down, its prior leaves out what it passed up, so nothing counts twice.
    """
    pages = outcomes.select(
        extract_host(text_or_empty(url_column)).alias("host"),
        column(bad_column).cast("boolean").alias("bad"),
    )
    hosts = pages.filter("host <> '' AND bad IS NOT NULL").groupBy("host")
    below = _with_host_levels(
        hosts.agg(F.count("*").alias("pages_up"), count_if("bad").alias("bad_up")),
        suffixes,
    )
    counts, strengths = {}, {}
    for depth, level in reversed(list(enumerate(HOST_LEVELS))):
        sums = (
            F.sum(f"{name}_up").cast("double").alias(name) for name in ("pages", "bad")
        )
        totals = store(below.groupBy(*HOST_LEVELS[: depth + 1]).agg(*sums))
        strengths[level] = _estimate_prior_strength(totals, HOST_LEVELS[:depth])
        worth = (strengths[level] + 1) / (strengths[level] + col("pages"))
        below = counts[level] = totals.withColumns(
            {f"{name}_up": col(name) * worth for name in ("pages", "bad")}
        )

    all_bad, all_pages = (
        value or 0.0
        for value in below.select(F.sum("bad_up"), F.sum("pages_up")).first()
    )
    posteriors, parent = {}, None
    for level in HOST_LEVELS:
        if parent:
            known = _with_beta_params(counts[level], posteriors[parent], parent)
        else:
            known = counts[level].withColumns(
                {"alpha": lit(all_bad + 1), "total": lit(all_pages + 2)}
            )
        prior_rate = (col("alpha") - col("bad_up")) / (col("total") - col("pages_up"))
        alpha = col("bad") + strengths[level] * prior_rate
        total = col("pages") + strengths[level]
        posteriors[level], parent = (
            LookupTable(
                known.select(level, alpha.alias("alpha"), total.alias("total"))
            ),
            level,
        )
    return ReputationModel(
        posteriors, strengths, (all_bad + 1) / (all_pages + 2), suffixes
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    reputation: ReputationModel,
    *,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, and the host's posterior ``bad_rate`` with its ``bad_rate_bound``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if the URL's path starts
    with its own. The longest wins, and of two as long one that blocks. Without a rule the verdict is ``block`` if the
    host's share of bad pages exceeds ``max_bad_rate`` with the given confidence, and else ``allow``.

    A URL that is null or lacks ``://`` has an empty host and path and is judged like an unknown host; long URLs are
    read whole. Rules with a null are ignored. Repeated rows and other columns pass through, columns named like the
    new ones are replaced, and no rows give none.
    """
    url = text_or_empty(url_column)
    known = unique_column_name(pages, "known")
    hosts = store(
        pages.groupBy(extract_host(url).alias("host")).agg(F.count("*").alias("urls"))
    )
    facts = _with_posterior(hosts, reputation).join(
        lookup(_collect_rules_by_host(hosts, rules)), "host", "left"
    )
    bound = wilson_lower_bound(col("rate"), col("total"), confidence).alias("bound")
    by_host = LookupTable(
        facts.select("host", "urls", "rules", "rate", bound), col("urls")
    )
    fact = col(known)
    rule = array_max(
        F.filter(
            fact["rules"],
            lambda candidate: extract_path(url).startswith(candidate["path"]),
        )
    )
    by_reputation = when(fact["bound"] > max_bad_rate, "block").otherwise("allow")
    added = {
        "host": fact["host"],
        "path": extract_path(url),
        "rule": rule["name"],
        "verdict": coalesce(rule["verdict"], by_reputation),
        "bad_rate": fact["rate"],
        "bad_rate_bound": fact["bound"],
    }
    return (
        by_host.attach(pages, extract_host(url), known).withColumns(added).drop(known)
    )


def wilson_lower_bound(rate: Column, total: Column, confidence: float) -> Column:
    """The lower quantile of a beta distribution with this mean and sum of parameters, by Wilson's score formula."""
    spread = NormalDist().inv_cdf(confidence) ** 2 / (total + 1)
    return (rate + spread / 2 - sqrt(spread * (rate * (1 - rate) + spread / 4))) / (
        1 + spread
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _with_host_levels(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add the ``site`` (no user, port or final dot), its ``domain`` and ``suffix``. An IP address is its own domain."""
    site, labels = col("site"), lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        labels = when(
            substring_index(site, ".", -count).isin(*suffixes), count
        ).otherwise(labels)
    is_address = site.rlike(r"^[\d.]+$|^\[")

    def last(count: Column) -> Column:
        return call_function("substring_index", site, lit("."), -count)

    bare_name = regexp_replace(substring_index("host", "@", -1), r"\.?(:\d*)?$", "")
    return hosts.withColumn("site", bare_name).withColumns(
        {
            "domain": when(is_address, site).otherwise(last(labels + 1)),
            "suffix": when(is_address, "[address]").otherwise(last(labels)),
        }
    )


def _estimate_prior_strength(counts: DataFrame, parent: Sequence[str]) -> float:
    """The beta-binomial estimate by moments: how much more siblings differ than chance alone would make them."""
    pages, bad = F.sum("pages"), F.sum("bad")
    variance = bad / pages * (1 - bad / pages)
    freedom = F.count("*") - 1
    families = counts.groupBy(*parent).agg(
        (
            F.sum(col("bad") ** 2 / col("pages")) - bad**2 / pages - variance * freedom
        ).alias("excess"),
        (variance * (pages - F.sum(col("pages") ** 2) / pages - freedom)).alias("most"),
    )
    excess, most = families.select(F.sum("excess"), F.sum("most")).first()
    if (most or 0) < 1e-6:
        return DEFAULT_STRENGTH
    return (
        MAX_STRENGTH
        if excess <= 0
        else min(max(most / excess - 1, MIN_STRENGTH), MAX_STRENGTH)
    )


def _with_beta_params(
    names: DataFrame, posteriors: LookupTable, level: str
) -> DataFrame:
    """Add ``alpha`` and ``total`` of the posterior at one level, null for a name that it lacks."""
    return posteriors.attach(names, col(level), "beta").select(
        *names.columns, "beta.alpha", "beta.total"
    )


def _with_posterior(hosts: DataFrame, reputation: ReputationModel) -> DataFrame:
    """Each host's posterior as ``rate`` and ``total``. An unseen one has the prior of its nearest known level."""
    known = _with_host_levels(hosts, reputation.suffixes).withColumns(
        {"rate": lit(reputation.overall_rate), "pages": lit(MIN_STRENGTH)}
    )
    for level in HOST_LEVELS:
        inherited = 1 / (1 / col("pages") + 1 / reputation.strengths[level])
        updates = {
            "rate": coalesce(col("alpha") / col("total"), "rate"),
            "pages": coalesce("total", inherited),
        }
        known = (
            _with_beta_params(known, reputation.posteriors[level], level)
            .withColumns(updates)
            .drop("alpha", "total")
        )
    return known.selectExpr(*hosts.columns, "rate", "pages AS total")


def _collect_rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each host the rules of itself and its parent domains, as structs that sort by precedence."""
    ending = _lower_ascii(col("host"))
    name = concat(_lower_ascii(col("host")), "path")
    rule = struct(length(name).alias("length"), "verdict", name.alias("name"), "path")
    listed = lookup(
        rules.select("host", "path", "verdict")
        .dropna()
        .select(ending.alias("ending"), rule.alias("rule"))
    )
    most_labels = listed.select(F.max(size(split("ending", r"\.")))).first()[0] or 1
    endings = array_distinct(
        array(
            *(substring_index("host", ".", start) for start in range(-most_labels, 0))
        )
    )
    fitting = hosts.withColumn("ending", explode(endings)).join(listed, "ending")
    return fitting.groupBy("host").agg(collect_set("rule").alias("rules"))

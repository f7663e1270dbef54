"""Tests that the longest matching rule applies and reputation blocking requires enough evidence. All hosts are fictional."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from flagfall.llm import queries, urls
from tests.compare import assert_same_rows, to_rows
from tests.llm.corpus import (
    assert_no_python_udfs_or_cross_joins,
    table,
    add_conflicting_columns,
)

RULE_SCHEMA = "host string, path string, verdict string"


def make_page_outcomes(spark, counts: dict[str, tuple[int, int]]):
    """Build labelled pages from per-host (bad, total) counts, plus rows with a null URL and a null label."""
    rows = [
        (f"http://{host}/{n}", n < bad_count)
        for host, (bad_count, page_count) in counts.items()
        for n in range(page_count)
    ]
    return table(
        spark,
        [*rows, (None, True), ("http://unlabelled.test/", None)],
        "url string, bad boolean",
    )


def test_parses_edge_case_urls_and_matches_rules(spark, without_broadcasts):
    long_host = "a." * 20_000 + "net"
    expected = [
        (
            "https://A.Example.NET/en/x?q#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("https://example.net?/en/", "example.net", "", None, "allow"),
        ("https://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        *[("x://net/", "net", "/", "net/", "block")] * 2,
        ("http://É.org/fr/a\nb#://x", "É.org", "/fr/a\nb", "org/fr/", "allow"),
        (
            "/go?to=http://m.example.com/de/",
            "m.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        ("http://tied.test/", "tied.test", "/", "tied.test/", "block"),
        (f"http://{long_host}/", long_host, "/", "net/", "block"),
        ("file:///etc", "", "/etc", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rules = [
        *queries.URL_RULES,
        ("tied.test", "/", "allow"),
        ("TIED.test", "/", "block"),
        (None, "/", "block"),
    ]
    pages = add_conflicting_columns(
        table(spark, expected, "url string"),
        "host",
        "path",
        "rule",
        "rules",
        "verdict",
        "site",
    )

    classified_df = urls.classify_urls(
        pages,
        table(spark, rules, RULE_SCHEMA),
        urls.fit_reputation(make_page_outcomes(spark, {})),
    )

    assert classified_df.columns == [*pages.columns, "bad_rate", "bad_rate_bound"]
    assert_same_rows(
        to_rows(classified_df.select("url", "host", "path", "rule", "verdict")),
        expected,
    )


@pytest.fixture(scope="module")
def reputation(spark) -> urls.ReputationModel:
    counts = {
        f"{name}.good{n}.co.uk": (n % 3, 30)
        for name in ("www", "blog")
        for n in range(12)
    }
    counts |= {f"shop{n}.spam.co.uk": (28 + n % 3, 30) for n in range(8)}
    return urls.fit_reputation(
        make_page_outcomes(
            spark, counts | {"unlucky.good1.co.uk": (2, 2), "10.0.0.1": (60, 60)}
        )
    )


def test_host_rates_shrink_towards_domain_prior_and_unseen_hosts_inherit_it(
    spark, reputation
):
    expected_verdicts = {
        "shop1.spam.co.uk": "block",
        "user@SHOP1.spam.co.uk.:8080": "block",
        "unseen.spam.co.uk": "block",
        "pardoned.spam.co.uk": "allow",
        "unlucky.good1.co.uk": "allow",
        "unseen.co.uk": "allow",
        "unseen.test": "allow",
        "10.0.0.1": "block",
        "11.0.0.1": "allow",
    }
    pages = table(
        spark,
        [(name, f"https://{name}/") for name in expected_verdicts],
        "name string, url string",
    )
    rows = urls.classify_urls(
        pages,
        table(spark, [("pardoned.spam.co.uk", "", "allow")], RULE_SCHEMA),
        reputation,
    ).collect()

    assert {row.name: row.verdict for row in rows} == expected_verdicts
    assert all(0 < row.bad_rate_bound < row.bad_rate < 1 for row in rows)


def test_empty_pages_and_rules_return_no_rows(spark, reputation):
    assert (
        to_rows(
            urls.classify_urls(
                table(spark, [], "url string"),
                table(spark, [], RULE_SCHEMA),
                reputation,
            )
        )
        == []
    )


def test_recovers_prior_strength_and_shrinkage_reduces_error(spark):
    rng = np.random.default_rng(0)
    true_rates = {
        f"h{n}.d{n % 10}.test": rng.beta(2 + n % 10, 18 - n % 10) for n in range(1_500)
    }
    counts = {
        host: (int(rng.binomial(12, rate)), 12) for host, rate in true_rates.items()
    }

    model = urls.fit_reputation(make_page_outcomes(spark, counts))

    posterior_means = {
        site: alpha / total
        for site, alpha, total in to_rows(model.posteriors["site"].table)
    }
    squared_errors = [
        [
            (estimate - true_rates[host]) ** 2
            for estimate in (posterior_means[host], bad_count / 12)
        ]
        for host, (bad_count, _) in counts.items()
    ]
    assert model.strengths["site"] == pytest.approx(20, rel=0.3)
    assert np.mean(squared_errors, axis=0)[0] < 0.5 * np.mean(squared_errors, axis=0)[1]


@pytest.mark.parametrize(("alpha", "beta"), [(8, 4), (30, 30), (90, 10), (20, 400)])
def test_wilson_lower_bound_approximates_beta_quantile(spark, alpha, beta):
    bound = urls.wilson_lower_bound(
        lit(alpha / (alpha + beta)), lit(alpha + beta), 0.95
    )
    quantile = np.quantile(np.random.default_rng(0).beta(alpha, beta, 200_000), 0.05)
    assert spark.range(1).select(bound).first()[0] == pytest.approx(quantile, abs=0.01)


def test_url_verdicts_classifies_every_page_without_python_udfs(spark, sample_dir):
    verdicts = queries.url_verdicts(spark, sample_dir)
    rows = verdicts.collect()
    assert (
        len({row.page_id for row in rows})
        == len(rows)
        == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    )
    for row in rows:
        matching_rules = [
            (host + path, verdict)
            for host, path, verdict in queries.URL_RULES
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        reputation_fallback = None, "block" if row.bad_rate_bound > 0.5 else "allow"
        assert (row.rule, row.verdict) == max(
            matching_rules, key=lambda rule: len(rule[0]), default=reputation_fallback
        )
    assert_no_python_udfs_or_cross_joins(verdicts)

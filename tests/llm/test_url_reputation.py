"""Tests for URL parsing, rule matching and reputation shrinkage. All hosts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from chronofleet.llm.queries import URL_RULES
from chronofleet.llm.url_reputation import fit_reputation, classify_urls
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import make_df, with_conflicting_columns


def make_pages_df(spark, urls):
    return with_conflicting_columns(
        make_df(spark, [(url,) for url in urls], url=pa.string())
    )


def fit_reputation_from_counts(spark, host_counts: dict[str, tuple[int, int]]):
    rows = [
        (f"http://{host}/", n < bad)
        for host, (bad, total) in host_counts.items()
        for n in range(total)
    ]
    rows += [(None, True), ("no scheme", True), ("http://unlabelled.test", None)]
    return fit_reputation(make_df(spark, rows, url=pa.string(), is_bad=pa.bool_()))


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/" + "x" * 100_000
    cases = [
        (
            "https://A.Example.NET/en/Page?q=/de/#top",
            "a.example.net",
            "/en/Page",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("https://example.net?x=/", "example.net", "", None, "allow"),
        ("https://planet/", "planet", "/", None, "allow"),
        (
            "x://org/fr/a://example.com/de/",
            "org",
            "/fr/a://example.com/de/",
            "org/fr/",
            "allow",
        ),
        (
            "://Ü.example.com/de/\n",
            "Ü.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        (
            "http://me@example.com:80" + long_path,
            "me@example.com:80",
            long_path,
            None,
            "allow",
        ),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    empty_reputation = fit_reputation_from_counts(spark, {})
    classified_df = classify_urls(
        make_pages_df(spark, [case[0] for case in cases]), empty_reputation, URL_RULES
    )
    columns = "url", "host", "path", "rule", "verdict", "bad_share"
    assert_rows_equal(classified_df.select(*columns), [(*case, 0.5) for case in cases])
    assert_rows_equal(classify_urls(make_pages_df(spark, []), empty_reputation), [])


@pytest.mark.parametrize(
    ("further", "verdicts"),
    [
        (
            {"unlucky.fine0.co.uk": (1, 1)},
            {
                "unlucky.fine0.co.uk": "allow",
                "new.spam.co.uk": "block",
                "new.co.uk": "allow",
            },
        ),
        (
            {"rogue.fine1.co.uk": (900, 1000), "192.0.2.1": (50, 50)},
            {
                "user@rogue.fine1.co.uk.:8080": "block",
                "new.fine1.co.uk": "allow",
                "192.0.2.1": "block",
                "unseen.test": "allow",
            },
        ),
    ],
)
def test_classifies_hosts_by_own_counts_and_parent_domain_prior(
    touchy_spark, further, verdicts
):
    host_counts = {f"h{n}.fine{n % 6}.co.uk": (n % 4, 30) for n in range(30)}
    host_counts |= {f"h{n}.spam.co.uk": (27 + n % 3, 30) for n in range(8)} | further
    pages_df = make_pages_df(touchy_spark, [f"http://{host}/" for host in verdicts])
    classified_df = classify_urls(
        pages_df, fit_reputation_from_counts(touchy_spark, host_counts)
    )
    assert_rows_equal(classified_df.select("host", "verdict"), list(verdicts.items()))


def test_shrinkage_recovers_prior_and_outperforms_raw_rates(spark):
    rng = np.random.default_rng(0)
    true_rates = {f"h{n}.one.test": rate for n, rate in enumerate(rng.beta(2, 6, 500))}
    host_counts = {
        host: (rng.binomial(12, rate), 12) for host, rate in true_rates.items()
    }
    reputation = fit_reputation_from_counts(spark, host_counts)
    assert reputation.strengths[-1] == pytest.approx(8, rel=0.3)
    classified_df = classify_urls(
        make_pages_df(spark, [f"http://{host}" for host in true_rates]), reputation
    )
    estimates = collect_rows(
        classified_df.select("host", "bad_share", "bad_share_bound")
    )
    squared_error = sum((rate - true_rates[host]) ** 2 for host, rate, _ in estimates)
    assert squared_error < 0.75 * sum(
        (bad / total - true_rates[h]) ** 2 for h, (bad, total) in host_counts.items()
    )
    assert (
        np.mean([lower_bound <= true_rates[host] for host, _, lower_bound in estimates])
        > 0.88
    )

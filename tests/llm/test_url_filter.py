"""Tests for URL filtering rules. All URLs are synthetic."""

import random

import pytest

from footfall.llm import reports
from footfall.llm.definitions import get_corpus_reference_sql
from footfall.llm.url_filter import RULE_SCHEMA, classify_urls
from tests.comparison import assert_rows, to_normalized_rows
from tests.llm.texts import run_table_query, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string"


@pytest.fixture(params=["trie", "join"])
def judge(request, frame):
    if request.param == "join":
        request.getfixturevalue("nothing_fits_broadcast")
    return lambda pages, rules, **options: classify_urls(
        with_conflicting_columns(frame(pages, PAGE_SCHEMA)),
        frame(rules, RULE_SCHEMA),
        **options,
    )


def test_classifies_known_urls(judge):
    long_path = "/en/" + "x/" * 50_000
    cases = [
        (
            "http://A.Example.NET/en/x?q=/de/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("x://É.org/fr/#a://net/", "É.org", "/fr/", "org/fr/", "allow"),
        ("http://net/a\nb", "net", "/a\nb", "net/", "block"),
        (
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        ("example.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases = [(page_id, *case) for page_id, case in enumerate(cases)]
    cases += [cases[0], (None, *cases[1][1:])]
    classified_df = judge([case[:2] for case in cases], list(reports.URL_RULES))
    assert_rows(classified_df, [(case[0], *case[2:]) for case in cases])


def test_classification_with_random_rules_matches_brute_force(judge):
    rng = random.Random(0)

    def make_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(0, 3)))
        return host, ("/" + "".join(rng.choices("a/b", k=4)))[: rng.randint(0, 5)]

    rules = [(*make_host_and_path(), rng.choice(["allow", "block"])) for _ in range(60)]
    rules, urls, expected = (
        [r for r in rules if r[0] or r[1]],
        [make_host_and_path() for _ in range(400)],
        [],
    )
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            (
                len(host_suffix + path_prefix),
                len(host_suffix),
                verdict,
                host_suffix + path_prefix,
            )
            for host_suffix, path_prefix, verdict in rules
            if (not host_suffix or f".{host}".endswith(f".{host_suffix}"))
            and path.startswith(path_prefix)
        ]
        _, _, verdict, rule = max(matching_rules, default=(0, 0, "block", None))
        expected.append((page_id, host, path, rule, verdict))
    pages = [
        (page_id, f"http://{host}{path}") for page_id, (host, path) in enumerate(urls)
    ]
    assert_rows(judge(pages, rules, default="block"), expected)


def test_rule_with_null_fields_matches_any_url_and_blocks(judge):
    assert_rows(
        judge([(1, "a://b/c")], [(None, None, None)]), [(1, "b", "/c", "", "block")]
    )


def test_handles_empty_tables(judge):
    assert_rows(judge([], list(reports.URL_RULES)), [])
    assert_rows(judge([(1, "a://b/c")], []), [(1, "b", "/c", None, "allow")])


def test_report_matches_reference_sql(spark, sample_dir):
    report = reports.url_verdicts
    data_dir = sample_dir("sf0.01")
    assert_rows(
        report(spark, data_dir),
        to_normalized_rows(
            run_table_query(get_corpus_reference_sql(report), data_dir, "pages")
        ),
    )

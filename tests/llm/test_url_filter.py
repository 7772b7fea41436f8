"""Test the sweep-based URL filter against brute-force matching of every rule to every URL."""

import re
from collections import Counter
from random import Random

from flightfold.llm.queries import url_verdicts
from flightfold.llm.url_filter import classify_urls, create_rules_df
from tests.compare import assert_same_table, values
from tests.llm.corpus import run_reference_sql, create_df, read, stored

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "HTTP://WWW.EXAMPLE.NET/en/X?a=/de/#b",
    "http://example.net",
    "http://example.net?/en/",
    "http://example.net/EN/",
    "http://badexample.net/en/",
    "http://example.com:80/de/",
    "http://net/",
    "http://planet/",
    "http://É.org/fr/\n😀",
    "http://a.com/?next=http://example.com/de/",
    "http://example.com/de/" + "x" * 70_000,
]


def test_verdicts_match_reference_sql(spark, sample, tmp_path):
    pages = read(sample, "pages") + [
        (-1 - n, url) for n, url in enumerate(EDGE_CASE_URLS)
    ]
    location = stored(tmp_path, "pages", pages)
    assert_same_table(
        url_verdicts(spark, location),
        run_reference_sql(location, "pages", "url_verdicts"),
    )


def test_deeply_nested_and_tied_rules_across_range_partitions(scattered):
    rng = Random(0)

    def generate_address(n_labels: int, path_length: int) -> str:
        host = ".".join(rng.choices(["a", "a", "ab", "a-b", "😀"], k=n_labels))
        return (
            host
            + "/"[:path_length]
            + "".join(rng.choices("x/é", k=max(path_length - 1, 0)))
        )

    def classify_brute_force(page_id: int | None, url: str) -> tuple:
        host, path = re.match("http://([^/]*)(.*)", url).groups()
        matching_rules = [
            (len(rule), len(domain), verdict, rule)
            for verdict, rule in rules
            for domain, path_prefix in re.findall("^([^/]*)(.*)", rule)
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        _, _, verdict, rule = max(matching_rules, default=(0, 0, "block", None))
        return page_id, host, path, rule, verdict

    rules = [
        (
            rng.choice(["allow", "block"]),
            generate_address(rng.randint(2, 4), rng.randrange(5)),
        )
        for _ in range(300)
    ]
    pages = [(n, f"http://{generate_address(1 + n % 5, n % 7)}") for n in range(600)]
    pages += [(n, "http://a.a.a/x") for n in [*range(600, 900), 600, None]]
    invalid_rules = [(None, "a/"), ("block", None), ("ask", "a/")]
    input_dfs = create_df(scattered, "pages", pages), create_df(
        scattered, "rules", rules + invalid_rules
    )
    actual = values(classify_urls(*input_dfs, default="block", stacked_rules=3))
    assert Counter(actual) == Counter(classify_brute_force(*page) for page in pages)


def test_handles_empty_rules_or_pages(spark):
    pages_df = create_df(spark, "pages", [(1, "http://a/b")])
    assert values(classify_urls(pages_df, create_rules_df(spark, []))) == [
        (1, "a", "/b", None, "allow")
    ]
    assert classify_urls(
        pages_df.limit(0), create_rules_df(spark, [("block", "a/")])
    ).isEmpty()

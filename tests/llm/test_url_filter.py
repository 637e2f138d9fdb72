"""Tests for URL filtering, compared with brute-force rule matching. All URLs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from cohortrisk.llm import url_filter
from cohortrisk.llm.url_filter import build_index, classify_urls, open_index
from cohortrisk.sources.tables import from_records
from tests.comparing import assert_same_rows
from tests.llm.made_up import assert_columns_preserved, with_conflicting_columns

RULES_SCHEMA = "host string, path string, verdict string"


def make_pages_df(spark, urls):
    return from_records(spark, [(url,) for url in urls], "url string")


def test_edge_case_urls_and_rules(spark, tmp_path):
    rules = [
        ("test", "/", "block"),
        ("Shop.TEST", "/é/", "allow"),
        ("bare.example", None, "block"),
    ]
    rules += [("tie.example", "/", verdict) for verdict in ("allow", "block", "allow")]
    rules += [
        (None, "/", "block"),
        ("a.example", "x", "block"),
        ("a.example", "/", None),
    ]
    build_index(from_records(spark, rules, RULES_SCHEMA), str(tmp_path))
    long_path = "/é/" + "x/" * 50_000
    expected = [
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("shop.test/a", "", "", None, "allow"),
        ("http://shop.test", "shop.test", "", None, "allow"),
        ("http://shop.test?to=x://a.test/", "shop.test", "", None, "allow"),
        (
            "HTTP://WWW.É.Shop.test/é/A#b?c",
            "www.É.shop.test",
            "/é/A",
            "shop.test/é/",
            "allow",
        ),
        ("://myshop.test/é/\n", "myshop.test", "/é/\n", "test/", "block"),
        ("http://shop.test:80/", "shop.test:80", "/", None, "allow"),
        ("http://bare.example", "bare.example", "", "bare.example", "block"),
        ("http://tie.example/", "tie.example", "/", "tie.example/", "block"),
        ("http://a.example/x", "a.example", "/x", None, "allow"),
        (
            "http://shop.test" + long_path,
            "shop.test",
            long_path,
            "shop.test/é/",
            "allow",
        ),
    ]
    index = open_index(spark, str(tmp_path))
    classified_df = classify_urls(
        make_pages_df(spark, [row[0] for row in expected]), index
    )
    assert_same_rows(classified_df.collect(), expected)
    with pytest.raises(FileExistsError):
        build_index(from_records(spark, rules, RULES_SCHEMA), str(tmp_path))


@pytest.mark.parametrize("colliding", [False, True])
def test_multi_segment_index_matches_brute_force(
    spark, tmp_path, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(url_filter, "digest", lambda rule: F.xxhash64(rule) % 3)
    rng = random.Random(8)

    def random_host_and_path(max_length: int) -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_length))
        return ".".join(labels), "/" + "".join(
            rng.choices("xy/", k=rng.randint(1, max_length))
        )

    rules = {
        random_host_and_path(3): rng.choice(["allow", "block"]) for _ in range(150)
    }
    expected = []
    for host, path in (random_host_and_path(5) for _ in range(600)):
        matching_rules = [
            (len(rule_host + rule_path), verdict, len(rule_host), rule_host + rule_path)
            for (rule_host, rule_path), verdict in rules.items()
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        _, verdict, _, rule = max(matching_rules, default=(0, "review", 0, None))
        expected.append((f"https://{host}{path}", host, path, rule, verdict))
    rules_df = from_records(
        spark, [(*rule, verdict) for rule, verdict in rules.items()], RULES_SCHEMA
    )
    index = build_index(rules_df, str(tmp_path), rules_per_segment=20)
    classified_df = classify_urls(
        make_pages_df(spark, [row[0] for row in expected]), index, "review"
    )
    assert_same_rows(classified_df.collect(), expected)


def test_empty_inputs_and_conflicting_columns(spark, tmp_path):
    index = build_index(from_records(spark, [], RULES_SCHEMA), str(tmp_path))
    source_df = with_conflicting_columns(
        make_pages_df(spark, ["http://a.test/"]), "verdict"
    )
    classified_df = classify_urls(source_df, index)
    assert_columns_preserved(classified_df, source_df, "host", "path", "rule")
    assert (
        classified_df.first().verdict == "allow"
        and classify_urls(make_pages_df(spark, []), index).isEmpty()
    )

"""Tests for URL filtering against a brute-force reference. All URLs are synthetic."""

import random

from tests.llm import brute_force
from tests.support.builders import make_df, settings
from tickframe.llm.url_filter import apply_url_rules

PAGES = "page_id BIGINT, url STRING"
RULES = "host STRING, path STRING, verdict STRING"


def test_nested_rules_apply_across_range_partitions(spark):
    rng = random.Random(14)

    def generate_host() -> str:
        return ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))

    def generate_path() -> str:
        return "".join(rng.choices(["/", "/e", "/en", "/😀"], k=rng.randrange(4)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    urls = [
        f"http://{generate_host()}{generate_path()}{rng.choice(['', '?q=/en', '#/e'])}"
        for _ in range(1500)
    ]
    urls += ["https://AB.A/en"] * 700 + [
        None,
        "",
        "a/en",
        "://",
        "x://a:80/e",
        "x://a.?y://a/",
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = apply_url_rules(
            make_df(spark, PAGES, enumerate(urls)), make_df(spark, RULES, rules)
        )
    expected = [
        (n, *brute_force.evaluate_url_rules(url, rules)) for n, url in enumerate(urls)
    ]
    assert sorted(result_df.collect()) == expected


def test_falls_back_to_default_when_no_rule_is_valid(spark):
    rules_df = make_df(
        spark, RULES, [(None, "/", "allow"), ("", "", "allow"), ("a", "/", None)]
    )
    result_df = apply_url_rules(
        make_df(spark, PAGES, [(1, "http://a/b")]), rules_df, default="block"
    )
    assert result_df.collect() == [(1, "a", "/b", None, "block")]

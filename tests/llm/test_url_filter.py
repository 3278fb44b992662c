import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sectorstats.llm import url_filter
from sectorstats.llm.url_filter import (
    ALLOW,
    BLOCK,
    URL_RULES,
    build_bloom_cascade,
    drop_blocked_urls,
    is_listed,
    evaluate_urls,
)
from tests.compare import assert_matches_sql, assert_rows, data_dir
from tests.llm.corpus import (
    PAGE_SCHEMA,
    frame,
    check_and_strip_extra_columns,
    get_executed_plan,
)

RULE_SCHEMA = "verdict string, host string, path string"


def brute_force(url, rules, default=ALLOW):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (
            len(domain + path_prefix),
            len(domain),
            verdict == BLOCK,
            domain + path_prefix,
            verdict,
        )
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(None, default))[-2:]


def test_bloom_cascade_is_exact_over_key_universe(spark):
    universe_df = spark.range(60_000).select(
        F.col("id").cast("string").alias("key"), (F.col("id") % 9 == 0).alias("on")
    )
    cascade = build_bloom_cascade(universe_df.where(F.col("on")), universe_df, 60_000)
    assert len(cascade) > 2
    assert universe_df.where(is_listed(cascade, F.col("key")) != F.col("on")).isEmpty()


def test_handles_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.net/",
        "://",
        "http://net/",
        "http://a.net",
        "http://a.net?x=/",
        "http://a.net:80/",
    ]
    urls += [
        "HTTP://WWW.Example.NET/en/x",
        "http://example.net/EN/",
        "http://myexample.net/en/",
        "http://planet/",
    ]
    urls += [
        "x://Ä.org/fr/\n#/",
        "http://a.com/?u=http://b.net/",
        "http://.net/",
        f"http://{'a.' * 50_000}org/fr/",
    ]
    rows = [*enumerate(urls), (4, urls[4]), (None, urls[4])]
    results_df = evaluate_urls(
        frame(spark, rows, PAGE_SCHEMA), spark.createDataFrame(URL_RULES, RULE_SCHEMA)
    )
    assert_rows(
        results_df, [(page_id, *brute_force(url, URL_RULES)) for page_id, url in rows]
    )


def test_random_rules_with_ties_and_default_block_match_brute_force(spark):
    rng = random.Random(0)

    def random_host_and_path():
        return ".".join(rng.choices("abcd", k=rng.randint(2, 4))), "/" + "".join(
            rng.choices("xy/", k=rng.randrange(5))
        )

    rules = [(rng.choice([ALLOW, BLOCK]), *random_host_and_path()) for _ in range(400)]
    rows = [
        (page_id, "http://" + "".join(random_host_and_path()))
        for page_id in range(3000)
    ]
    allowed_df = drop_blocked_urls(
        frame(spark, rows, PAGE_SCHEMA),
        spark.createDataFrame(rules, RULE_SCHEMA),
        default=BLOCK,
    )
    assert Counter(check_and_strip_extra_columns(allowed_df)) == Counter(
        row for row in rows if brute_force(row[1], rules, BLOCK)[3] == ALLOW
    )


def test_handles_empty_input_and_empty_rules(spark):
    assert evaluate_urls(
        frame(spark, [], PAGE_SCHEMA), spark.createDataFrame(URL_RULES, RULE_SCHEMA)
    ).isEmpty()
    results_df = evaluate_urls(
        frame(spark, [(1, "http://a.net/")], PAGE_SCHEMA),
        spark.createDataFrame([], RULE_SCHEMA),
    )
    assert_rows(results_df, [(1, "a.net", "/", None, ALLOW)])


@pytest.mark.parametrize(
    "rule", [("deny", "net", "/"), (BLOCK, None, "/"), (BLOCK, "net", "en")]
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(ValueError, match="a rule needs"):
        evaluate_urls(
            frame(spark, [], PAGE_SCHEMA), spark.createDataFrame([rule], RULE_SCHEMA)
        )


def test_job_matches_reference_sql_without_join(spark):
    results_df = url_filter.url_filter(spark, data_dir("sf0.01"))
    assert not re.search("Join|Exchange|Python", get_executed_plan(results_df))
    assert_matches_sql(results_df, url_filter.URL_VERDICTS_SQL, data_dir("sf0.01"))

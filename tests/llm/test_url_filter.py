"""URL rules, against trying every rule on every URL. The addresses are made up for the tests."""

import random

from chatmood.llm import queries, sql, url_filter
from chatmood.llm.url_filter import ALLOW, BLOCK
from tests.helpers import (
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    override_spark_conf,
)
from tests.llm.corpus import assert_matches_sql, add_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def test_edge_case_urls_and_rules(spark):
    long_path = "/en/" + "x" * 200_000
    cases = [
        (None, "", "", None, "unknown"),
        ("", "", "", None, "unknown"),
        ("example.com/en/", "", "", None, "unknown"),
        ("http://example.com", "example.com", "", None, "unknown"),
        ("http://example.com?next=/en/", "example.com", "", None, "unknown"),
        (
            "HTTP://M.Example.COM/en/a?b#c",
            "m.example.com",
            "/en/a",
            "example.com/en/",
            BLOCK,
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        (
            "://a.www.example.com/en/#x://y.net/es/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://É.net/es/\U0010ffff\n", "É.net", "/es/\U0010ffff\n", "net/es/", BLOCK),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "unknown"),
        ("http://any.org", "any.org", "", "any.org", BLOCK),
        (
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            BLOCK,
        ),
    ]
    rows = [*enumerate(cases), (5, cases[5]), (5, cases[6]), (None, cases[5])]
    edge_case_rules = [
        ("net", "/es/", ALLOW),
        ("ANY.org", None, BLOCK),
        (None, "/", BLOCK),
        ("com", "/EN", None),
    ]
    pages_df = add_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, [(page_id, case[0]) for page_id, case in rows])
    )
    result_df = url_filter.apply_url_rules(
        pages_df,
        create_df(spark, RULES_SCHEMA, [*queries.URL_RULES * 2, *edge_case_rules]),
        "unknown",
    )
    assert_rows_equal(result_df, [(page_id, *case[1:]) for page_id, case in rows])


def test_nested_rules_across_range_partitions_with_skewed_url(spark):
    rng = random.Random(6)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "a-"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("x/.", k=rng.randrange(5)))

    rules = [
        (*generate_host_and_path(), rng.choice([ALLOW, BLOCK])) for _ in range(400)
    ]
    urls = [generate_host_and_path() for _ in range(1000)] + [("b.a", "/xx")] * 500

    def compute_expected_verdict(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (
            (best_rule[0] + best_rule[1], best_rule[2]) if best_rule else (None, ALLOW)
        )

    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, f"https://{host}{path}")
            for page_id, (host, path) in enumerate(urls)
        ],
    )
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "23"}):
        result_df = url_filter.apply_url_rules(
            pages_df, create_df(spark, RULES_SCHEMA, rules)
        )
        assert_rows_equal(
            result_df,
            [
                (page_id, *url, *compute_expected_verdict(*url))
                for page_id, url in enumerate(urls)
            ],
        )


def test_hot_key_is_split_into_balanced_ranges(spark):
    positions_df = spark.range(20_000).selectExpr("binary('hot') AS key", "id AS row")
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "10"}):
        range_index = url_filter._find_range_index(
            url_filter._range_bounds(positions_df), positions_df.key, positions_df.row
        )
    sizes = [
        size
        for _, size in collect_sorted_rows(
            positions_df.select(range_index.alias("range")).groupBy("range").count()
        )
    ]
    assert len(sizes) == 10 and max(sizes) < 4000


def test_url_verdicts_match_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, medium_dir),
        medium_dir,
        "pages",
        sql.URL_VERDICTS_SQL,
    )


def test_handles_empty_pages_and_empty_rules(spark):
    assert_rows_equal(
        url_filter.apply_url_rules(
            create_df(spark, PAGES_SCHEMA, []),
            create_df(spark, RULES_SCHEMA, queries.URL_RULES),
        ),
        [],
    )
    result_df = url_filter.apply_url_rules(
        create_df(spark, PAGES_SCHEMA, [(1, "a://b/c")]),
        create_df(spark, RULES_SCHEMA, []),
    )
    assert_rows_equal(result_df, [(1, "b", "/c", None, ALLOW)])

"""Test URL verdicts against reference SQL and naive matching, and check the cascade is exact."""

import random
import re
from collections import defaultdict

import duckdb
from pyspark.sql.functions import array, col, concat, lit, size

from roadbeat.llm.cascade import build_cascade, apply_cascade
from roadbeat.llm.jobs import URL_VERDICTS_SQL, url_verdicts
from roadbeat.llm.url_filters import (
    classify_urls,
    read_block_list,
    create_rule_table,
    create_word_block_list,
)
from roadbeat.sources.tables import read_table

PAGES_SCHEMA = "page_id BIGINT, url STRING, host STRING"

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "http://example.org",
    "http://example.org?x=/es/",
    "HTTP://WWW.Example.ORG/es/a#b",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org:80/es/",
    "http://example.org./en/1",
    "x://org/en/19?u=http://com/de/",
    "://.com/de/\nmore",
    "http://Ä.casino-win.com/fr/",
    "http://casino7.net/",
    "http://casinos.net/" + "a" * 100_000,
    "http://" + "a." * 20_000 + "example.org/en/1",
]


def test_verdicts_match_reference_sql(spark, data, tmp_path):
    edge_cases = spark.createDataFrame(
        [(None, url, "") for url in EDGE_CASE_URLS * 2], PAGES_SCHEMA
    )
    pages = read_table(spark, data, "pages").unionByName(
        edge_cases, allowMissingColumns=True
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    conn = duckdb.connect()
    conn.register("pages", pages.toArrow())
    actual = map(tuple, url_verdicts(spark, str(tmp_path)).collect())
    assert sorted(actual, key=str) == sorted(
        conn.sql(URL_VERDICTS_SQL).fetchall(), key=str
    )


def test_cascade_is_exact_over_key_universe(spark):
    keys = spark.range(60_000).select("id", concat(lit("key "), "id").alias("key"))
    members = (
        keys.filter("id % 7 = 0")
        .select("key")
        .union(spark.sql("SELECT 'never asked for'"))
    )
    cascade = build_cascade(members, keys)
    filtered = apply_cascade(keys.select("id", array("key").alias("keys")), cascade)
    assert len(cascade) > 2
    assert filtered.filter((size("keys") == 1) != (col("id") % 7 == 0)).isEmpty()
    assert "Join" not in filtered._jdf.queryExecution().executedPlan().toString()


def test_rules_exceeding_cascade_capacity_match_reference(spark):
    rng = random.Random(0)

    def random_host():
        return rng.choice(["", "www.", "a.b."]) + f"s{rng.randrange(40_000)}.net"

    def random_path(max_length):
        return "/" + "".join(
            rng.choices("ab", k=rng.randrange(rng.choice([3, max_length])))
        )

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path(100))
        for _ in range(100_000)
    ]
    rules.append(("block", "long.net", "/" + "a" * 5000))
    urls = [(random_host(), random_path(120)) for _ in range(1500)] + [
        ("long.net", "/" + "a" * 6000)
    ]
    by_host = defaultdict(list)
    for rule in rules:
        by_host[rule[1]].append(rule)

    def reference_match(host, path):
        domains = (host.split(".", depth)[-1] for depth in range(host.count(".") + 1))
        matches = (
            rule
            for domain in domains
            for rule in by_host[domain]
            if path.startswith(rule[2])
        )
        ranked = (
            (len(domain + prefix), verdict, domain + prefix)
            for verdict, domain, prefix in matches
        )
        return max(ranked, default=(0, "allow", None))[1:]

    rows = [
        (page_id, f"http://{host}{path}", "")
        for page_id, (host, path) in enumerate(urls)
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA)
    classified = classify_urls(
        pages, create_rule_table(spark, rules), keys_per_cascade=60_000
    )
    actual = classified.orderBy("page_id").select("verdict", "rule").collect()
    assert actual == [reference_match(*url) for url in urls] and len(set(actual)) > 300


def test_large_block_list_matches_reference(spark):
    rng = random.Random(1)

    def random_host():
        word = "".join(rng.choices("abc", k=3))
        return rng.choice(["", "www.", f"{word}-1."]) + f"s{rng.randrange(150_000)}.net"

    urls = [(random_host(), rng.choice(["", "/a", "/A", "/a/b"])) for _ in range(2000)]
    entries = {("domain", random_host()) for _ in range(100_000)} | {
        ("word", "abc"),
        ("word", "cab"),
    }
    entries |= {("page", f"{host}/a") for host, _ in urls[::2]}

    def reference_match(host, path):
        keys = [
            ("domain", host.split(".", depth)[-1])
            for depth in range(host.count(".") + 1)
        ]
        keys += [
            ("page", host + path),
            *(("word", word) for word in re.findall("[a-z]+", host)),
        ]
        hit = max(
            entries.intersection(keys), key=lambda key: (len(key[1]), key), default=None
        )
        return "block" if hit and path != "/a/b" else "allow", hit and ":".join(hit)

    invalid_entries = [
        ("domain", None),
        ("domain", ""),
        (None, "net"),
        ("unknown", "net"),
    ]
    block_list = [
        (kind, entry.replace(".net", ".NET")) for kind, entry in entries
    ] + invalid_entries
    rows = [
        (page_id, f"http://{host}{path}?q", "")
        for page_id, (host, path) in enumerate(urls)
    ]
    classified = classify_urls(
        spark.createDataFrame(rows, PAGES_SCHEMA),
        create_rule_table(spark, [("allow", "net", "/a/b")]),
        spark.createDataFrame(block_list, "kind STRING, entry STRING"),
    )
    actual = classified.orderBy("page_id").select("verdict", "listed_as").collect()
    assert actual == [reference_match(*url) for url in urls]
    assert {entry.split(":")[0] for _, entry in actual if entry} == {
        "domain",
        "page",
        "word",
    }


def test_parses_and_applies_block_lists_from_data_folder(spark, tmp_path):
    # The block list entries and their domains are synthetic test data.
    lines = [
        "# a.test",
        "! b.test",
        "",
        "127.0.0.1 localhost",
        "0.0.0.0\tc.test d.test # ads",
    ]
    lines += [
        "||e.test^",
        "@@||f.test^",
        "f.test##.banner",
        " G.test ",
        "https://h.test/x#top",
    ]
    lines += ["h.test/y?id=1", "not a domain"]
    (tmp_path / "block_lists").mkdir()
    (tmp_path / "block_lists" / "mixed.txt").write_text("\n".join(lines))
    entries = read_block_list(spark, str(tmp_path / "block_lists")).collect()
    assert entries == [
        *(("domain", f"{name}.test") for name in "cdeG"),
        ("page", "h.test/x"),
    ]

    urls = [
        "www.d.test/",
        "g.test",
        "h.test/x?y",
        "h.test/xy",
        "h.test/y",
        "f.test/",
        "a.test",
    ]
    rows = [(page_id, f"http://{url}", "") for page_id, url in enumerate(urls)]
    spark.createDataFrame(rows, PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    classified = url_verdicts(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [row.verdict for row in classified] == ["block"] * 3 + ["allow"] * 4


def test_edge_case_rules_and_empty_inputs(spark):
    pages = spark.createDataFrame(
        [(1, "http://a.net/x", ""), (2, "http://b.net", "")], PAGES_SCHEMA
    )
    rules = [("allow", "a.net", "/"), ("block", "A.net", "/"), ("block", "b.net", None)]
    rules = create_rule_table(
        spark, [*rules, ("block", None, "/"), (None, "net", "/x")]
    )
    classified = (
        classify_urls(pages, rules).orderBy("page_id").select("rule", "verdict")
    )
    assert classified.collect() == [("a.net/", "block"), ("b.net", "block")]
    unmatched = classify_urls(pages, rules.limit(0), create_word_block_list(spark, ()))
    assert {row.verdict for row in unmatched.collect()} == {"allow"}
    assert classify_urls(pages.limit(0), rules).count() == 0

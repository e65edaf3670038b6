"""Join-free URL filtering against allow/block rules and block lists of any size.

Each URL is expanded into its candidate lookup keys. The keys of all pages form the universe over
which a Bloom filter cascade gives exact membership results. Matching runs in two passes: first on
the host, its parent domains, its words and the page itself, then on path prefixes, but only for
domains that have rules. A URL on an unlisted host therefore needs only a few keys, regardless of
the rules.

Rules are a team's own overrides. URLs that match no rule fall back to a block list: a table of
domains, pages and words, such as the public lists of adult, gambling and malware sites.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    isnull,
    least,
    left,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from roadbeat.llm.cascade import KEYS_PER_CASCADE, filter_keys_by_list
from roadbeat.workspace import materialize

# Words in host names that indicate gambling, drug and adult sites.
BLOCKED_WORDS = ("bets", "betting", "casino", "pills", "poker", "porn", "viagra", "xxx")

# Key types. A lookup key is a type and a value separated by a newline.
_ALLOW, _BLOCK, _RULED = "allow", "block", "ruled"
_DOMAIN, _PAGE, _WORD = "domain", "page", "word"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from ``(verdict, host, path)`` tuples."""
    return spark.createDataFrame(rules, "verdict STRING, host STRING, path STRING")


def create_word_block_list(
    spark: SparkSession, words: Sequence[str] = BLOCKED_WORDS
) -> DataFrame:
    """Create a block list of words to match in host names."""
    entries = explode(lit(list(words)).cast("ARRAY<STRING>"))
    return spark.range(1).select(lit(_WORD).alias("kind"), entries.alias("entry"))


def read_block_list(spark: SparkSession, path: str) -> DataFrame:
    """Parse text files in common block list formats into ``kind`` and ``entry`` columns.

    A line can be a domain, a hosts-file entry (``0.0.0.0 domain ...``), an ad blocker's
    ``||domain^``, or a page URL with or without its scheme. Comments and all other lines are
    skipped, as are URLs with a query string, since blocking the whole page would be too broad.
    """
    line = trim(regexp_replace(regexp_replace("value", r"(^|\s)#.*", ""), r"\s+", " "))
    hosts = regexp_extract(line, r"^(?:0\.0\.0\.0|127\.0\.0\.1) (.+)", 1)
    names = when(hosts != "", split(hosts, " ")).otherwise(array(line))
    names_df = spark.read.text(path).select(explode(names).alias("name"))
    name = regexp_replace("name", r"^\|\|([^/]+)\^$", "$1")
    url_pattern = r"^(?:\w+://)?((?:[\p{L}\p{N}_-]+\.)+[\p{L}\p{N}-]+(?:/[^ ?#]*)?)(?:#[^#@?$]*)?$"
    entries = names_df.select(
        regexp_extract(name, url_pattern, 1).alias("entry")
    ).filter("entry <> ''")
    kind = when(col("entry").contains("/"), _PAGE).otherwise(_DOMAIN)
    return entries.select(kind.alias("kind"), "entry")


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path after the first ``://``, excluding the query and fragment.

    ASCII letters in the host are lowercased. Both are empty if the URL is null or has no ``://``.
    """
    pattern = "://([^/?#]*)([^?#]*)"
    host, path = (
        regexp_extract(coalesce(url, lit("")), pattern, group) for group in (1, 2)
    )
    return _lowercase_ascii(host), path


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    block_list: DataFrame | None = None,
    keys_per_cascade: int = KEYS_PER_CASCADE,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed_as`` for each row.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. A rule matches its host and
    all subdomains if its path is a prefix of the URL's path. The longest rule takes precedence,
    then block over allow, then the alphabetically last. Rules without a host or a valid verdict are
    ignored, and a null path matches every path.

    If no rule matches, ``rule`` is null and the page is allowed unless it is on ``block_list``,
    which defaults to :func:`create_word_block_list`. The ``kind`` of each ``entry`` is domain
    (including subdomains), page (host and path) or word (a run of letters in the host); other kinds
    and empty entries are ignored. ``listed_as`` is the longest matching entry, formatted as
    ``kind:entry``, and is set even if a rule overrides it.

    Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    There is no limit on the number or length of rules and entries.
    """
    entries = _normalize_entries(
        create_word_block_list(pages.sparkSession) if block_list is None else block_list
    )
    rules = rules.filter(
        col("verdict").isin(_ALLOW, _BLOCK) & (col("host") != "")
    ).select(
        "verdict",
        _lowercase_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    # Safe to collect: n distinct path lengths require about n * n / 2 characters of rules.
    path_lengths, max_labels = rules.agg(
        collect_set(F.length("path")), F.max(_count_host_labels("host"))
    ).first()
    max_labels_by_kind = dict(
        entries.groupBy("kind").agg(F.max(_count_host_labels("entry"))).collect()
    )

    host, path = extract_host_and_path(col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    host_keys = rules.select(_build_key(_RULED, col("host")))
    host_keys = host_keys.union(entries.select(_build_key(col("kind"), col("entry"))))
    keyed_urls = urls.withColumn(
        "keys", _build_host_keys({_RULED: max_labels or 1} | max_labels_by_kind)
    )
    host_matches = filter_keys_by_list(
        keyed_urls, host_keys.toDF("key"), keys_per_cascade
    )
    host_matches = materialize(
        host_matches.withColumn("keys", transform("keys", _parse_key)), "urls"
    )

    rule_domains = F.filter("keys", lambda key: key["sort"] == _RULED)["listed"]
    best_entry = array_max(F.filter("keys", lambda key: key["sort"] != _RULED))
    listed_as = concat(best_entry["sort"], lit(":"), best_entry["listed"])
    keyed_urls = host_matches.withColumns(
        {"listed_as": listed_as, "keys": _build_rule_keys(rule_domains, path_lengths)}
    )
    rule_keys = rules.select(
        _build_key(col("verdict"), concat("host", "path")).alias("key")
    )
    rule_matches = filter_keys_by_list(keyed_urls, rule_keys, keys_per_cascade)
    best_rule = array_max(transform("keys", _parse_key))
    fallback_verdict = when(isnull("listed_as"), _ALLOW).otherwise(_BLOCK)
    return rule_matches.select(
        "page_id",
        "host",
        "path",
        best_rule["listed"].alias("rule"),
        coalesce(best_rule["sort"], fallback_verdict).alias("verdict"),
        "listed_as",
    )


def _normalize_entries(block_list: DataFrame) -> DataFrame:
    """Drop invalid entries and lowercase the ASCII letters before the path."""
    host = substring_index("entry", "/", 1)
    entry = concat(_lowercase_ascii(host), substr("entry", F.length(host) + 1))
    valid_df = block_list.filter(
        col("kind").isin(_DOMAIN, _PAGE, _WORD) & (col("entry") != "")
    )
    return valid_df.select("kind", entry.alias("entry"))


def _count_host_labels(host_col: str) -> Column:
    return size(split(host_col, r"\."))


def _lowercase_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_key(key_type: Column | str, value: Column) -> Column:
    return concat(lit(key_type), lit("\n"), value)


def _parse_key(key: Column) -> Column:
    key_type = substring_index(key, "\n", 1)
    value = substr(key, F.length(key_type) + 2)
    return struct(
        F.length(value).alias("length"), key_type.alias("sort"), value.alias("listed")
    )


def _build_host_keys(max_labels: dict[str, int]) -> Column:
    """Build a URL's keys for each type in ``max_labels``, capping domains at that label count."""

    def get_domain_suffix(num_labels: Column) -> Column:
        return call_function("substring_index", "host", lit("."), -num_labels)

    def build_keys_for_type(key_type: str) -> Column:
        if key_type == _WORD:
            values = regexp_extract_all("host", lit("[a-z]+"), 0)
        elif key_type == _PAGE:
            values = array(concat("host", "path"))
        else:
            label_limit = least(_count_host_labels("host"), lit(max_labels[key_type]))
            values = transform(sequence(lit(1), label_limit), get_domain_suffix)
        return transform(values, lambda value: _build_key(key_type, value))

    return concat(*map(build_keys_for_type, max_labels))


def _build_rule_keys(domains: Column, path_lengths: list[int]) -> Column:
    """Build allow and block keys for each domain and each ``path`` prefix of the given lengths."""
    lengths = F.filter(
        lit(path_lengths).cast("ARRAY<INT>"), lambda n: n <= F.length("path")
    )
    prefixes = transform(lengths, lambda length: left("path", length))

    def prepend_domain(domain: Column) -> Column:
        return transform(prefixes, lambda prefix: concat(domain, prefix))

    def build_verdict_keys(rule: Column) -> Column:
        return array(_build_key(lit(_ALLOW), rule), _build_key(lit(_BLOCK), rule))

    return flatten(
        transform(flatten(transform(domains, prepend_domain)), build_verdict_keys)
    )

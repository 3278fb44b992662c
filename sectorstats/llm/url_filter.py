"""URL allowlist and blocklist filtering with Bloom filter cascades, using only built-in Spark functions.

A cascade (Larisch et al., "CRLite", 2017) is an exact membership test for keys in a known universe. Level 0 holds the
listed keys, level 1 the false positives of level 0, level 2 the listed keys that are false positives of level 1,
and so on until a level has no false positives. Here the universe is every host and path prefix in the corpus that could
match a rule. Filters are built by aggregation and probed with column expressions, so no page is shuffled or joined.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorstats.storage import ensure_checkpoint_dir

ALLOW, BLOCK = "allow", "block"

# Rules applied by the job, as (verdict, host, path).
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

# Filters are serialized with every task, so their size is capped. This limit fits roughly ten million keys.
MAX_FILTER_BYTES = 32 * 2**20

# A rule's shape is its (host label count, path length). Each distinct shape generates one lookup key per page.
MAX_RULE_SHAPES = 10_000

# A filter with k probes has a false positive rate of about 1 / 2**k.
_MIN_PROBES = 6

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# DuckDB reference query for the job's output.
URL_VERDICTS_SQL = """
WITH rules (verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), addresses AS (
    SELECT row_number() OVER () AS row_no, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, a.host, a.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM addresses a LEFT JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(r.host || r.path) DESC) = 1
"""


def _bloom_bit_positions(
    key: Column, level: int, n_probes: int, n_words: int
) -> Column:
    """Return the bit positions for a key. Each cascade level hashes independently."""
    probes = F.sequence(F.lit(1), F.lit(n_probes))
    return F.transform(
        probes,
        lambda probe: F.pmod(F.xxhash64(F.lit(level), probe, key), F.lit(64 * n_words)),
    )


@dataclass(frozen=True)
class BloomFilter:
    """One level of a cascade, with its bit array packed into 64-bit ``words``."""

    level: int
    n_probes: int
    words: tuple[int, ...]

    @classmethod
    def of(
        cls, keys: DataFrame, n_keys: int, level: int, n_probes: int
    ) -> "BloomFilter":
        """Build a filter from the ``key`` column, sized for a 50% fill ratio. Only the bit array is collected."""
        n_words = math.ceil(n_keys * n_probes / math.log(2) / 64)
        if 8 * n_words > MAX_FILTER_BYTES:
            raise ValueError(
                f"a filter of {n_keys} keys would take more than {MAX_FILTER_BYTES} bytes"
            )
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.col("bit").bitwiseAND(63).cast("int")
        )
        words = dict(
            keys.select(
                F.explode(
                    _bloom_bit_positions(F.col("key"), level, n_probes, n_words)
                ).alias("bit")
            )
            .groupBy(F.shiftright("bit", 6))
            .agg(F.bit_or(bit_mask))
            .collect()
        )
        return cls(
            level,
            n_probes,
            tuple(words.get(word_index, 0) for word_index in range(n_words)),
        )

    def might_contain(self, key: Column) -> Column:
        # One string literal is much faster to send to the JVM than many numbers; it is constant-folded into an array.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<long>")
        return F.forall(
            _bloom_bit_positions(key, self.level, self.n_probes, len(self.words)),
            lambda bit: F.bit_get(
                words[F.shiftright(bit, 6)], bit.bitwiseAND(63).cast("int")
            )
            == 1,
        )


def build_bloom_cascade(
    listed_keys: DataFrame, universe: DataFrame, universe_size: int
) -> list[BloomFilter]:
    """Build a cascade from two DataFrames with a non-null ``key`` column. ``universe`` is scanned only once.

    ``universe_size`` may be a rough upper bound. It sizes level 0 to yield no more false positives than there are
    listed keys, so the cascade grows linearly with the list and only logarithmically with the universe.
    """
    ensure_checkpoint_dir(listed_keys.sparkSession)
    included = listed_keys.select("key").distinct().checkpoint()
    excluded = universe.select("key")
    n_included = included.count()
    n_probes = max(
        _MIN_PROBES, math.ceil(math.log2(1 + universe_size / max(n_included, 1)))
    )
    cascade = []
    while n_included:
        cascade.append(BloomFilter.of(included, n_included, len(cascade), n_probes))
        positives = (
            excluded.where(cascade[-1].might_contain(F.col("key")))
            .distinct()
            .checkpoint()
        )
        included, excluded = positives.subtract(included).checkpoint(), included
        n_included = included.count()
        n_probes = _MIN_PROBES
    return cascade


def is_listed(cascade: Sequence[BloomFilter], key: Column) -> Column:
    """Test membership for a key in the cascade's universe. A key is listed if the first level to reject it is odd."""
    level_results = [
        F.when(~bloom.might_contain(key), bloom.level % 2 == 1) for bloom in cascade
    ]
    return F.coalesce(*level_results, F.lit(len(cascade) % 2 == 1))


def _validate_rules(rules: DataFrame) -> tuple[DataFrame, list[list[int]]]:
    """Validate and normalize the rules. Return them with a ``key`` column (host + path), and their distinct shapes."""
    verdict = F.col("verdict")
    host = F.col("host")
    path = F.col("path")
    rules = rules.select(verdict, host, path).fillna("")
    rules = rules.withColumn(
        "host", F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    )
    is_valid = (
        verdict.isin(ALLOW, BLOCK)
        & (host != "")
        & ~host.contains("/")
        & ((path == "") | path.startswith("/"))
    )
    if invalid_rule := rules.where(~is_valid).first():
        raise ValueError(
            f"a rule needs a verdict, a host, and a path that is empty or starts with '/': {invalid_rule}"
        )
    shapes = (
        rules.select(F.size(F.split(host, "[.]")), F.length(path))
        .distinct()
        .take(MAX_RULE_SHAPES + 1)
    )
    if len(shapes) > MAX_RULE_SHAPES:
        raise ValueError(f"the rules have more than {MAX_RULE_SHAPES} shapes")
    return rules.withColumn("key", F.concat(host, path)), sorted(map(list, shapes))


def _apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str, url_col: str
) -> DataFrame:
    """Return each page as a ``row`` struct, along with its ``host``, ``path``, ``rule`` and ``verdict``."""
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW!r} or {BLOCK!r}")
    rules, shapes = _validate_rules(rules)

    def build_lookup_key(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape[0]
        )
        return F.concat(domain, F.left("path", shape[1]))

    def build_sort_key(key: Column) -> Column:
        return F.struct(
            F.length(key), F.length(F.substring_index(key, "/", 1)), key.alias("key")
        )

    host, path = (
        F.regexp_extract(F.coalesce(url_col, F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_urls = pages.select(
        F.struct("*").alias("row"),
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
    )
    keys = F.array_distinct(
        F.transform(F.lit(shapes).cast("array<array<int>>"), build_lookup_key)
    )
    rule_cascade = build_bloom_cascade(
        rules,
        parsed_urls.select(F.explode(keys).alias("key")),
        pages.count() * len(shapes),
    )
    block_cascade = build_bloom_cascade(
        rules.where(F.col("verdict") == BLOCK), rules, rules.count()
    )

    longest_match = F.array_max(
        F.transform(
            F.filter(keys, lambda key: is_listed(rule_cascade, key)), build_sort_key
        )
    )["key"]
    rule = F.col("rule")
    verdict = (
        F.when(rule.isNull(), default)
        .when(is_listed(block_cascade, rule), BLOCK)
        .otherwise(ALLOW)
    )
    # Exploding a single-element array stops Spark from inlining the rule lookup into a filter on the verdict.
    return parsed_urls.withColumn(
        "rule", F.explode_outer(F.array(longest_match))
    ).withColumn("verdict", verdict)


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matching ``rule`` (or null) and ``verdict``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``; a malformed rule raises ``ValueError``. A rule matches
    its host and all subdomains if its path is a prefix of the URL's path. The longest match wins, with ties broken by
    the longer host. A rule listed as both allow and block is treated as block. The host is everything between ``://``
    and the path, with ASCII letters lowercased.

    One cascade identifies which corpus keys are rules, and a second identifies which rules block. They are exact only
    for these pages, so the input must not change until the result has been read.

    A URL that is null or has no ``://`` gets an empty host and path and the default verdict. Each row is evaluated
    independently, including duplicate rows and URLs of any length. Other columns are ignored; empty input produces
    empty output. Invalid UTF-8 bytes become replacement characters.
    """
    urls = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    return _apply_url_rules(urls, rules, default, "url").select(
        "row.page_id", "host", "path", "rule", "verdict"
    )


def drop_blocked_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Return the rows that ``evaluate_urls`` allows, with all columns unchanged."""
    return (
        _apply_url_rules(pages, rules, default, url_col)
        .where(F.col("verdict") == ALLOW)
        .select("row.*")
    )


def url_filter(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each page's matching rule and verdict under ``URL_RULES``. Unmatched pages are allowed."""
    pages = spark.read.parquet(f"{input_dir}/pages.parquet")
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    verdicts = evaluate_urls(
        pages, spark.tvf.inline(rule_structs).toDF("verdict", "host", "path")
    )
    if output_dir is None:
        return verdicts
    verdicts.write.parquet(f"{output_dir}/url_verdicts")
    return spark.read.parquet(f"{output_dir}/url_verdicts")

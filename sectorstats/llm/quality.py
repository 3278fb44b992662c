"""Document quality rules, defined as thresholds and compiled into a single projection of built-in functions.

Metrics and rules are evaluated in the task that reads each document, so no shuffle is needed.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds on the ``count`` metric, or on the ratio ``count / per`` if ``per`` is set.

    Both fields name metric columns returned by ``evaluate_quality``. A ratio with a zero denominator always passes.
    """

    name: str
    count: str
    per: str | None = None
    minimum: float = 0.0
    maximum: float = float("inf")


BASE_THRESHOLDS = (
    Threshold("length", "n_words", minimum=50),
    Threshold("repeated_words", "n_repeat_words", per="n_words", maximum=0.5),
)

THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("word_length", "word_chars", per="n_words", minimum=2.5, maximum=12),
    Threshold("symbols", "n_symbols", per="n_words", maximum=0.1),
    Threshold("stop_words", "n_stop_words", per="n_words", minimum=0.02),
    Threshold("repeated_lines", "n_dup_lines", per="n_lines", maximum=0.4),
    Threshold("bullet_lines", "n_bullet_lines", per="n_lines", maximum=0.9),
    Threshold("ellipsis_lines", "n_ellipsis_lines", per="n_lines", maximum=0.3),
)

# Common English, German, French and Spanish stop words, one language per line.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it of on that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

# Words are delimited by ASCII whitespace only.
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_BULLET_LINE_PATTERN = r"^[\x20\x09-\x0D]*[-*•]"
_ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)[\x20\x09-\x0D]*\z"
_NGRAM_SIZE = 3


def _filter_repeated_entries(
    sorted_array: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the array entries whose key occurs more than once. The array must be sorted by that key."""

    def has_equal_neighbour(entry: Column, index: Column) -> Column:
        return (key_fn(entry) == key_fn(F.get(sorted_array, index - 1))) | (
            key_fn(entry) == key_fn(F.get(sorted_array, index + 1))
        )

    return F.filter(sorted_array, has_equal_neighbour)


def _with_repeated_positions(df: DataFrame) -> DataFrame:
    """Add ``repeated_places``, the positions in ``words`` covered by a trigram that occurs more than once.

    Sorting integers is much cheaper than sorting strings, so each trigram is first packed into a long, with its hash
    in the high 32 bits and its position in the low 32. Only trigrams with a duplicate hash are compared as strings.
    """
    words = F.col("words")

    def pack_ngram(first_word: Column, position: Column) -> Column:
        ngram = [
            first_word,
            *(words[position + offset] for offset in range(1, _NGRAM_SIZE)),
        ]
        return F.shiftleft(F.xxhash64(*ngram), 32).bitwiseOR(position)

    def unpack_ngram(packed: Column) -> Column:
        position = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(words, position + 1, _NGRAM_SIZE)).alias("window"),
            position.alias("at"),
        )

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_NGRAM_SIZE - 1), F.lit(0))
    )
    candidates = _filter_repeated_entries(
        F.col("numbers"), lambda packed: F.shiftright(packed, 32)
    )
    repeated_ngrams = _filter_repeated_entries(
        F.col("suspects"), lambda candidate: candidate["window"]
    )
    positions = F.transform(
        repeated_ngrams,
        lambda ngram: F.array(*(ngram["at"] + offset for offset in range(_NGRAM_SIZE))),
    )
    return (
        df.withColumn("numbers", F.sort_array(F.transform(first_words, pack_ngram)))
        .withColumn("suspects", F.sort_array(F.transform(candidates, unpack_ngram)))
        .withColumn("repeated_places", F.array_distinct(F.flatten(positions)))
    )


def _compute_quality_metrics(
    docs_df: DataFrame, text_col: str, stop_words: Collection[str]
) -> DataFrame:
    """Compute each document's metrics, nesting the input columns in a ``row`` struct to avoid name collisions."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.col("words")
    lines = F.col("lines")
    tokenised_df = docs_df.select(
        F.struct("*").alias("row"),
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).alias("n_symbols"),
    )
    stop_word_variants = sorted({*stop_words, *map(str.capitalize, stop_words)})
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.size("repeated_places"),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_lines": F.size(lines),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(_BULLET_LINE_PATTERN))
        ),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.rlike(_ELLIPSIS_LINE_PATTERN))
        ),
    }
    return _with_repeated_positions(tokenised_df).select(
        "row", *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


def compile_rules(thresholds: Sequence[Threshold]) -> Column:
    """Compile the thresholds into one expression over the metric columns that returns the names of failed rules."""
    failed_rules = []
    for rule in thresholds:
        value = F.try_divide(rule.count, rule.per) if rule.per else F.col(rule.count)
        failed_rules.append(
            F.when(~value.between(rule.minimum, rule.maximum), rule.name)
        )
    return F.array_compact(F.array(*failed_rules).cast("array<string>"))


def evaluate_quality(
    docs_df: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the quality metrics, the ``failed_rules`` names and a ``kept`` flag for each row.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (duplicates of
    an earlier line), ``n_repeat_words`` (words in a trigram that occurs more than once), ``n_stop_words`` (as listed
    or capitalised), ``n_lines``, ``n_bullet_lines`` and ``n_ellipsis_lines``. Blank lines are not counted. Languages
    other than the four in ``STOP_WORDS`` need a custom ``stop_words`` list.

    All metrics are 0 for null or empty text, and long texts are processed in full. Bounds are inclusive. Rows are
    evaluated independently, including duplicates and rows with a null ID. Other columns are ignored, and empty input
    produces empty output. Invalid UTF-8 bytes count as replacement characters.
    """
    texts_df = docs_df.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")
    )
    return (
        _compute_quality_metrics(texts_df, "text", stop_words)
        .select("row.doc_id", "*", compile_rules(thresholds).alias("failed_rules"))
        .withColumn("kept", F.size("failed_rules") == 0)
        .drop("row")
    )


def drop_low_quality(
    docs_df: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with all input columns unchanged."""
    # Predicate pushdown would move a filter to the scan and repeat the tokenisation for each reference to the words.
    # Exploding an array of zero or one rows gives the same result and computes the metrics only once.
    row_if_passed = F.when(F.size(compile_rules(thresholds)) == 0, F.array("row"))
    return _compute_quality_metrics(docs_df, text_col, stop_words).select(
        F.inline(row_if_passed)
    )


def quality_rules(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each document's main metrics, whether it fails either base rule, and its result across all rules."""
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    results_df = evaluate_quality(docs_df).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap(
            "failed_rules", F.lit([rule.name for rule in BASE_THRESHOLDS])
        ).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )
    if output_dir is None:
        return results_df
    results_df.write.parquet(f"{output_dir}/quality_verdicts")
    return spark.read.parquet(f"{output_dir}/quality_verdicts")

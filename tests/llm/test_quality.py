import re
from collections import Counter

from sectorstats.llm.quality import (
    Threshold,
    drop_low_quality,
    evaluate_quality,
    quality_rules,
)
from tests.compare import assert_rows, data_dir
from tests.llm.corpus import (
    frame,
    check_and_strip_extra_columns,
    get_executed_plan,
    generate_text,
    sample_rows,
    split_words,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_counts_match_brute_force(spark):
    texts = [
        None,
        "",
        " \n \n",
        "a",
        "a a",
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "x\nx\r\nx\n\n x",
    ]
    texts += [
        "😀#é\N{NO-BREAK SPACE}<|>\x0b$",
        generate_text(1, 100_000) + " " + generate_text(1, 50_000),
    ]
    rows = [*enumerate(texts), (1, ""), (None, "no id")]
    assert_rows(
        evaluate_quality(frame(spark, rows)).select(COUNT_COLUMNS),
        [(doc_id, *brute_force(text)) for doc_id, text in rows],
    )


def test_each_rule_rejects_violating_text(spark):
    # Synthetic texts, keyed by the rule they are built to violate ("" passes every rule).
    texts_by_rule = {
        "": generate_text(1, 50),
        "length": generate_text(1, 49),
        "repeated_words": f"{generate_text(1, 30)} {generate_text(1, 30)} {generate_text(2, 59)}",
        "word_length": " ".join(
            word * 4 if word != "the" else word for word in generate_text(1).split()
        ),
        "symbols": generate_text(1) + " " + "#" * 13,
        "stop_words": generate_text(1).replace("the ", ""),
        "repeated_lines": generate_text(1) + "\nagain\nonce\nagain\nagain\nagain",
        "bullet_lines": "\n".join(f"- {generate_text(line, 10)}" for line in range(10)),
        "ellipsis_lines": "\n".join(
            f"{generate_text(line, 10)}..." for line in range(10)
        ),
    }
    results = (
        evaluate_quality(frame(spark, list(enumerate(texts_by_rule.values()))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(",".join(row.failed_rules), row.kept) for row in results] == [
        (rule, not rule) for rule in texts_by_rule
    ]


def test_threshold_is_inclusive(spark):
    rules = [Threshold("symbols", "n_symbols", per="n_words", maximum=0.5)]
    rows = [(1, "# b"), (2, "# #"), (3, None)]
    assert sorted(
        check_and_strip_extra_columns(drop_low_quality(frame(spark, rows), rules))
    ) == [(1, "# b"), (3, None)]


def test_valid_rows_are_unchanged(spark):
    valid_rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (None, generate_text(2, 100_000)),
    ]
    assert Counter(
        check_and_strip_extra_columns(
            drop_low_quality(frame(spark, [*valid_rows, (2, None), (3, "")]))
        )
    ) == Counter(valid_rows)


def test_empty_input_returns_empty_output(spark):
    assert (
        evaluate_quality(frame(spark, [])).isEmpty()
        and drop_low_quality(frame(spark, [])).isEmpty()
    )


def test_filter_splits_text_once_without_python_udf_or_shuffle(spark):
    plan = get_executed_plan(
        drop_low_quality(spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet"))
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("regexp_extract_all") == 2


def test_job_matches_brute_force_and_labels(spark):
    results_df = quality_rules(spark, data_dir("sf0.01"))
    counts_by_doc = {
        doc_id: brute_force(text)
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    }
    expected = [
        (doc_id, *counts, counts[0] < 50 or 2 * counts[4] > counts[0])
        for doc_id, counts in counts_by_doc.items()
    ]
    assert_rows(results_df.select(*COUNT_COLUMNS, "base_failed"), expected)

    labels = dict(sample_rows("labels", "doc_id", "quality"))
    labeled_rows = [
        row
        for row in results_df.collect()
        if row.doc_id in labels and not row.base_failed
    ]
    assert all(row.kept for row in labeled_rows if labels[row.doc_id])
    assert sum(row.kept == labels[row.doc_id] for row in labeled_rows) >= 0.98 * len(
        labeled_rows
    )

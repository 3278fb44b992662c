from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sectorstats.llm.__main__ import main
from tests.compare import data_dir
from tests.llm.corpus import (
    frame,
    check_and_strip_extra_columns,
    generate_text,
    replace_words,
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, output):
    clean = [
        (doc_id, generate_text(doc_id, 200), ["a", "b", None][doc_id % 3])
        for doc_id in range(30)
    ]
    clean += [(None, generate_text(30), "a"), (31, generate_text(31, 3000), "a")]
    near_dups = [(40, replace_words(generate_text(1, 200), [50, 150], "new"), "a")]
    exact_dups = [(41, generate_text(2, 200).replace(" ", "  "), "b"), clean[3]]
    low_quality = [
        (42, None, "a"),
        (43, "", "a"),
        (44, "too short", "b"),
        (45, "buy the thing now " * 50, "b"),
    ]
    frame(spark, clean + near_dups + exact_dups + low_quality).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    pieces = corpus_pipeline.run(spark, str(tmp_path), output.path).collect()
    filtered, exact_deduped, near_deduped, mixed = (
        Counter(check_and_strip_extra_columns(output.read(name), 3))
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert (filtered, exact_deduped, near_deduped) == (
        Counter(clean + near_dups + exact_dups),
        Counter(clean + near_dups),
        Counter(clean),
    )
    assert set(mixed) <= set(clean) and max(mixed.values()) == 2
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == {
        row[0]: n for row, n in mixed.items()
    }


NO_TEXT = (1, None, "a")
EMPTY = (2, "", "a")
NO_ID = (None, generate_text(1), "a")
NO_SOURCE = (3, generate_text(2), None)
LONG = (4, generate_text(3, 20_000), "b")
REPEATED = (5, generate_text(4), "b")
TIED = (6, generate_text(4), "a")
EDGE_CASE_ROWS = [NO_TEXT, EMPTY, NO_ID, NO_SOURCE, LONG, REPEATED, REPEATED, TIED]


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.quality_rules, [NO_TEXT, EMPTY]),
        (corpus_pipeline.exact_dedup, [EMPTY, REPEATED, TIED]),
        (corpus_pipeline.near_dedup, [REPEATED, TIED]),
    ],
)
def test_filter_stage_handles_raw_edge_case_rows(spark, tmp_path, stage, dropped):
    filtered_df = stage(spark, frame(spark, EDGE_CASE_ROWS), str(tmp_path))
    assert Counter(check_and_strip_extra_columns(filtered_df, 3)) == Counter(
        EDGE_CASE_ROWS
    ) - Counter(dropped)


def test_mixing_handles_raw_edge_case_rows(spark, tmp_path):
    mixed = Counter(
        check_and_strip_extra_columns(
            corpus_pipeline.source_mixing(
                spark, frame(spark, EDGE_CASE_ROWS), str(tmp_path)
            ),
            3,
        )
    )
    # Upsampling of the two small sources is capped at 2x; the large source fills the remaining budget.
    assert [mixed[row] for row in (NO_TEXT, EMPTY, NO_ID, TIED, NO_SOURCE)] == [
        0,
        0,
        2,
        2,
        2,
    ]
    assert 1 <= mixed[LONG] <= 2 and 2 <= mixed[REPEATED] <= 4


def test_packing_handles_raw_edge_case_rows(spark, tmp_path):
    pieces = corpus_pipeline.best_fit_packing(
        spark, frame(spark, EDGE_CASE_ROWS), str(tmp_path)
    ).collect()
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert [piece.length for piece in pieces if piece.doc_id in (1, 2)] == [1, 1]
    assert {piece.length for piece in pieces if piece.piece > 0} == {2048}


def test_rerun_resumes_from_failed_stage(spark, tmp_path, output, monkeypatch):
    started_stages = []

    def make_stage(name):
        def run_stage(spark, docs_df, stage_dir):
            started_stages.append(name)
            return docs_df.where(
                F.assert_true(
                    F.col("doc_id") != len(started_stages), "power cut"
                ).isNull()
            )

        return name, run_stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, "abcd")))
    frame(spark, [(3, generate_text(1))]).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(Exception, match="power cut"):
        corpus_pipeline.run(spark, str(tmp_path), output.path)
    assert corpus_pipeline.run(spark, str(tmp_path), output.path).count() == 1
    assert started_stages == list("abccd")


def test_empty_input_returns_empty_output(spark, tmp_path):
    frame(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_cli_writes_output(spark, tmp_path):
    main(["quality_rules", "--input", data_dir("sf0.001"), "--output", str(tmp_path)])
    assert not spark.read.parquet(f"{tmp_path}/quality_verdicts").isEmpty()

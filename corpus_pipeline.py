"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py --input IN --output OUT``.

Each stage takes a SparkSession, the previous stage's output and the input directory. All stages except the
last preserve the input schema, including any extra columns regardless of their names. Empty input produces
empty output, and long texts are processed without truncation.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from sectorstats.llm.exact_dedup import drop_exact_duplicates
from sectorstats.llm.mixing import SOURCE_WEIGHTS, mix_documents
from sectorstats.llm.near_dedup import drop_near_duplicates
from sectorstats.llm.packing import pack_documents
from sectorstats.llm.quality import drop_low_quality
from sectorstats.storage import output_folder, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same result."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest id.

    Null text is treated as empty, null ids sort last, and identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (five-word shingle similarity >= 0.8).

    Rows with no words or a null id never match other rows. Rows that share an id are reduced to one.
    """
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents, each at most twice, to match the target source weights.

    Null is treated as a separate source, texts with no words are never sampled, and duplicate rows count separately.
    """
    return mix_documents(docs, SOURCE_WEIGHTS).select("document.*")


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, so a document sampled twice is packed twice. Null text is treated as empty."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, save each result as a Parquet table named after its stage, and return the last.

    Rerunning with the ``output_dir`` of an interrupted run resumes from the first unsaved stage. If
    ``output_dir`` is omitted, results are saved under ``spark.checkpoint.dir``.
    """
    output = output_folder(spark, output_dir)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    is_resuming = True
    for name, stage in STAGES:
        table = output.table(name)
        is_resuming = is_resuming and table.exists()
        with scratch_scope(spark):
            docs = (
                table.read() if is_resuming else table.save(stage(spark, docs, sf_dir))
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack documents."
    )
    parser.add_argument(
        "--input", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the result of each stage"
    )
    options = parser.parse_args()
    session = (
        SparkSession.builder.appName("corpus_pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run(session, options.input, options.output)

"""Command-line entry point: ``python -m sectorstats.llm JOB --input IN --output OUT``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from sectorstats.llm.divergence import source_divergence
from sectorstats.llm.exact_dedup import exact_dedup
from sectorstats.llm.hard_negatives import hard_negatives
from sectorstats.llm.html_text import html_extraction
from sectorstats.llm.mixing import source_mixing
from sectorstats.llm.near_dedup import near_dedup
from sectorstats.llm.packing import best_fit_packing
from sectorstats.llm.pseudonyms import personal_data_pseudonyms
from sectorstats.llm.quality import quality_rules
from sectorstats.llm.secret_scan import secret_scan
from sectorstats.llm.suffix_dedup import suffix_array_dedup
from sectorstats.llm.url_filter import url_filter
from sectorstats.llm.warc import warc_round_trip

JOBS = {
    job.__name__: job
    for job in (
        warc_round_trip,
        url_filter,
        html_extraction,
        quality_rules,
        exact_dedup,
        near_dedup,
        suffix_array_dedup,
        personal_data_pseudonyms,
        secret_scan,
        source_divergence,
        source_mixing,
        best_fit_packing,
        hard_negatives,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    jobs_help = "\n".join(
        f"  {name:26}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="sectorstats.llm",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument("job", metavar="JOB", choices=JOBS)
    parser.add_argument(
        "--input",
        required=True,
        help="the folder of the tables documents, pages and embeddings",
    )
    parser.add_argument(
        "--output", required=True, help="the folder to write the result to"
    )
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(args.job)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    JOBS[args.job](spark, args.input, args.output).show()


if __name__ == "__main__":
    main()

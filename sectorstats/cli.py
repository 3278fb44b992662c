"""Command-line interface."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from sectorstats.indicators import attribution
from sectorstats.indicators import jobs as indicator_jobs
from sectorstats.indicators.processors import run_processors
from sectorstats.models import clusters, withheld
from sectorstats.models import jobs as model_jobs
from sectorstats.operators import jobs as cell_jobs
from sectorstats.plans import dataset_jobs, releases
from sectorstats.plans import jobs as plan_jobs
from sectorstats.plans.catalog import DATASETS
from sectorstats.plans.export import export_output
from sectorstats.plans.fetch_plan import plan_requests
from sectorstats.plans.full_run import run_pipeline
from sectorstats.plans.publish import DatasetStore
from sectorstats.quality import jobs as quality_jobs
from sectorstats.session import build_session
from sectorstats.sources import jobs as source_jobs
from sectorstats.sources.fetch import COMEXT_URL, STANDARD_URL, LiveService
from sectorstats.sources.ingest import make_replay_service
from sectorstats.sources.share_csv import load_shares_from_folder
from sectorstats.sources.tables import InputTables
from sectorstats.storage import TableFolder
from sectorstats.streaming import jobs as stream_jobs
from sectorstats.weights import jobs as weight_jobs
from sectorstats.weights.blend import DEFAULT_BLEND, Blend
from sectorstats.weights.store import read_edited_matrix

log = logging.getLogger(__name__)

_JOB_MODULES = (
    source_jobs,
    cell_jobs,
    weight_jobs,
    dataset_jobs,
    plan_jobs,
    releases,
    indicator_jobs,
    attribution,
    quality_jobs,
    model_jobs,
    clusters,
    withheld,
    stream_jobs,
)

# Job registry: every public function in these modules whose first two parameters are (spark, data_dir).
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def _fetch_and_count_failures(
    options: argparse.Namespace, tables: InputTables, output: TableFolder
) -> int:
    """Fetch the datasets' source data and count failed requests. Without a URL, replay recorded responses if any."""
    if options.standard_url is None and "cube_responses" in tables:
        requests = tables["cube_requests"]
        service = make_replay_service(tables["cube_responses"])
    else:
        requests = plan_requests(
            DATASETS,
            tables["code_labels"],
            tables["areas"] if options.per_area else None,
        )
        comext_url = options.comext_url or options.standard_url or COMEXT_URL
        service = LiveService(
            options.standard_url or STANDARD_URL, comext_url, options.connections
        )
    return releases.fetch_responses(requests, service, output, options.force).count()


def _fetch(
    options: argparse.Namespace, tables: InputTables, output: TableFolder
) -> None:
    if n_failed := _fetch_and_count_failures(options, tables, output):
        raise SystemExit(
            f"{n_failed} requests failed; see {output.path}/failed_requests and fetch again"
        )


def _run(options: argparse.Namespace, tables: InputTables, output: TableFolder) -> None:
    if options.shares_csv:
        tables = tables.replace(
            weight_shares=load_shares_from_folder(options.shares_csv, output)
        )
    blend = None
    if options.target_year or options.coefficients:
        coefficients = tuple(options.coefficients or DEFAULT_BLEND.coefficients)
        blend = Blend(options.target_year or DEFAULT_BLEND.target_year, coefficients)
    run_kwargs = {
        "force": options.force,
        "extract_only": options.extract_only,
        "edited_matrix": (
            read_edited_matrix(tables.spark, options.edited_matrix)
            if options.edited_matrix
            else None
        ),
        "blend": blend,
        "datasets": [
            dataset
            for dataset in DATASETS
            if not options.only or dataset.name in options.only
        ],
    }
    if options.action is _run and (
        options.from_cells or options.withdraw or "cube_responses" in tables
    ):
        run_pipeline(
            tables,
            output,
            from_answers=not options.from_cells,
            withdraw=options.withdraw,
            **run_kwargs,
        )
        return
    result = releases.publish_fetched(
        tables, output, strict=options.strict, **run_kwargs
    )
    if result.failed_cubes:
        raise SystemExit(
            f"these cubes failed: {', '.join(result.failed_cubes)}; see {output.path}/failed_requests"
        )
    if affected := [
        name for name, n_failed in result.failed_requests.items() if n_failed
    ]:
        log.warning(
            "requests failed for %s; see %s/failed_requests",
            ", ".join(affected),
            output.path,
        )


def _release(
    options: argparse.Namespace, tables: InputTables, output: TableFolder
) -> None:
    _fetch_and_count_failures(options, tables, output)
    _run(options, tables, output)


def _export(
    options: argparse.Namespace, tables: InputTables, output: TableFolder
) -> None:
    for name, folder in export_output(output).items():
        print(f"{name}\t{folder}")


def _sql(options: argparse.Namespace, tables: InputTables, output: TableFolder) -> None:
    if options.query:
        DatasetStore(output).sql(options.query).show(truncate=False)
    run_processors(
        {file.stem: file.read_text(encoding="utf-8") for file in options.indicators},
        output,
    )


def _job(options: argparse.Namespace, tables: InputTables, output: TableFolder) -> None:
    job = JOBS[options.name]
    if "output_dir" in inspect.signature(job).parameters:
        result = job(tables.spark, tables.folder, output.path)
    else:
        result = (
            output.folder("reports")
            .table(options.name)
            .save(job(tables.spark, tables.folder))
        )
    result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sectorstats", description="Weighted statistics on construction."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        action: Callable, summary: str, reads_input: bool = True, **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            action.__name__.lstrip("_"), help=summary, description=summary, **kwargs
        )
        if reads_input:
            subparser.add_argument(
                "--input", required=True, help="the folder of input tables"
            )
        subparser.add_argument(
            "--output", required=True, help="the folder of saved tables"
        )
        subparser.set_defaults(action=action, input=None)
        return subparser

    fetch = add_command(_fetch, "download the cube slices that the datasets read")
    fetch.add_argument(
        "--force", action="store_true", help="ask again for the slices that have landed"
    )
    run = add_command(
        _run, "publish the datasets that are not saved yet, then the indicators"
    )
    run.add_argument(
        "--force",
        action="store_true",
        help="replace the datasets that are already saved",
    )
    mode_group = run.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--from-cells",
        action="store_true",
        help="read observations instead of decoding answers",
    )
    mode_group.add_argument(
        "--withdraw",
        action="store_true",
        help="drop cells that a newer answer to their slice lacks",
    )
    release = add_command(
        _release, "fetch and run in one go, stopping at a cube that failed"
    )
    release.add_argument(
        "--force",
        action="store_true",
        help="fetch everything again and replace the datasets",
    )

    for command in (fetch, release):
        command.add_argument(
            "--standard-url",
            help="default: replay cube_responses, else the public endpoint",
        )
        command.add_argument("--comext-url", help="the endpoint for trade cubes")
        command.add_argument(
            "--per-area", action="store_true", help="one request per slice and area"
        )
        command.add_argument(
            "--connections",
            type=int,
            default=LiveService.connections,
            help="requests in flight",
        )

    for command in (run, release):
        command.add_argument(
            "--extract-only", action="store_true", help="stop before the indicators"
        )
        command.add_argument(
            "--strict", action="store_true", help="let any failed request fail its cube"
        )
        command.add_argument(
            "--shares-csv",
            metavar="PATH",
            help="CSV files of shares, in place of weight_shares",
        )
        command.add_argument(
            "--edited-matrix",
            metavar="PATH",
            help="a hand-edited weight matrix, CSV or *.parquet",
        )
        command.add_argument(
            "--target-year", type=int, help="the year whose weights are extrapolated"
        )
        command.add_argument(
            "--coefficients",
            nargs="+",
            type=float,
            help="of the years before it, nearest first",
        )
        command.add_argument(
            "--only",
            nargs="+",
            metavar="DATASET",
            choices=[dataset.name for dataset in DATASETS],
        )

    add_command(
        _export,
        "write the saved datasets, indicators and weight matrix as CSV",
        reads_input=False,
    )

    sql = add_command(
        _sql, "run Spark SQL in which every saved dataset is a table", reads_input=False
    )
    sql.add_argument("query", nargs="?", help="a query whose first rows are shown")
    sql.add_argument(
        "--indicators",
        nargs="+",
        default=[],
        type=Path,
        metavar="FILE",
        help="queries to save by name",
    )

    job_list = "\n".join(
        f"  {name:28}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    job = add_command(
        _job,
        "run a single job",
        epilog=f"jobs:\n{job_list}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    job.add_argument("name", metavar="NAME", choices=JOBS)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sectorstats").setLevel(logging.INFO)
    spark = build_session()
    options.action(
        options, InputTables(spark, options.input), TableFolder(spark, options.output)
    )

"""Second pipeline stage: compute indicators from the saved datasets."""

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorstats.indicators.jobs import (
    SCORECARD_DATASETS,
    TEMPORARY_SHARE_SQL,
    compute_female_share,
    build_scorecard,
)
from sectorstats.plans.catalog import EMPLOYMENT_BY_SEX, TEMPORARY_EMPLOYMENT
from sectorstats.plans.publish import DatasetStore
from sectorstats.session import run_concurrently
from sectorstats.sources.tables import InputTables
from sectorstats.storage import TableFolder

# Either a function that takes all saved datasets by name and returns an indicator, or a Spark SQL query over them.
Processor = Callable[[Mapping[str, DataFrame]], DataFrame] | str


def get_built_in_processors(
    tables: InputTables, saved_names: Collection[str]
) -> dict[str, Processor]:
    """Return the built-in processors whose required datasets are all in ``saved_names``."""
    processors: dict[str, Processor] = {}
    if EMPLOYMENT_BY_SEX.name in saved_names:
        processors["female_employment_share"] = lambda datasets: compute_female_share(
            datasets[EMPLOYMENT_BY_SEX.name], tables["code_labels"]
        )
    if (
        EMPLOYMENT_BY_SEX.name in saved_names
        and TEMPORARY_EMPLOYMENT.name in saved_names
    ):
        processors["temporary_employment_share"] = TEMPORARY_SHARE_SQL
    if all(dataset.name in saved_names for dataset, _ in SCORECARD_DATASETS):
        processors["area_scorecard"] = lambda datasets: build_scorecard(
            datasets, tables["areas"], tables["code_labels"]
        )
    return processors


def run_processors(
    processors: Mapping[str, Processor], output: TableFolder
) -> dict[str, DataFrame]:
    """Run the processors concurrently and save each result. A failure in one doesn't stop the others."""
    store = DatasetStore(output)
    datasets = store.read_all()

    def run_and_save(name: str) -> DataFrame:
        processor = processors[name]
        indicator = (
            store.sql(processor)
            if isinstance(processor, str)
            else processor(dict(datasets))
        )
        return output.folder("indicators").table(name).save(indicator)

    return dict(
        zip(
            processors,
            run_concurrently(
                output.spark, *(partial(run_and_save, name) for name in processors)
            ),
        )
    )


def list_indicators(output: TableFolder) -> DataFrame:
    """Return one row per saved ``indicator``, with its column names (``columns``) and row count (``n_rows``)."""
    summary_df = output.spark.createDataFrame(
        [], "indicator string, columns string, n_rows long"
    )
    for name, indicator in output.folder("indicators").read_all().items():
        summary_df = summary_df.union(
            indicator.select(
                F.lit(name), F.lit(", ".join(indicator.columns)), F.count("*")
            )
        )
    return summary_df

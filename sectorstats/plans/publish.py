"""Write each dataset as a sorted wide table and read saved datasets back."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sectorstats.codes import CELL_KEY
from sectorstats.operators.headers import rename_to_headers, rename_from_headers
from sectorstats.plans.build import skipped_rows, build_wide_table
from sectorstats.plans.dataset import Dataset, cube_sector_filter
from sectorstats.session import (
    cube_partition_settings,
    get_observed_count,
    run_concurrently,
)
from sectorstats.sources.tables import InputTables
from sectorstats.storage import SavedTable, TableFolder, materialized, scratch_scope
from sectorstats.weights.lookup import WEIGHT_KEY
from sectorstats.weights.matrix import resolve_type
from sectorstats.weights.store import WeightStore

log = logging.getLogger(__name__)

# Maps each session to the path of the dataset folder backing its temp views, and the names of those views.
_VIEW_CACHE: WeakKeyDictionary[SparkSession, tuple[str, set[str]]] = WeakKeyDictionary()


class DatasetStore:
    """Manages an output's ``datasets`` folder and its ``skipped_rows`` table."""

    def __init__(self, output: TableFolder):
        self.folder = output.folder("datasets")
        self._skipped = output.table("skipped_rows", partition_by="dataset")
        self._weights = WeightStore(output)

    def names(self) -> list[str]:
        """Return the names of all committed datasets."""
        return self.folder.names()

    def missing(self, datasets: Sequence[Dataset]) -> list[Dataset]:
        """Return the datasets that are not committed yet. Matches by name only, so source changes are ignored."""
        saved_names = set(self.names())
        return [dataset for dataset in datasets if dataset.name not in saved_names]

    def read(self, name: str) -> DataFrame:
        """Read a saved dataset, converting any display headers back to plain column names."""
        return rename_from_headers(self.folder.read(name))

    def read_all(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in self.names()}

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query against the current version of the saved datasets, without changing session state."""
        referenced_names = [
            name for name in self.names() if name.lower() in query.lower()
        ]
        if not referenced_names:
            return self.folder.spark.sql(query)
        ctes = ", ".join(
            f"`{name}` AS (SELECT * FROM {{table_{i}}})"
            for i, name in enumerate(referenced_names)
        )
        escaped_query = (
            query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        )
        bindings = {
            f"table_{i}": self.read(name) for i, name in enumerate(referenced_names)
        }
        return self.folder.spark.sql(f"WITH {ctes} (\n{escaped_query}\n)", **bindings)

    def create_views(self) -> None:
        """Register each saved dataset as a temp view of the same name, replacing the views of any other output.

        Every save in this session refreshes the dataset's view, or creates one for a new dataset. Call this again to
        pick up writes from another application.
        """
        self.drop_views()
        _VIEW_CACHE[self.folder.spark] = (self.folder.path, set())
        for name in self.names():
            self._update_view(name)

    def drop_views(self) -> None:
        """Drop the session's dataset views and stop refreshing them on save."""
        _, view_names = _VIEW_CACHE.pop(self.folder.spark, (None, ()))
        for name in view_names:
            self.folder.spark.catalog.dropTempView(name)

    def _update_view(self, name: str) -> None:
        registered_path, view_names = _VIEW_CACHE.get(self.folder.spark, (None, None))
        if registered_path == self.folder.path:
            self.read(name).createOrReplaceTempView(f"`{name}`")
            view_names.add(name)

    def skipped_rows(self, name: str) -> DataFrame:
        """The rows with a value that a dataset left out for their malformed period when it was published."""
        return self._skipped.read([name]).drop("dataset")

    def made_from(self, name: str) -> dict[str, str]:
        """Return a dataset's lineage: its upstream output tables and their versions. Empty if it only reads inputs."""
        return self.folder.table(name).notes()

    def save(
        self,
        dataset: Dataset,
        wide_df: DataFrame,
        lineage: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write a dataset sorted by its key and return the saved table."""
        wide_df = wide_df.orderBy(*dataset.key)
        saved_df = self.folder.table(dataset.name).save(
            rename_to_headers(wide_df) if dataset.display_headers else wide_df, lineage
        )
        self._update_view(dataset.name)
        log.info("saved dataset %s in %s", dataset.name, self.folder.path)
        return saved_df

    def publish(
        self,
        datasets: Sequence[Dataset],
        tables: InputTables,
        weights: DataFrame | None = None,
        lineage: Mapping[str, str] | None = None,
    ) -> dict[str, DataFrame]:
        """Build and save the datasets side by side, and list the rows they skip for a malformed period.

        Each dataset is committed on its own: if one fails, the others stay saved. ``weights`` default
        to those of the output's matrix, and without one to those of the shares.
        """
        if not datasets:
            return {}
        # Start the weighted datasets first because they take the longest.
        datasets = sorted(datasets, key=lambda dataset: not dataset.needs_weights)
        names = [dataset.name for dataset in datasets]
        if len(set(names)) < len(names):
            raise ValueError("two datasets have the same name")
        if weights is None:
            weights = self._weights.weights()
        names_without_skips = []

        def build_and_save(dataset: Dataset) -> DataFrame:
            # An Observation blocks predicate pushdown, so omit it for measures that read other areas from the same scan.
            skip_observation = Observation() if dataset.measure.is_local else None
            wide_df = self.save(
                dataset,
                build_wide_table(dataset, tables, weights, skip_observation),
                lineage,
            )
            if skip_observation and get_observed_count(skip_observation) == 0:
                names_without_skips.append(dataset.name)
            return wide_df

        try:
            with scratch_scope(tables.spark):
                saved_dfs = run_concurrently(
                    tables.spark,
                    *(partial(build_and_save, dataset) for dataset in datasets),
                )
        finally:
            self._list_skipped_rows(datasets, tables, names_without_skips)
        if names_with_skips := sorted(set(self._skipped.partitions()) & set(names)):
            log.warning(
                "%s skipped rows with a malformed period; see %s",
                ", ".join(names_with_skips),
                self._skipped.path,
            )
        return dict(zip(names, saved_dfs))

    def _list_skipped_rows(
        self,
        datasets: Sequence[Dataset],
        tables: InputTables,
        names_without_skips: Sequence[str],
    ) -> None:
        """Record skipped rows in one extra scan of the cells. No scan runs if all datasets are known to have none."""
        datasets_to_scan = [
            dataset for dataset in datasets if dataset.name not in names_without_skips
        ]
        cells = tables["observations"]
        skipped_df = (
            skipped_rows(datasets_to_scan, cells)
            if datasets_to_scan
            else skipped_rows(datasets[:1], cells).limit(0)
        )
        self._skipped.replace_partitions(
            skipped_df, [dataset.name for dataset in datasets]
        )


def stage_inputs_by_cube(
    tables: InputTables, datasets: Sequence[Dataset], scratch_path: str
) -> InputTables:
    """Stage the required cubes and sectors in a scratch table partitioned by cube, and return inputs that use it.

    The large source table is then scanned once instead of once per dataset, and each dataset reads only its own
    partitions. Rows are written unsorted because the staged table is not read often enough to justify a sort.
    """
    filtered_df = tables["observations"].where(
        F.col("obs_value").isNotNull() & cube_sector_filter(datasets)
    )
    with cube_partition_settings(tables.spark):
        staged_df = SavedTable(
            tables.spark, scratch_path, partition_by="cube_code"
        ).save(filtered_df.select(*CELL_KEY, "obs_value"))
    return tables.replace(observations=staged_df)


def stage_weights(
    weights: DataFrame, datasets: Sequence[Dataset], scratch_path: str
) -> DataFrame:
    """Return the weights for the datasets, materialized once in a scratch table if any share a weight type.

    Zero weights are not staged, since a wide table treats a missing weight as 0.
    """
    weight_types = [
        resolve_type(dataset.weight_type)
        for dataset in datasets
        if dataset.needs_weights
    ]
    if len(set(weight_types)) == len(weight_types):
        return weights
    filtered_df = weights.where(
        F.col("weight_type").isin(weight_types) & (F.col("weight") != 0)
    )
    return materialized(filtered_df.select(*WEIGHT_KEY, "weight"), scratch_path)

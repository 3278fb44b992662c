"""One job per indicator. Each reads from ``data_dir`` and saves ``indicators/<name>`` under ``output_dir``."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorstats.codes import AGGREGATE_GEO, CONSTRUCTION, DIVISIONS
from sectorstats.functions import is_month, month_number, percent
from sectorstats.indicators.sector_figures import (
    ALL_TURNOVER,
    SECTOR_KEY,
    persons_by_sector,
    with_weight,
)
from sectorstats.operators.areas import members, filter_by_code
from sectorstats.operators.ordering import add_rank_and_median
from sectorstats.operators.reshape import (
    AREA_YEAR_KEY,
    WEIGHTED,
    sector_column,
    list_sectors,
)
from sectorstats.operators.slicing import select_yearly_values
from sectorstats.plans import catalog
from sectorstats.plans.dataset import Dataset
from sectorstats.plans.measures import GDP
from sectorstats.plans.publish import DatasetStore
from sectorstats.sources.tables import InputTables, read_or_default
from sectorstats.storage import output_folder
from sectorstats.weights.shares import weights_from_shares

# Scorecard datasets, each paired with the code to filter on for each of its breakdown columns.
SCORECARD_DATASETS = (
    (catalog.HOURS_WORKED, {}),
    (catalog.INVESTMENT_PER_PERSON, {}),
    (catalog.ICT_USAGE, {}),
    (catalog.DATA_ANALYTICS, {}),
    (catalog.AI_USAGE, {"ai_usage": "E_AI_TANY"}),
    (catalog.TRAINING_PARTICIPATION, {"sex": "T", "age": "Y18-74"}),
)

# An indicator defined in Spark SQL; every saved dataset can be queried as a table.
TEMPORARY_SHARE_SQL = """
SELECT country_code, employed.country_name, year, sex,
       temporary.unweighted_f AS temporary_employees, employed.unweighted_f AS persons,
       try_divide(temporary.unweighted_f, employed.unweighted_f) * 100 AS temporary_pct
FROM temporary_employment temporary JOIN employment_by_sex employed USING (country_code, year, sex)
WHERE employed.unweighted_f IS NOT NULL
"""


# Indicators based on saved datasets. ``run_pipeline`` also computes these; each job publishes missing datasets first.


def compute_female_share(
    employment_by_sex: DataFrame, code_labels: DataFrame
) -> DataFrame:
    """Compute women's percentage of the published total, over sectors with both values and for construction alone."""
    sectors = list_sectors(employment_by_sex)
    values = F.array(*(sector_column(WEIGHTED, sector) for sector in sectors))
    construction_idx = sectors.index(CONSTRUCTION)
    female_df = filter_by_code(
        employment_by_sex, "sex", code_labels, "sex", "F"
    ).select(*AREA_YEAR_KEY, values.alias("female"))
    total_df = filter_by_code(employment_by_sex, "sex", code_labels, "sex", "T").select(
        *AREA_YEAR_KEY, values.alias("total")
    )
    pairs = F.filter(
        F.arrays_zip("female", "total"),
        lambda pair: pair.female.isNotNull() & pair.total.isNotNull(),
    )
    return (
        female_df.join(total_df, list(AREA_YEAR_KEY))
        .withColumn("pairs", pairs)
        .withColumn("n_sectors", F.size("pairs"))
        .withColumn(
            "women", F.aggregate("pairs.female", F.lit(0.0), lambda acc, x: acc + x)
        )
        .withColumn(
            "persons", F.aggregate("pairs.total", F.lit(0.0), lambda acc, x: acc + x)
        )
        .withColumn("female_pct", F.try_divide("women", "persons") * 100)
        .withColumn(
            "narrow_female_pct",
            F.try_divide(
                F.col("female")[construction_idx], F.col("total")[construction_idx]
            )
            * 100,
        )
        .drop("female", "total", "pairs")
    )


def female_employment_share(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute women's share of employment in construction and its supporting sectors from the saved dataset."""
    tables = InputTables(spark, data_dir)
    output = output_folder(spark, output_dir)
    store = DatasetStore(output)
    store.publish(store.missing([catalog.EMPLOYMENT_BY_SEX]), tables)
    shares = compute_female_share(
        store.read(catalog.EMPLOYMENT_BY_SEX.name), tables["code_labels"]
    )
    return output.table("indicators/female_employment_share").save(shares)


def temporary_employment_share(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute temporary employees as a percentage of employment in section F, using SQL over two saved datasets."""
    tables = InputTables(spark, data_dir)
    output = output_folder(spark, output_dir)
    store = DatasetStore(output)
    store.publish(
        store.missing([catalog.EMPLOYMENT_BY_SEX, catalog.TEMPORARY_EMPLOYMENT]), tables
    )
    return output.table("indicators/temporary_employment_share").save(
        store.sql(TEMPORARY_SHARE_SQL)
    )


def build_scorecard(
    datasets: Mapping[str, DataFrame], areas: DataFrame, code_labels: DataFrame
) -> DataFrame:
    """Return the latest value per dataset and member area, with its rank and the median across members that year."""

    def select_metric(
        dataset: Dataset, breakdown_codes: Mapping[str, str]
    ) -> DataFrame:
        df = datasets[dataset.name]
        for breakdown in dataset.breakdowns:
            df = filter_by_code(
                df,
                breakdown.column,
                code_labels,
                breakdown.code_list,
                breakdown_codes[breakdown.column],
            )
        # Round so that sums differing only by floating-point error rank as ties.
        metric = F.round("unweighted_f", 8).alias("figure")
        return df.select(
            F.lit(dataset.name).alias("dataset"),
            F.col("country_code").alias("geo"),
            "year",
            metric,
        )

    metrics_df = reduce(
        DataFrame.union, (select_metric(*entry) for entry in SCORECARD_DATASETS)
    )
    return (
        add_rank_and_median(
            metrics_df.join(members(areas), "geo", "left_semi"),
            ["dataset", "year"],
            "figure",
            identity="geo",
        )
        .withColumn(
            "latest_year", F.max("year").over(Window.partitionBy("dataset", "geo"))
        )
        .where(F.col("year") == F.col("latest_year"))
        .withColumnsRenamed({"group_size": "n_peers", "group_median": "peer_median"})
        .select("dataset", "geo", "year", "figure", "place", "n_peers", "peer_median")
    )


def area_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each member area's latest value in six saved datasets, with its rank for that year."""
    tables = InputTables(spark, data_dir)
    output = output_folder(spark, output_dir)
    store = DatasetStore(output)
    required_datasets = [dataset for dataset, _ in SCORECARD_DATASETS]
    store.publish(store.missing(required_datasets), tables)
    datasets = {dataset.name: store.read(dataset.name) for dataset in required_datasets}
    return output.table("indicators/area_scorecard").save(
        build_scorecard(datasets, tables["areas"], tables["code_labels"])
    )


# Indicators based on ingested cells


def employment_growth(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute year-over-year growth in weighted employment, over the sectors present in both years.

    ``volume_index`` holds the weights at the previous year's values, isolating the change in persons employed.
    """
    cells = spark.read.parquet(f"{data_dir}/observations.parquet")
    shares = spark.read.parquet(f"{data_dir}/weight_shares.parquet")
    weights = weights_from_shares(
        shares, read_or_default(spark, data_dir, "areas"), ["persons_employed"]
    )

    year_window = Window.partitionBy("geo", "nace_code").orderBy("year")
    previous = F.col("before")
    growth = (
        with_weight(persons_by_sector(cells), weights, "persons_employed")
        .withColumn(
            "before", F.lag(F.struct("year", "persons", "weight")).over(year_window)
        )
        .where(previous["year"] == F.col("year") - 1)
        .groupBy("geo", "year")
        .agg(
            F.count("*").cast("int").alias("n_sectors"),
            F.sum(F.col("persons") * F.col("weight")).alias("total_now"),
            F.sum(previous["persons"] * previous["weight"]).alias("total_before"),
            F.sum(F.col("persons") * previous["weight"]).alias("at_old_weights"),
        )
        .withColumn("growth_index", F.try_divide("total_now", "total_before") * 100)
        .withColumn(
            "volume_index", F.try_divide("at_old_weights", "total_before") * 100
        )
        .drop("at_old_weights")
    )
    return (
        output_folder(spark, output_dir)
        .table("indicators/employment_growth")
        .save(growth)
    )


def sector_specialisation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top: int = 10,
    min_persons: int = 10_000,
) -> DataFrame:
    """Return the ``top`` member areas per year and sector, ranked by the sector's share of their employment.

    Areas with total employment below ``min_persons`` are excluded. Spark applies the top-N limit within
    each task before the ranking shuffle, so no single task receives all areas.
    """
    cells = spark.read.parquet(f"{data_dir}/observations.parquet")
    eligible_df = (
        persons_by_sector(cells)
        .join(members(read_or_default(spark, data_dir, "areas")), "geo", "left_semi")
        .withColumn(
            "area_total", F.sum("persons").over(Window.partitionBy("geo", "year"))
        )
        .where(F.col("area_total") >= min_persons)
    )
    overall_shares = (
        eligible_df.groupBy("year", "nace_code")
        .agg(F.sum("persons").alias("in_sector"))
        .withColumn(
            "overall_share",
            F.try_divide(
                "in_sector", F.sum("in_sector").over(Window.partitionBy("year"))
            ),
        )
    )
    rank_window = Window.partitionBy("year", "nace_code").orderBy(
        F.desc("area_share"), "geo"
    )
    top_areas = (
        eligible_df.where(F.col("persons") > 0)
        .withColumn("area_share", F.try_divide("persons", "area_total"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top)
        .join(overall_shares, ["year", "nace_code"])
        .withColumn("location_quotient", F.try_divide("area_share", "overall_share"))
        .select(
            "year",
            "nace_code",
            "place",
            "geo",
            "persons",
            "area_share",
            "location_quotient",
        )
    )
    return (
        output_folder(spark, output_dir)
        .table("indicators/sector_specialisation")
        .save(top_areas)
    )


def turnover_per_person(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute member areas' weighted turnover in euros per weighted person, over sectors with both values."""
    cells = spark.read.parquet(f"{data_dir}/observations.parquet")
    shares = spark.read.parquet(f"{data_dir}/weight_shares.parquet")
    areas = read_or_default(spark, data_dir, "areas")

    weights = weights_from_shares(shares, areas, ["turnover", "persons_employed"])
    joined_df = (
        select_yearly_values(cells, ALL_TURNOVER)
        .groupBy("geo", "year", F.col("nace_r2").alias("nace_code"))
        .agg(F.sum("obs_value").alias("turnover"))
        .join(persons_by_sector(cells), list(SECTOR_KEY))
        .join(members(areas), "geo", "left_semi")
    )
    joined_df = with_weight(joined_df, weights, "turnover", "turnover_weight")
    joined_df = with_weight(joined_df, weights, "persons_employed", "persons_weight")
    productivity = (
        joined_df.groupBy("geo", "year")
        .agg(
            F.count("*").cast("int").alias("n_sectors"),
            F.sum(F.col("turnover") * F.col("turnover_weight")).alias("turnover"),
            F.sum(F.col("persons") * F.col("persons_weight")).alias("persons"),
        )
        .withColumn(
            "eur_per_person", F.try_divide(F.col("turnover") * 1_000_000, "persons")
        )
    )
    return (
        output_folder(spark, output_dir)
        .table("indicators/turnover_per_person")
        .save(productivity)
    )


def turnover_shares_long(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each member area's turnover as a percentage of the published EU aggregate and of its own GDP.

    Unlike the two share datasets, this avoids double-counting size classes and computes construction as a ratio of sums.
    """
    cells = spark.read.parquet(f"{data_dir}/observations.parquet")
    sector = F.col("nace_r2")
    rollup_codes = F.when(
        sector.isin(*DIVISIONS), F.array(sector, F.lit(CONSTRUCTION))
    ).otherwise(F.array(sector))
    turnover = (
        select_yearly_values(cells, ALL_TURNOVER)
        .withColumn("nace_code", F.explode(rollup_codes))
        .groupBy(*SECTOR_KEY)
        .agg(F.sum("obs_value").alias("turnover"))
    )
    # Safe to broadcast: one row per four-digit year and listed sector, regardless of input size.
    eu_turnover = (
        turnover.where(F.col("geo") == AGGREGATE_GEO)
        .drop("geo")
        .withColumnRenamed("turnover", "whole")
    )
    gdp = (
        select_yearly_values(cells, GDP)
        .groupBy("geo", "year")
        .agg(F.max("obs_value").alias("gdp"))
    )
    shares = (
        turnover.join(
            members(read_or_default(spark, data_dir, "areas")), "geo", "left_semi"
        )
        .join(F.broadcast(eu_turnover), ["year", "nace_code"], "left")
        .join(gdp, ["geo", "year"], "left")
        .select(
            *SECTOR_KEY,
            "turnover",
            percent(F.col("turnover"), F.col("whole")).alias("eu_share"),
            percent(F.col("turnover"), F.col("gdp")).alias("gdp_share"),
        )
    )
    return (
        output_folder(spark, output_dir)
        .table("indicators/turnover_shares_long")
        .save(shares)
    )


def production_momentum(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the monthly production index with its trailing 12-month mean and year-over-year index.

    The windows use range frames over month numbers, not row frames, so gaps never pull in older months.
    """
    cells = spark.read.parquet(f"{data_dir}/observations.parquet")
    month_window = Window.partitionBy("geo", "nace_code").orderBy("month_no")
    trailing_window = month_window.rangeBetween(-11, 0)
    prior_year_window = month_window.rangeBetween(-12, -12)
    momentum = (
        cells.where(
            catalog.PRODUCTION_INDEX.cells.condition
            & F.col("obs_value").isNotNull()
            & is_month()
        )
        .groupBy("geo", F.col("nace_r2").alias("nace_code"), "time_period")
        .agg(F.avg("obs_value").alias("index_value"), month_number().alias("month_no"))
        .select(
            "*",
            F.count("*").over(trailing_window).cast("int").alias("n_months"),
            F.avg("index_value").over(trailing_window).alias("trailing_mean"),
            (
                F.try_divide(
                    "index_value", F.max("index_value").over(prior_year_window)
                )
                * 100
            ).alias("yoy_index"),
        )
        .drop("month_no")
    )
    return (
        output_folder(spark, output_dir)
        .table("indicators/production_momentum")
        .save(momentum)
    )

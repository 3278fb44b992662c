"""One job per built-in dataset.

Each job reads its input tables from ``data_dir``, writes the sorted wide table to ``datasets/<name>`` under
``output_dir``, records rows with a malformed period in ``skipped_rows``, and returns the saved table.
Weights come from the matrix saved under ``output_dir``, falling back to the shares if there is none.
"""

from pyspark.sql import DataFrame, SparkSession

from sectorstats.plans import catalog
from sectorstats.plans.dataset import Dataset
from sectorstats.plans.publish import DatasetStore
from sectorstats.sources.tables import InputTables
from sectorstats.storage import output_folder


def publish_dataset(
    dataset: Dataset, spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a single built-in or custom dataset and return the saved table."""
    store = DatasetStore(output_folder(spark, output_dir))
    return store.publish([dataset], InputTables(spark, data_dir))[dataset.name]


def employment_by_sex(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish employment (age 15 and over) in construction and its supporting sectors, by sex."""
    return publish_dataset(catalog.EMPLOYMENT_BY_SEX, spark, data_dir, output_dir)


def employment_by_age_sex(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish employment in construction and its supporting sectors, by sex and age class."""
    return publish_dataset(catalog.EMPLOYMENT_BY_AGE_SEX, spark, data_dir, output_dir)


def turnover(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish turnover summed over all size classes, including their total; see ``double_count_audit`` for the effect."""
    return publish_dataset(catalog.TURNOVER, spark, data_dir, output_dir)


def enterprises_by_size(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the number of enterprises by size class."""
    return publish_dataset(catalog.ENTERPRISES_BY_SIZE, spark, data_dir, output_dir)


def training_participation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the education and training participation rate of construction employees, by sex and age class."""
    return publish_dataset(catalog.TRAINING_PARTICIPATION, spark, data_dir, output_dir)


def rd_expenditure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish business R&D expenditure for the ten sectors that are reported individually."""
    return publish_dataset(catalog.RD_EXPENDITURE, spark, data_dir, output_dir)


def hours_worked(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish usual weekly hours worked in construction."""
    return publish_dataset(catalog.HOURS_WORKED, spark, data_dir, output_dir)


def fdi_inward(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish inward foreign direct investment in construction."""
    return publish_dataset(catalog.FDI_INWARD, spark, data_dir, output_dir)


def investment_per_person(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the index of net fixed assets per person employed in construction."""
    return publish_dataset(catalog.INVESTMENT_PER_PERSON, spark, data_dir, output_dir)


def ip_investment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the construction sector's investment in intellectual property."""
    return publish_dataset(catalog.IP_INVESTMENT, spark, data_dir, output_dir)


def education_level(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the share of construction employees by sex and education level."""
    return publish_dataset(catalog.EDUCATION_LEVEL, spark, data_dir, output_dir)


def temporary_employment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the number of temporary employees in construction, by sex."""
    return publish_dataset(catalog.TEMPORARY_EMPLOYMENT, spark, data_dir, output_dir)


def hazardous_waste(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish tonnes of hazardous waste from construction. The source is biennial and gaps are not interpolated."""
    return publish_dataset(catalog.HAZARDOUS_WASTE, spark, data_dir, output_dir)


def ict_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the share of construction staff with internet access."""
    return publish_dataset(catalog.ICT_USAGE, spark, data_dir, output_dir)


def internet_access(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the share of construction enterprises by how many of their staff have internet access."""
    return publish_dataset(catalog.INTERNET_ACCESS, spark, data_dir, output_dir)


def ai_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the share of construction enterprises by the number of AI technologies used."""
    return publish_dataset(catalog.AI_USAGE, spark, data_dir, output_dir)


def data_analytics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the share of construction enterprises that perform data analytics in-house."""
    return publish_dataset(catalog.DATA_ANALYTICS, spark, data_dir, output_dir)


def innovation_expenditure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish innovation expenditure in EUR million, by size class."""
    return publish_dataset(catalog.INNOVATION_EXPENDITURE, spark, data_dir, output_dir)


def innovation_expenditure_pct(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish innovation as a percentage of total expenditure, by size class. Totals are sums of percentages."""
    return publish_dataset(
        catalog.INNOVATION_EXPENDITURE_PCT, spark, data_dir, output_dir
    )


def production_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the yearly mean of the monthly production index. Sector F sums three indices, so its base is about 300."""
    return publish_dataset(catalog.PRODUCTION_INDEX, spark, data_dir, output_dir)


def fats_value_added(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish value added by controlling country for the five sectors that are reported individually."""
    return publish_dataset(catalog.FATS_VALUE_ADDED, spark, data_dir, output_dir)


def turnover_share_eu(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each member state's turnover as a percentage of the published aggregate.

    Shares are summed over divisions and over all pairs of size classes; see ``turnover_shares_long`` for
    the plain ratios.
    """
    return publish_dataset(catalog.TURNOVER_SHARE_EU, spark, data_dir, output_dir)


def turnover_share_gdp(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each member state's turnover as a percentage of its GDP, summed over all size classes and their total."""
    return publish_dataset(catalog.TURNOVER_SHARE_GDP, spark, data_dir, output_dir)

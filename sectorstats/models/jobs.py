"""Model fitting and estimation jobs. Each reads its tables from ``data_dir``; some write to ``output_dir``."""

import logging
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorstats.codes import HORIZONTAL_SECTORS, SERIES_KEY, TOTALS
from sectorstats.functions import dim_code_or, is_year, year_of
from sectorstats.indicators.sector_figures import SECTOR_KEY
from sectorstats.operators.slicing import select_yearly_values
from sectorstats.plans.catalog import EMPLOYMENT_CELLS
from sectorstats.session import repartition_by_cell_count
from sectorstats.sources.tables import read_or_default
from sectorstats.storage import output_folder
from sectorstats.weights.shares import sum_member_shares, with_lagged_weights

log = logging.getLogger(__name__)

# Shrink each area effect towards the mean by adding this many pseudo-observations.
_PRIOR_ROWS = 4


def _is_plausible_weight(weight: str) -> Column:
    """Check that a sum of shares lies in (0, 1], with an upper tolerance for floating-point error."""
    return (F.col(weight) > 0) & (F.col(weight) < 1.000000001)


# Iterative proportional fitting


def rake_employment(cells: DataFrame, n_iterations: int = 20) -> DataFrame:
    """Return the ``published`` and ``raked`` values by sex and age class for each area, year and sector.

    Each iteration scales to the sex margins and then to the age margins; categories without a margin
    are not scaled. Each contingency table is pivoted into one row, and a raked cell is its value times
    a sex factor and an age factor, so all iterations run within that row after a single shuffle.
    """
    sexes, ages = TOTALS["sex"], TOTALS["age"]
    col_names = {
        cell: f"value_{i}" for i, cell in enumerate(product(sexes.family, ages.family))
    }
    inner_cells = list(product(sexes.members, ages.members))

    def scale_factor(
        margin_col: str, cell_cols: list[str], other_factors: Column
    ) -> Column:
        total = sum(
            F.coalesce(cell, F.lit(0.0)) * other_factors[i]
            for i, cell in enumerate(cell_cols)
        )
        return F.coalesce(F.try_divide(margin_col, total), F.lit(1.0))

    def fit_sex_factors(age_factors: Column) -> Column:
        cols_by_sex = {
            sex: [col_names[sex, age] for age in ages.members] for sex in sexes.members
        }
        return F.array(
            *(
                scale_factor(col_names[sex, ages.code], cols, age_factors)
                for sex, cols in cols_by_sex.items()
            )
        )

    def with_age_factors(sex_factors: Column) -> Column:
        cols_by_age = {
            age: [col_names[sex, age] for sex in sexes.members] for age in ages.members
        }
        age_factors = F.array(
            *(
                scale_factor(col_names[sexes.code, age], cols, sex_factors)
                for age, cols in cols_by_age.items()
            )
        )
        return F.array(sex_factors, age_factors)

    def update_factors(factors: Column, _: Column) -> Column:
        return F.transform(F.array(fit_sex_factors(factors[1])), with_age_factors)[0]

    def rake_cell(sex: str, age: str) -> Column:
        published = F.col(col_names[sex, age])
        factors = F.col("factors")
        value = (
            published
            * factors[0][sexes.members.index(sex)]
            * factors[1][ages.members.index(age)]
        )
        codes = F.lit(sex).alias("sex"), F.lit(age).alias("age")
        return F.struct(*codes, published.alias("published"), value.alias("raked"))

    pivot_exprs = (
        F.sum(
            F.when((F.col("sex") == sex) & (F.col("age") == age), F.col("obs_value"))
        ).alias(name)
        for (sex, age), name in col_names.items()
    )
    initial_factors = F.lit([[1.0] * len(sexes.members), [1.0] * len(ages.members)])
    return (
        select_yearly_values(cells, EMPLOYMENT_CELLS)
        .where(F.col("obs_value") > 0)
        .withColumns(
            {
                "nace_code": F.col("nace_r2"),
                "sex": dim_code_or("sex"),
                "age": dim_code_or("age"),
            }
        )
        .groupBy(*SECTOR_KEY)
        .agg(*pivot_exprs)
        .dropna(how="all", subset=[col_names[cell] for cell in inner_cells])
        .withColumn(
            "factors",
            F.aggregate(
                F.array_repeat(F.lit(0), n_iterations), initial_factors, update_factors
            ),
        )
        .select(
            *SECTOR_KEY, F.inline(F.array(*(rake_cell(*cell) for cell in inner_cells)))
        )
        .dropna(subset="published")
    )


def employment_raking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rake employment by sex and age to match the published totals of both breakdowns."""
    return rake_employment(spark.read.parquet(f"{data_dir}/observations.parquet"))


# Log-linear trends


def nowcast(cells: DataFrame, min_years: int = 4) -> DataFrame:
    """Fit a trend to each series' positive values and return its yearly ``growth_factor`` and next-year estimate.

    The least-squares fit uses aggregates, so no series is ever held in memory in full. A single shuffle into
    partitions of bounded size serves both the yearly means and the fit.
    """
    slope = F.col("slope")
    constant = F.col("constant")
    trend_estimate = F.exp(
        F.col("mean_log") + slope * (F.col("next_year") - F.col("mean_year"))
    )
    return (
        repartition_by_cell_count(
            cells.where((F.col("obs_value") > 0) & is_year()), SERIES_KEY
        )
        .groupBy(*SERIES_KEY, year_of().alias("year"))
        .agg(F.avg("obs_value").alias("value"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").cast("int").alias("n_years"),
            (F.max("year") + 1).alias("next_year"),
            F.regr_slope(F.ln("value"), "year").alias("slope"),
            F.avg(F.ln("value")).alias("mean_log"),
            F.avg("year").alias("mean_year"),
            F.when(F.min("value") == F.max("value"), F.min("value")).alias("constant"),
        )
        .where(F.col("n_years") >= min_years)
        .withColumn(
            "growth_factor", F.when(constant.isNull(), F.exp(slope)).otherwise(1.0)
        )
        .withColumn("nowcast", F.coalesce(constant, trend_estimate))
        .select(*SERIES_KEY, "n_years", "next_year", "growth_factor", "nowcast")
    )


def series_trend_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend of every yearly series and its estimate for the first unpublished year."""
    return nowcast(spark.read.parquet(f"{data_dir}/observations.parquet"))


# Extrapolation coefficients


def fit_coefficients(
    shares: DataFrame, areas: DataFrame, n_lags: int = 3, min_samples: int = 10
) -> DataFrame:
    """Fit least-squares coefficients per weight type that predict a year's weight from its lagged values.

    Spark aggregates the samples into one Gram matrix per type, and the driver solves the normal equations,
    taking the minimum-norm solution if there are several. A second pass computes the in-sample ``rmse``.
    """
    lags = range(1, n_lags + 1)
    weights = ["weight", *(f"weight_{lag}" for lag in lags)]
    samples_df = with_lagged_weights(shares, areas, lags)
    for weight in weights:
        samples_df = samples_df.where(_is_plausible_weight(weight))

    pairs = list(combinations_with_replacement(range(len(weights)), 2))
    gram_df = samples_df.groupBy("weight_type").agg(
        *(F.sum(F.col(weights[i]) * F.col(weights[j])) for i, j in pairs)
    )
    coefficients = F.lit(None).cast("array<double>")
    for weight_type, *products in gram_df.collect():
        gram = np.zeros((len(weights), len(weights)))
        for (i, j), total in zip(pairs, products):
            gram[i, j] = gram[j, i] = total
        solution = np.linalg.lstsq(gram[1:, 1:], gram[1:, 0], rcond=1e-13)[0]
        coefficients = F.when(
            F.col("weight_type") == weight_type, F.lit(solution.tolist())
        ).otherwise(coefficients)

    residual = F.col("weight") - sum(
        F.col(f"coef_{lag}") * F.col(f"weight_{lag}") for lag in lags
    )
    return (
        samples_df.withColumns({f"coef_{lag}": coefficients[lag - 1] for lag in lags})
        .groupBy("weight_type")
        .agg(
            F.count("*").alias("n_cases"),
            *(F.max(f"coef_{lag}").alias(f"coef_{lag}") for lag in lags),
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
        )
        .where(F.col("n_cases") >= min_samples)
    )


def blend_coefficient_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit extrapolation coefficients to historical weights, as an alternative to the fixed 0.7, 0.2 and 0.1."""
    shares = spark.read.parquet(f"{data_dir}/weight_shares.parquet")
    return fit_coefficients(shares, read_or_default(spark, data_dir, "areas"))


# Imputation of missing sector weights


def predict_weights(
    shares: DataFrame, areas: DataFrame, weight_type: str = "turnover"
) -> DataFrame:
    """Predict the weights of all sectors for each member area and year that has a plausible weight.

    Weights are roughly the product of a sector effect and an area effect, so both are fitted on a log scale.
    If the area reports the sector in other years, the geometric mean of those years is used instead. Only training
    rows are used for fitting; without any, both ``predicted`` and the ``sector_mean`` baseline are 0.
    """
    sector = F.col("horizontal_code")
    actual = F.col("actual")
    train_weight = F.col("seen")
    # Hold out whole series, about one in five, to prevent leakage between training and test rows.
    is_held_out = (F.length("geo") + F.substr(sector, F.lit(2)).cast("int")) % 5 == 0
    weights_df = (
        sum_member_shares(shares, areas, [weight_type])
        .where(_is_plausible_weight("weight"))
        .groupBy("geo", "year")
        .agg(
            *(
                F.max(F.when(sector == code, F.col("weight"))).alias(code)
                for code in HORIZONTAL_SECTORS
            )
        )
        .unpivot(["geo", "year"], list(HORIZONTAL_SECTORS), "horizontal_code", "actual")
        .withColumn(
            "row_kind",
            F.when(actual.isNull(), "missing")
            .when(is_held_out, "test")
            .otherwise("train"),
        )
        .withColumn("seen", F.when(F.col("row_kind") == "train", actual))
    )
    # This window sees twelve rows regardless of input size. Sectors without training rows get the mean of the others.
    global_window = Window.partitionBy()
    sector_stats_df = (
        weights_df.groupBy(sector)
        .agg(
            F.avg(F.ln(train_weight)).alias("level"), F.avg(train_weight).alias("mean")
        )
        .select(
            sector,
            F.coalesce("level", F.avg("level").over(global_window)).alias(
                "sector_level"
            ),
            F.coalesce("mean", F.avg("mean").over(global_window), F.lit(0.0)).alias(
                "sector_mean"
            ),
        )
    )
    area_window = Window.partitionBy("geo")
    residual_sum = F.coalesce(
        F.sum(F.ln(train_weight) - F.col("sector_level")).over(area_window), F.lit(0.0)
    )
    series_log_mean = F.avg(F.ln(train_weight)).over(Window.partitionBy("geo", sector))
    estimate = F.exp(
        F.coalesce(series_log_mean, F.col("sector_level") + F.col("area_level"))
    )
    return (
        weights_df.join(F.broadcast(sector_stats_df), "horizontal_code")
        .withColumn(
            "area_level",
            residual_sum / (F.count(train_weight).over(area_window) + _PRIOR_ROWS),
        )
        # Round off floating-point error, which depends on the order of distributed sums.
        .withColumn(
            "predicted",
            F.round(F.least(F.coalesce(estimate, F.lit(0.0)), F.lit(1.0)), 9),
        )
        .select("geo", "year", sector, "row_kind", actual, "predicted", "sector_mean")
    )


def missing_weight_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict turnover weights, saving them to ``predicted_weights`` and the test error to ``prediction_errors``."""
    shares = spark.read.parquet(f"{data_dir}/weight_shares.parquet")
    areas = read_or_default(spark, data_dir, "areas")
    output = output_folder(spark, output_dir)
    predictions = output.table("predicted_weights").save(predict_weights(shares, areas))
    errors = predictions.where(F.col("row_kind") == "test").agg(
        F.count("*").alias("n_test_rows"),
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("model_mae"),
        F.avg(F.abs(F.col("sector_mean") - F.col("actual"))).alias("sector_mean_mae"),
    )
    errors = output.table("prediction_errors").save(errors)
    log.info(
        "on %d test rows the mean absolute error is %s; that of the sector means is %s",
        *errors.first(),
    )
    return predictions.drop("sector_mean")

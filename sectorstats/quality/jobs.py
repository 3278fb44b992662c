"""Data quality checks for the ingested cells and the weights. Each reads from ``data_dir`` and returns its findings.

The sum and outlier checks deduplicate cells by keeping the maximum value.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorstats.codes import (
    SERIES_SORT_KEY,
    CELL_KEY,
    CONSTRUCTION,
    DIVISIONS,
    HORIZONTAL_SECTORS,
    SERIES_KEY,
    SHARE_TYPES,
    TOTALS,
)
from sectorstats.functions import (
    count_true,
    dim_code,
    is_period,
    is_year,
    sum_present,
    tidy_codes,
    total_or_absent,
    year_of,
)
from sectorstats.indicators.sector_figures import (
    SECTOR_KEY,
    persons_by_sector,
    with_weight,
)
from sectorstats.operators.areas import members
from sectorstats.operators.joins import lookup_join, matching
from sectorstats.operators.slicing import select_yearly_values
from sectorstats.operators.totals import family_hash, under_totals
from sectorstats.plans.catalog import TURNOVER_CELLS
from sectorstats.session import repartition_by_cell_count
from sectorstats.sources.tables import read_or_default
from sectorstats.storage import materialized
from sectorstats.weights.blend import DEFAULT_BLEND, Blend
from sectorstats.weights.edits import upsert_edits
from sectorstats.weights.lookup import WEIGHT_KEY, weights_by_code
from sectorstats.weights.matrix import MATRIX_KEY, to_matrix_schema
from sectorstats.weights.shares import (
    blend_shares,
    get_matrix_years,
    sum_member_shares,
    with_lagged_weights,
)

# Cubes with additive measures (counts and amounts), whose components sum to their totals.
_ADDITIVE_BY_SECTOR = ["lfsa_egan22d", "sbs_sc_con_r2", "DS-900101"]
_ADDITIVE_BY_BREAKDOWN = [
    "lfsa_egan22d",
    "lfsa_etgan2",
    "sbs_sc_con_r2",
    "sbs_sc_ind_r2",
]

# Allow for rounding in published components. The last digit absorbs floating-point error at the threshold.
_DIVISION_TOLERANCE = 0.200000001
_MEMBER_TOLERANCE = 0.300000001
_RELATIVE_TOLERANCE = 0.01

# 2^14 HyperLogLog registers: a standard error of 0.8% in 8 kB per cube.
_SKETCH_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


# Reconciliation of published totals and double-counting checks


def _exceeds_tolerance(parts_sum: Column, abs_tolerance: float) -> Column:
    published = F.col("published")
    return F.abs(published - parts_sum) > abs_tolerance + _RELATIVE_TOLERANCE * F.abs(
        published
    )


def parent_sector_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published construction totals with their divisions to find those consolidation would drop or understate."""
    cells = spark.read.parquet(f"{data_dir}/observations.parquet")
    sector = F.col("nace_r2")
    value = F.col("obs_value")
    n_children = F.col("n_children")
    columns = {
        "published": CONSTRUCTION,
        **{division: division for division in DIVISIONS},
    }
    status = (
        F.when(n_children == 0, "parent_only")
        .when(n_children < len(DIVISIONS), "incomplete")
        .when(F.col("published").isNull(), "children_only")
        .when(_exceeds_tolerance(F.col("children_sum"), _DIVISION_TOLERANCE), "differs")
        .otherwise("agrees")
    )
    return (
        cells.where(
            F.col("cube_code").isin(_ADDITIVE_BY_SECTOR)
            & value.isNotNull()
            & sector.isin(*columns.values())
        )
        .groupBy("cube_code", "dims", "geo", "time_period")
        .agg(
            *(
                F.max(F.when(sector == code, value)).alias(name)
                for name, code in columns.items()
            )
        )
        .withColumn("children_sum", sum_present(DIVISIONS))
        .withColumn(
            "n_children",
            count_true(F.col(division).isNotNull() for division in DIVISIONS),
        )
        .withColumn("status", status)
        .drop(*DIVISIONS)
    )


def total_member_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published sex, age or size class totals whose members are all present but do not sum to the total."""
    cells = spark.read.parquet(f"{data_dir}/observations.parquet")
    value = F.col("obs_value")
    max_members = max(len(total.members) for total in TOTALS.values())
    member_cols = [f"member_{member_no}" for member_no in range(1, max_members + 1)]
    pivot_exprs = (
        F.max(F.when(F.col("member_no") == member_no, value)).alias(name)
        for member_no, name in enumerate(["published", *member_cols])
    )
    additive_cells = cells.where(
        F.col("cube_code").isin(_ADDITIVE_BY_BREAKDOWN) & value.isNotNull()
    )
    return (
        under_totals(
            repartition_by_cell_count(
                additive_cells.withColumn("family", family_hash()), ["family"]
            )
        )
        .groupBy(
            "family",
            "cube_code",
            "total_dims",
            "nace_r2",
            "geo",
            "time_period",
            "dimension",
            "n_members",
        )
        .agg(*pivot_exprs)
        .where(
            count_true(F.col(name).isNotNull() for name in member_cols)
            == F.col("n_members")
        )
        .withColumns(
            {
                "dims": F.btrim("total_dims", F.lit(";")),
                "members_sum": sum_present(member_cols),
            }
        )
        .where(_exceeds_tolerance(F.col("members_sum"), _MEMBER_TOLERANCE))
        .select(*CELL_KEY, "dimension", "published", "members_sum")
    )


def double_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnover figures that sum multiple source rows, with the dimensions that vary across those rows.

    ``clean_value`` excludes size class breakdowns and duplicates. A figure can sum an unbounded number
    of cells, so their codes are compared by aggregating per dimension instead of collecting them.
    """
    cells = spark.read.parquet(f"{data_dir}/observations.parquet")
    per_cell = (
        select_yearly_values(cells, TURNOVER_CELLS)
        .groupBy("geo", "year", F.col("nace_r2").alias("nace_code"), "dims")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("obs_value").alias("summed_value"),
            F.when(
                total_or_absent("size_emp", TOTALS["size_emp"].code), F.max("obs_value")
            ).alias("clean_value"),
        )
    )
    # Append a null pair to every cell, so the group with a null name holds the figure's totals.
    pairs = F.array_append(F.array_remove(F.split("dims", ";"), ""), None)
    per_dimension = (
        per_cell.withColumn("pair", F.explode(pairs))
        .groupBy(*SECTOR_KEY, F.substring_index("pair", "=", 1).alias("name"))
        .agg(
            F.count("*").alias("n_cells"),
            (F.min("pair") != F.max("pair")).alias("codes_differ"),
            *(
                F.sum(name).alias(name)
                for name in ("n_rows", "summed_value", "clean_value")
            ),
        )
    )
    total_cols = ("n_rows", "n_cells", "summed_value", "clean_value")
    varying_dims = F.filter(
        "dimensions",
        lambda dim: dim["codes_differ"] | (dim["n_cells"] < F.col("n_cells")),
    )["name"]
    return (
        per_dimension.groupBy(*SECTOR_KEY)
        .agg(
            F.collect_list(F.struct("name", "n_cells", "codes_differ")).alias(
                "dimensions"
            ),
            *(
                F.max(F.when(F.col("name").isNull(), F.col(name))).alias(name)
                for name in total_cols
            ),
        )
        .where(F.col("n_rows") > 1)
        .withColumn("varying_dims", F.array_join(F.sort_array(varying_dims), ","))
        .select(
            *SECTOR_KEY,
            "n_rows",
            "n_cells",
            "varying_dims",
            "summed_value",
            "clean_value",
        )
    )


# Cube and series profiling


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes that the datasets would drop or leave unlabeled, with their row and area counts.

    All codes are counted in a single scan, and only the aggregated counts are joined to the code lists.
    """
    cells = spark.read.parquet(f"{data_dir}/observations.parquet")
    geo_labels = spark.read.parquet(f"{data_dir}/geo_labels.parquet")
    sectors = spark.read.parquet(f"{data_dir}/sectors.parquet")
    code_labels = read_or_default(spark, data_dir, "code_labels")

    cube = F.col("cube_code")
    area_list_name = F.concat(F.lit("areas of "), cube)
    known_codes = (
        geo_labels.select(area_list_name.alias("known_in"), F.col("geo").alias("code"))
        .union(sectors.select(F.lit("sectors"), "nace_code"))
        .union(code_labels.select(F.concat(F.lit("list "), "code_list"), "code"))
    )
    # The code list to validate each dimension against; null skips validation.
    code_lists = {
        "sex": F.lit("sex"),
        "age": F.when(cube == "trng_lfs_08b", "age_training").otherwise("age"),
        "size_emp": F.lit("size"),
        "sizeclas": F.lit("innovation_size"),
        "isced11": F.lit("education"),
        "c_ctrl": F.lit("control"),
        "indic_is": F.when(cube == "isoc_r_ci_in_en2", "internet").when(
            cube == "isoc_r_eb_ain2", "ai"
        ),
    }
    fields = [
        ("geo", F.col("geo"), area_list_name),
        ("nace_r2", F.col("nace_r2"), F.lit("sectors")),
        ("time_period", F.col("bad_period"), F.lit("periods")),
        *(
            (name, dim_code(name), F.concat(F.lit("list "), code_list))
            for name, code_list in code_lists.items()
        ),
    ]
    checks = [
        F.struct(
            F.lit(name).alias("field"), code.alias("code"), known_in.alias("known_in")
        )
        for name, code, known_in in fields
    ]
    return (
        cells.groupBy(
            *SERIES_KEY, F.when(~is_period(), F.col("time_period")).alias("bad_period")
        )
        .count()
        .select("cube_code", "geo", "count", F.inline(F.array(*checks)))
        .dropna(subset=["code", "known_in"])
        .groupBy("cube_code", "field", "code", "known_in")
        .agg(F.sum("count").alias("n_rows"), F.count_distinct("geo").alias("n_geos"))
        .join(known_codes, ["known_in", "code"], "left_anti")
        .select("cube_code", "field", "code", "n_rows", "n_geos")
    )


def approx_cube_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each cube with exact row counts and approximate series counts, area counts and quantiles.

    Only sketches are shuffled.
    """
    cells = spark.read.parquet(f"{data_dir}/observations.parquet")
    series_hash = F.xxhash64("dims", "nace_r2", "geo")
    geo_hash = F.xxhash64("geo")
    return (
        cells.groupBy("cube_code")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("obs_value").alias("n_values"),
            F.hll_sketch_estimate(F.hll_sketch_agg(series_hash, _SKETCH_BITS)).alias(
                "approx_series"
            ),
            F.hll_sketch_estimate(F.hll_sketch_agg(geo_hash, _SKETCH_BITS)).alias(
                "approx_geos"
            ),
            F.percentile_approx(
                "obs_value", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY
            ).alias("spread"),
        )
        .withColumns(
            {name: F.col("spread")[i] for i, name in enumerate(["p05", "p50", "p95"])}
        )
        .drop("spread")
    )


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the populated and withheld year counts, year range and longest gap for each yearly series."""
    cells = spark.read.parquet(f"{data_dir}/observations.parquet")
    has_value = F.col("obs_value").isNotNull()
    gaps = F.transform(
        "filled",
        lambda year, i: F.coalesce(year - F.get("filled", i - 1) - 1, F.lit(0)),
    )
    return (
        cells.where(is_year())
        .groupBy(*SERIES_SORT_KEY)
        .agg(
            F.sort_array(F.collect_set(F.when(has_value, year_of()))).alias("filled"),
            F.collect_set(F.when(~has_value, year_of())).alias("with_null"),
        )
        .select(
            *SERIES_KEY,
            F.size("filled").alias("n_filled"),
            F.size(F.array_except("with_null", "filled")).alias("n_withheld"),
            F.array_min("filled").alias("first_year"),
            F.array_max("filled").alias("last_year"),
            F.array_max(gaps).alias("longest_gap"),
        )
    )


def series_outliers(
    spark: SparkSession, data_dir: str, factor: float = 5.000001, min_cells: int = 4
) -> DataFrame:
    """Return positive cells more than ``factor`` times above or below their series median, such as unit errors.

    A series can only contain an outlier if its max/min ratio exceeds ``factor``, so a cheap prefilter avoids
    computing the exact median for nearly all series.
    """
    value = F.col("obs_value")
    median = F.col("series_median")
    positive_cells = spark.read.parquet(f"{data_dir}/observations.parquet").where(
        value > 0
    )
    bounds = positive_cells.groupBy(*SERIES_SORT_KEY).agg(
        F.min(value).alias("least"), F.max(value).alias("greatest")
    )
    candidate_series = materialized(
        bounds.where(F.col("greatest") > factor * F.col("least"))
    )
    window = Window.partitionBy(*SERIES_SORT_KEY)
    return (
        matching(positive_cells, candidate_series, SERIES_SORT_KEY)
        .groupBy(*CELL_KEY)
        .agg(F.max(value).alias("obs_value"))
        .withColumns(
            {
                "series_median": F.median(value).over(window),
                "n_cells": F.count("*").over(window),
            }
        )
        .where(
            (F.col("n_cells") >= min_cells)
            & ((value > factor * median) | (value * factor < median))
        )
        .drop("n_cells")
    )


# Checks of the stored weight matrix, its source shares and the extrapolation


def weight_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the manually edited matrix and return one row per finding, with a ``suggestion`` where available."""
    matrix = to_matrix_schema(spark.read.parquet(f"{data_dir}/weight_store.parquet"))
    areas = read_or_default(spark, data_dir, "areas")

    weight = F.col("weight")
    area_name = F.col("area_name")
    normalized = F.col("tidy")
    findings = F.array(
        F.when(weight.isNull(), "null_weight"),
        F.when(~weight.between(0, 1), "out_of_range"),
        F.when(
            ~F.col("horizontal_code").isin(*HORIZONTAL_SECTORS).eqNullSafe(True),
            "unknown_sector",
        ),
        F.when(area_name.isNull(), "unknown_country"),
        F.when(
            area_name.isNotNull() & ~area_name.eqNullSafe(F.col("country_name")),
            "name_mismatch",
        ),
        F.when(F.col("row_no") > F.col("first_row_no"), "shadowed"),
        F.when(F.col("primary_codes") != normalized, "untidy_codes"),
    )
    suggestion = F.when(F.col("finding") == "name_mismatch", area_name).when(
        F.col("finding") == "untidy_codes", normalized
    )
    duplicate_keys = (
        matrix.groupBy(*MATRIX_KEY)
        .agg(F.min("row_no").alias("first_row_no"), F.count("*").alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )
    flagged = lookup_join(matrix, duplicate_keys, MATRIX_KEY, "left")
    return (
        lookup_join(
            flagged,
            members(areas, "country_code"),
            ["country_code"],
            "left",
            read_once=True,
        )
        .withColumn("tidy", tidy_codes("primary_codes"))
        .withColumn("finding", F.explode(findings))
        .dropna(subset="finding")
        .select("row_no", "finding", "weight_type", suggestion.alias("suggestion"))
    )


def weight_drift(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = 0.010000001,
    blend: Blend = DEFAULT_BLEND,
) -> DataFrame:
    """Return differences between the stored matrix, which takes precedence, and the shares, excluding the target year."""
    matrix = to_matrix_schema(spark.read.parquet(f"{data_dir}/weight_store.parquet"))
    shares = spark.read.parquet(f"{data_dir}/weight_shares.parquet")
    areas = read_or_default(spark, data_dir, "areas")

    weight = F.coalesce("weight", F.lit(0.0))
    stored_weight = F.col("stored_weight")
    source_weight = F.col("source_weight")
    stored = (
        weights_by_code(matrix.where(F.col("weight_type").isin(*SHARE_TYPES)))
        .join(members(areas), "geo", "left_semi")
        .select(*WEIGHT_KEY, weight.alias("stored_weight"))
    )
    source = sum_member_shares(shares, areas).select(
        *WEIGHT_KEY, weight.alias("source_weight")
    )
    status = (
        F.when(stored_weight.isNull(), "source_only")
        .when(source_weight.isNull(), "stored_only")
        .when(F.abs(stored_weight - source_weight) > tolerance, "differs")
    )
    is_historical = F.col("year") != blend.target_year
    return (
        stored.where(is_historical)
        .join(source.where(is_historical), list(WEIGHT_KEY), "full")
        .withColumnRenamed("geo", "country_code")
        .select(*MATRIX_KEY, status.alias("status"), stored_weight, source_weight)
        .dropna(subset="status")
    )


def weight_coverage(
    spark: SparkSession, data_dir: str, blend: Blend = DEFAULT_BLEND
) -> DataFrame:
    """Sum employment by horizontal sector, year and the ``reason`` for its nonzero or zero weight."""
    cells = spark.read.parquet(f"{data_dir}/observations.parquet")
    shares = spark.read.parquet(f"{data_dir}/weight_shares.parquet")
    areas = read_or_default(spark, data_dir, "areas")

    year, weight = F.col("year"), F.col("weight")
    reason = (
        F.when(F.col("area_name").isNull(), "not_member")
        .when(
            year == blend.target_year,
            F.when(weight.isNull(), "no_history").otherwise("extrapolated"),
        )
        .when(~year.isin(get_matrix_years(shares, blend)), "year_uncovered")
        .when(weight.isNull(), "no_shares")
        .when(weight <= 0, "not_positive")
        .otherwise("weighted")
    )
    return (
        persons_by_sector(cells)
        .where(F.col("nace_code").isin(*HORIZONTAL_SECTORS))
        .join(
            blend_shares(shares, ["persons_employed"], blend).toDF(
                *SECTOR_KEY, "weight"
            ),
            list(SECTOR_KEY),
            "left",
        )
        .join(members(areas), "geo", "left")
        .groupBy("year", "nace_code", reason.alias("reason"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_geos"),
            F.sum("persons").alias("persons"),
        )
    )


def weight_edit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weighted employment before and after the pending edits, without persisting them.

    Areas are joined by code, and no year is extrapolated.
    """
    cells = spark.read.parquet(f"{data_dir}/observations.parquet")
    matrix = to_matrix_schema(spark.read.parquet(f"{data_dir}/weight_store.parquet"))
    edits = spark.read.parquet(f"{data_dir}/weight_edits.parquet")
    edited_matrix = upsert_edits(
        matrix, edits, read_or_default(spark, data_dir, "areas")
    )

    employment = with_weight(
        persons_by_sector(cells), weights_by_code(matrix), "persons_employed", "before"
    )
    employment = with_weight(
        employment, weights_by_code(edited_matrix), "persons_employed", "after"
    )
    return employment.groupBy("geo", "year").agg(
        F.sum(F.col("persons") * F.col("before")).alias("total_before"),
        F.sum(F.col("persons") * F.col("after")).alias("total_after"),
        F.count_if(F.col("before") != F.col("after"))
        .cast("int")
        .alias("sectors_changed"),
    )


def extrapolation_backtest(
    spark: SparkSession, data_dir: str, blend: Blend = DEFAULT_BLEND
) -> DataFrame:
    """Compute the mean absolute error of the blend and of a forward-fill baseline on years with known weights."""
    shares = spark.read.parquet(f"{data_dir}/weight_shares.parquet")
    weight = F.col("weight")
    lagged_weights = [F.col(f"weight_{lag}") for lag in blend.lags]
    forward_filled = F.coalesce(
        *(F.when(lagged > 0, lagged) for lagged in lagged_weights)
    )
    return (
        with_lagged_weights(
            shares, read_or_default(spark, data_dir, "areas"), blend.lags
        )
        .where((weight > 0) & forward_filled.isNotNull())
        .groupBy("weight_type", "horizontal_code", "year")
        .agg(
            F.count("*").alias("n_cases"),
            F.avg(F.abs(blend.mean(lagged_weights) - weight)).alias("blend_mae"),
            F.avg(F.abs(forward_filled - weight)).alias("carry_mae"),
        )
    )


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each sector's positive weights across member areas, as a reference for edits."""
    shares = spark.read.parquet(f"{data_dir}/weight_shares.parquet")
    deciles = F.percentile_approx("weight", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    return (
        sum_member_shares(shares, read_or_default(spark, data_dir, "areas"))
        .where(F.col("weight") > 0)
        .groupBy("weight_type", "year", "horizontal_code")
        .agg(F.count("*").alias("n_geos"), deciles.alias("spread"))
        .withColumns(
            {name: F.col("spread")[i] for i, name in enumerate(["p10", "p50", "p90"])}
        )
        .drop("spread")
    )

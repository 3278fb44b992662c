"""Look up weights by area name or code in a matrix that may contain duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorstats.codes import CORE_SECTORS, HORIZONTAL_SECTORS
from sectorstats.operators.joins import (
    join_bucketed_lookup,
    skew_safe_left_join,
    split_hot_keys,
)
from sectorstats.storage.buckets import BucketedTable
from sectorstats.weights.matrix import resolve_type_column, list_weight_types

WEIGHT_KEY = ("geo", "year", "horizontal_code", "weight_type")


def empty_weights(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the weights schema."""
    return spark.createDataFrame(
        [],
        "weight_type STRING, geo STRING, year INT, horizontal_code STRING, weight DOUBLE",
    )


def weights_by_code(matrix: DataFrame) -> DataFrame:
    """Return the matrix's weights keyed by area code, deduplicated to the lowest ``row_no`` per key."""
    rows = matrix.withColumnRenamed("country_code", "geo").where(
        F.col("horizontal_code").isin(*HORIZONTAL_SECTORS)
    )
    return rows.groupBy(*WEIGHT_KEY).agg(
        F.min_by("weight", F.coalesce("row_no", F.lit(2**63 - 1))).alias("weight")
    )


def weights_by_name_or_code(matrix: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """Return the matrix's weights keyed by area name or code, with the selected row's ``by_code`` and ``row_no``.

    Each row is emitted under both its name and its code, so a lookup needs only one equi-join. Name matches
    take precedence; ties are broken by the columns in ``order`` and then by ``row_no``, each with nulls last.
    """
    sort_keys = [
        expr
        for column in (*order, "row_no")
        for expr in (F.col(column).isNull(), column)
    ]
    stacked_geo = F.stack(
        F.lit(2), "country_name", F.lit(False), "country_code", F.lit(True)
    )
    return (
        matrix.where(F.col("horizontal_code").isin(*HORIZONTAL_SECTORS))
        .select("*", stacked_geo.alias("geo", "by_code"))
        .where(F.col("geo").isNotNull())
        .groupBy(*WEIGHT_KEY)
        .agg(F.min(F.struct("by_code", *sort_keys, "weight")).alias("first"))
        .select(*WEIGHT_KEY, "first.weight", "first.by_code", "first.row_no")
    )


def look_up(
    keys: DataFrame,
    matrix: DataFrame,
    strict: bool = False,
    index: BucketedTable | None = None,
) -> DataFrame:
    """Add ``weight_type``, ``status``, ``row_no`` and ``weight`` to a DataFrame of lookup keys.

    A key consists of ``country`` (a name or a code), ``ref_year``, ``data_type`` and ``nace_code``. The status is
    core, by_name or by_code on success, and unknown_sector, unknown_type or missing on failure.
    In ``strict`` mode a failed lookup raises an error when the result is evaluated. The optional ``index`` holds
    the matrix's ``weights_by_name_or_code`` bucketed by ``WEIGHT_KEY``, to avoid shuffling the matrix on each lookup.
    """
    keys_with_type = keys.withColumn("weight_type", resolve_type_column("data_type"))
    weights = (
        index.read() if index else weights_by_name_or_code(matrix)
    ).withColumnsRenamed(
        {"geo": "country", "year": "ref_year", "horizontal_code": "nace_code"}
    )
    sector = F.col("nace_code")
    by_code = F.col("by_code")
    status = (
        F.when(sector.isin(*CORE_SECTORS), "core")
        .when(sector.isNull() | ~sector.isin(*HORIZONTAL_SECTORS), "unknown_sector")
        .when(~F.col("weight_type").isin(list_weight_types(matrix)), "unknown_type")
        .when(~by_code, "by_name")
        .when(by_code, "by_code")
        .otherwise("missing")
    )
    weight = F.when(sector.isin(*CORE_SECTORS), 1.0).otherwise(F.col("weight"))
    join_key = ["country", "ref_year", "nace_code", "weight_type"]
    if index:
        result = join_bucketed_lookup(
            *split_hot_keys(keys_with_type, join_key, index.n_buckets()), weights
        )
    else:
        result = skew_safe_left_join(
            keys_with_type,
            weights,
            join_key,
            is_wanted=sector.isin(*HORIZONTAL_SECTORS),
        )
    result = result.select(
        *keys_with_type.columns,
        status.alias("status"),
        "row_no",
        weight.alias("weight")
    )
    if not strict:
        return result
    formatted_key = F.concat_ws(" ", "country", "ref_year", "data_type", "nace_code")
    error_message = F.format_string(
        "weight lookup failed: %s for %s", "status", formatted_key
    )
    return result.where(
        F.assert_true(
            F.col("status").isin("core", "by_name", "by_code"), error_message
        ).isNull()
    )

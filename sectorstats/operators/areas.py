"""Lookups for area membership, area names and breakdown code labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorstats.operators.joins import lookup_join


def members(areas: DataFrame, geo_col: str = "geo") -> DataFrame:
    """Return each member area's code, aliased to ``geo_col``, and its ``area_name``."""
    return areas.where(F.col("is_member")).select(
        F.col("geo").alias(geo_col), "area_name"
    )


def member_codes_by_name(areas: DataFrame, name_col: str) -> DataFrame:
    """Return the smallest ``member_code`` for each member area name, with the name aliased to ``name_col``."""
    return (
        members(areas)
        .groupBy(F.col("area_name").alias(name_col))
        .agg(F.min("geo").alias("member_code"))
    )


def join_area_names(
    df: DataFrame, geo_labels: DataFrame, may_be_hot: bool = True
) -> DataFrame:
    """Replace ``cube_code`` and ``geo`` with ``country_code`` and the area's name in that cube (or its code if none).

    Pass ``may_be_hot=False`` to skip skew handling if the input is already aggregated to a few rows per area.
    """
    join = lookup_join if may_be_hot else DataFrame.join
    return (
        join(
            df,
            geo_labels.select("geo", "cube_code", "geo_label"),
            ["geo", "cube_code"],
            "left",
        )
        .select(
            F.col("geo").alias("country_code"),
            F.coalesce("geo_label", "geo").alias("country_name"),
            "*",
        )
        .drop("geo", "cube_code", "geo_label")
    )


def replace_codes_with_labels(
    df: DataFrame,
    column: str,
    code_labels: DataFrame,
    code_list: str,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Replace a column's codes with their labels. Unmatched rows are dropped, or get a null if ``keep_unmatched``."""
    labels_df = code_labels.where(F.col("code_list") == code_list).select(
        F.col("code").alias(column), "code_label"
    )
    labelled_df = lookup_join(
        df, labels_df, [column], "left" if keep_unmatched else "inner"
    )
    return labelled_df.drop(column).withColumnRenamed("code_label", column)


def filter_by_code(
    df: DataFrame, column: str, code_labels: DataFrame, code_list: str, code: str
) -> DataFrame:
    """Return the rows where ``column`` holds the label of the given code."""
    label_df = code_labels.where(
        (F.col("code_list") == code_list) & (F.col("code") == code)
    )
    return lookup_join(
        df, label_df.select(F.col("code_label").alias(column)), [column], "left_semi"
    )

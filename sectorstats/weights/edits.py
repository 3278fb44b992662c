"""Upsert user edits of individual weights into a weight matrix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorstats.codes import CORE_SECTORS
from sectorstats.operators.areas import member_codes_by_name, members
from sectorstats.operators.joins import lookup_join
from sectorstats.weights.matrix import MATRIX_COLUMNS, MATRIX_KEY, resolve_type_column


def resolve_edits(edits: DataFrame, areas: DataFrame) -> DataFrame:
    """Normalize edits to the matrix key by resolving type aliases and mapping member names to codes.

    Edits to core sectors are dropped because their weight is always 1.
    """
    non_core_edits = edits.where(~F.col("nace_code").isin(*CORE_SECTORS))
    return lookup_join(
        non_core_edits, member_codes_by_name(areas, "country"), ["country"], "left"
    ).select(
        "edit_id",
        resolve_type_column("data_type").alias("weight_type"),
        F.coalesce("member_code", "country").alias("country_code"),
        F.col("ref_year").alias("year"),
        F.col("nace_code").alias("horizontal_code"),
        "weight",
        "edited_at",
    )


def upsert_edits(matrix: DataFrame, edits: DataFrame, areas: DataFrame) -> DataFrame:
    """Upsert the latest edit per key into the matrix and add an ``action`` column: kept, updated or inserted.

    An edit overwrites the weight of every matching row, even with null, or inserts a row if none matches.
    Uses a left join plus an anti join because the hot keys of a full outer join could not be split.
    """
    join_key = list(MATRIX_KEY)
    is_edited = F.col("edit").isNotNull()
    latest_edit = F.max(F.struct("edited_at", "edit_id", "weight")).alias("edit")
    latest_edits = resolve_edits(edits, areas).groupBy(*join_key).agg(latest_edit)
    existing_rows = (
        lookup_join(matrix, latest_edits, join_key, "left")
        .withColumn(
            "weight", F.when(is_edited, F.col("edit.weight")).otherwise(F.col("weight"))
        )
        .select(
            *MATRIX_COLUMNS,
            F.when(is_edited, "updated").otherwise("kept").alias("action"),
        )
    )
    inserted_rows = (
        latest_edits.join(matrix.select(*join_key).distinct(), join_key, "left_anti")
        .join(members(areas, "country_code"), "country_code", "left")
        .select(
            *join_key,
            F.coalesce("area_name", "country_code").alias("country_name"),
            "edit.weight",
            F.lit("").alias("primary_codes"),
            F.lit("inserted").alias("action"),
        )
    )
    return existing_rows.unionByName(inserted_rows, allowMissingColumns=True)

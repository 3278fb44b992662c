import csv
import io
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sectorstats.sources.share_csv import HEADER_TO_COLUMN
from sectorstats.weights.jobs import weight_matrix_build
from sectorstats.weights.store import read_edited_matrix
from tests.builders import AREAS
from tests.compare import assert_rows, executed_plan

HEADER = ",".join(HEADER_TO_COLUMN)
BOM = "\N{BYTE ORDER MARK}"


def read_with_csv_module(file_id, text):
    header, *records = [
        r for r in csv.reader(io.StringIO(text.removeprefix(BOM), newline="")) if r
    ] or [[]]
    if not set(HEADER_TO_COLUMN) <= set(header):
        return
    for record_number, record in enumerate(records, 1):
        if len(record) != len(header):
            continue
        fields = (record[header.index(name)] for name in HEADER_TO_COLUMN)
        primary_code, geo, year, sector, *weights = (
            None if field in ("", "NA", "NaN") else field for field in fields
        )
        if year is not None and not re.fullmatch("[0-9]{4}", year):
            continue
        if all(
            w is None or re.fullmatch(r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?", w)
            for w in weights
        ):
            yield (
                file_id,
                record_number,
                primary_code,
                geo,
                year and int(year),
                sector,
                *(w and float(w) for w in weights),
            )


def test_edited_matrix_is_read_in_splits_and_preserves_row_order(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "10k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    header = "weight_type,country_code,country_name,year,horizontal_code,weight,primary_codes\n"
    records = [
        f'turnover,G{n},"Two\n""lines"", {n}",2023,C25,,""\n' for n in range(1, 2001)
    ]
    (tmp_path / "a.csv").write_text(header + "".join(records[:1500]))
    (tmp_path / "b.csv").write_text(header + "".join(records[1500:]))
    matrix_df = read_edited_matrix(spark, str(tmp_path))
    expected = [
        (n, "turnover", f"G{n}", f'Two\n"lines", {n}', 2023, "C25", None, "")
        for n in range(1, 2001)
    ]
    assert_rows(matrix_df, expected)
    assert "FileScan csv" not in executed_plan(matrix_df)

    (tmp_path / "b.csv").write_text(f"{header}{records[0]}turnover,short\n")
    with pytest.raises(Exception, match="record 2 of b.csv is malformed"):
        read_edited_matrix(spark, str(tmp_path / "b.csv")).collect()
    (tmp_path / "b.csv").write_text(header.upper())
    with pytest.raises(ValueError, match="the same header"):
        read_edited_matrix(spark, str(tmp_path))


def test_builds_matrix_from_csv_and_rejects_missing_column(spark, build, tmp_path):
    input_dir = build.files(areas=AREAS)
    csv_path = tmp_path / "shares.csv"
    csv_path.write_text(f"{HEADER}\nF41,AT,2021,C25,0.5,,,\n")
    matrix_df = weight_matrix_build(spark, input_dir, csv_folder=str(csv_path))
    positive_weights_df = matrix_df.where(F.col("weight") > 0)
    assert_rows(
        positive_weights_df.select("weight_type", "year"),
        [("turnover", 2021), ("turnover", 2024)],
    )
    csv_path.write_text(HEADER.replace("Turnover weight", "Turnover"))
    with pytest.raises(ValueError, match="shares.csv: missing column Turnover weight"):
        weight_matrix_build(spark, input_dir, csv_folder=str(csv_path))

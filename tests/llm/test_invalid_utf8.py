"""Spark strings can hold invalid UTF-8, which occurs in crawled text. Such a row must not fail a job."""

import pytest
from pyspark.sql import functions as F
from sectorstats.llm.html_text import extract_main_text
from sectorstats.llm.packing import pack_documents
from sectorstats.llm.pseudonyms import pseudonymise
from sectorstats.llm.suffix_dedup import remove_duplicate_substrings
from sectorstats.llm.warc import read_archive, write_archive
from tests.compare import assert_rows

# Synthetic input: UTF-8 text containing a Latin-1 byte and a truncated multibyte sequence.
INVALID_UTF8 = b"caf\xe9 opened on 2021-03-04 \xe2\x82"
REPAIRED_TEXT = INVALID_UTF8.decode(errors="replace")


@pytest.fixture
def broken(spark):
    text = F.lit(INVALID_UTF8).cast("string")
    return spark.range(1, numPartitions=1).withColumns(
        {"text": text, "mended": F.lit(REPAIRED_TEXT)}
    )


def test_packing_tokenizes_replacement_characters(broken):
    expected = pack_documents(broken, id_col="id", text_col="mended").collect()
    assert pack_documents(broken, id_col="id").collect() == expected


def test_extraction_returns_replacement_characters(broken):
    assert_rows(
        extract_main_text(broken, id_col="id", url_col="text", html_col="text").select(
            "text"
        ),
        [(REPAIRED_TEXT,)],
    )


def test_pseudonymises_pii_next_to_invalid_bytes(broken):
    (row,) = pseudonymise(broken, b"a key", id_col="id").collect()
    assert [row] == pseudonymise(
        broken, b"a key", id_col="id", text_col="mended"
    ).collect()
    assert [tuple(span) for span in row.spans] == [("date", 15, 25)]


def test_warc_round_trip_preserves_payload_bytes(spark, broken, tmp_path):
    write_archive(broken, str(tmp_path), id_col="id", url_col="text", html_col="text")
    (record,) = read_archive(spark, str(tmp_path)).collect()
    assert (bytes(record.payload), record.url) == (
        INVALID_UTF8,
        REPAIRED_TEXT.replace(" ", "%20"),
    )


def test_substring_deduplication_preserves_invalid_bytes(broken):
    assert (
        bytes(remove_duplicate_substrings(broken, id_col="id").first().kept)
        == INVALID_UTF8
    )

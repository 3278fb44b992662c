import itertools
import json
import random

import pytest
from pyspark.sql import functions as F
from sectorstats.sources.jsonstat import (
    extract_area_labels,
    decode_cells,
    newest_cells,
    parse_responses,
    parse_deduplicated_responses,
    classify_responses,
)
from sectorstats.storage import scratch_table
from tests.builders import response_row, document
from tests.compare import assert_rows

SMALL_DOCUMENT = document(
    {"geo": {"BE": 7, "AT": 2}, "time": ["2021", "2022", "2023"]},
    {"0": 1, "2": 0, "4": 2.5, "5": None},
    labels={"AT": "Österreich"},
)


def parse_bodies(build, *bodies):
    return parse_deduplicated_responses(
        build.frame(
            "cube_responses",
            [
                response_row(response_id, body)
                for response_id, body in enumerate(bodies)
            ],
        )
    )


def test_decode_keeps_zeros_and_drops_nulls(build):
    cells = decode_cells(parse_bodies(build, SMALL_DOCUMENT)).select(
        "cell_index", "dims", "nace_r2", "geo", "time_period", "obs_value"
    )
    assert_rows(
        cells,
        [
            (0, "", None, "AT", "2021", 1.0),
            (2, "", None, "AT", "2023", 0.0),
            (4, "", None, "BE", "2022", 2.5),
        ],
    )


def test_random_cubes_round_trip(build):
    rng = random.Random(3)
    bodies, expected = [], []
    for response_id in range(60):
        dim_names = rng.sample(
            ["geo", "nace_r2", "time", "sex", "sex2", "Unit", "a.b c"],
            rng.randint(0, 5),
        )
        codes = [
            [f"{name[0]}{n}é" for n in rng.sample(range(30), rng.randint(1, 4))]
            for name in dim_names
        ]
        values = {}
        for index, combination in enumerate(itertools.product(*codes)):
            if rng.random() < 0.5:
                values[index] = rng.choice(
                    [rng.uniform(-1, 1) * 10 ** rng.randint(-30, 30), index]
                )
                cell = dict(zip(dim_names, combination))
                key_values = [
                    cell.pop(name, None) for name in ("nace_r2", "geo", "time")
                ]
                dims = ";".join(f"{name}={cell[name]}" for name in sorted(cell))
                expected.append(
                    (response_id, index, dims, *key_values, float(values[index]))
                )
        indexes = [
            rng.choice(
                [axis, {code: 3 * axis.index(code) + 8 for code in sorted(axis)}]
            )
            for axis in codes
        ]
        body = document(dict(zip(dim_names, indexes)), values)
        bodies.append(
            json.dumps(json.loads(body), indent=rng.choice([None, 2]), sort_keys=True)
        )
    cells = decode_cells(parse_bodies(build, *bodies)).drop("cube_code", "received_at")
    assert sorted(map(tuple, cells.collect())) == expected


def test_time_dimension_resolves_to_best_name_match(build):
    bodies = [
        document({"worktime": ["FULL"], "TIME_PERIOD": ["2020"]}, {0: 1}),
        document({"time_period": ["X"], "Time": ["2021"]}, {0: 1}),
        document({"Ref_Time": ["2022"], "worktime": ["FULL"]}, {0: 1}),
        document({"year": ["2023"]}, {0: 1}),
    ]
    expected = [
        ("worktime=FULL", "2020"),
        ("time_period=X", "2021"),
        ("worktime=FULL", "2022"),
        ("year=2023", None),
    ]
    assert_rows(
        decode_cells(parse_bodies(build, *bodies)).select("dims", "time_period"),
        expected,
    )


def test_decode_skips_invalid_indexes_and_non_numeric_values(build):
    values = {
        "0": "7",
        "1": True,
        "2": [1],
        "03": 1,
        "+4": 1,
        " 5": 1,
        "6.0": 1,
        "-1": 1,
        "10": 1,
        "9" * 30: 1,
        "9": 4,
    }
    documents = parse_bodies(build, document({"geo": list("abcdefghij")}, values))
    assert_rows(decode_cells(documents).select("geo", "obs_value"), [("j", 4.0)])
    assert_rows(classify_responses(documents), [(0, "cube", "ok", 1, 10, 1)])


def test_decodes_sparse_cube_whose_size_overflows_bigint(build):
    dimensions = {f"d{i:02}": list("0123456789") for i in range(20)}
    (cell,) = decode_cells(
        parse_bodies(build, document(dimensions, {"9000000000000000123": 1}))
    ).collect()
    assert "".join(pair[-1] for pair in cell.dims.split(";")) == "09000000000000000123"


def test_multi_megabyte_document_is_fully_decoded(build):
    geos = [f"G{i}" for i in range(20_000)]
    dimensions = {
        "geo": {geo: position for position, geo in enumerate(geos)},
        "partner": geos[:10],
    }
    documents = parse_bodies(
        build,
        document(
            dimensions, {n: n // 10 for n in range(200_000)}, dict(zip(geos, geos))
        ),
    )
    expected_geo = F.format_string("G%d", F.col("obs_value").cast("int"))
    assert (
        decode_cells(documents).where(F.col("geo") == expected_geo).count() == 200_000
    )
    assert extract_area_labels(documents).count() == 20_000


def test_classifies_valid_and_malformed_responses(build):
    # The malformed bodies are synthetic.
    bodies_by_verdict = {
        "not_json": [
            None,
            "",
            "<html>",
            SMALL_DOCUMENT[:-1],
            SMALL_DOCUMENT + "x",
            SMALL_DOCUMENT + SMALL_DOCUMENT,
            f"{SMALL_DOCUMENT},1",
            f"[{SMALL_DOCUMENT}]",
            "null",
        ],
        "bad_id": ["{}", '{"id": "geo", "value": {}}', '{"ID": [], "value": {}}'],
        "bad_value": [
            '{"id": []}',
            '{"id": [], "value": [1]}',
            '{"id": [], "value": null}',
        ],
        "bad_dimension": [
            '{"id": ["geo"], "value": {}}',
            document({"geo": "AT"}, {0: 1}),
            document({"geo": None}, {}),
        ],
        "empty": [
            document({"geo": ["AT"]}, {}),
            document({"geo": []}, {0: 1}),
            document({"geo": ["AT"]}, {0: None}),
        ],
        "ok": [SMALL_DOCUMENT, f" \n{SMALL_DOCUMENT}\r\n"],
    }
    cases = [
        (verdict, body)
        for verdict, bodies in bodies_by_verdict.items()
        for body in bodies
    ]
    actual = (
        classify_responses(parse_bodies(build, *(body for _, body in cases)))
        .orderBy("response_id")
        .collect()
    )
    assert [row.verdict for row in actual] == [verdict for verdict, _ in cases]
    assert all(
        (row.dense_cells is None) == (row.verdict not in ("ok", "empty"))
        for row in actual
    )


def test_duplicate_json_keys_keep_last_value(build):
    duplicate_keys = (
        '"size": [2], "size": [3], "status": {"0": "p", "0": "e"}, "value": {"0": 9, '
    )
    documents = parse_bodies(
        build, SMALL_DOCUMENT.replace('"value": {', duplicate_keys)
    )
    assert_rows(
        decode_cells(documents).select("cell_index", "obs_value"),
        [(0, 1.0), (2, 0.0), (4, 2.5)],
    )
    assert_rows(extract_area_labels(documents).select("geo_label"), [("Österreich",)])


def make_response_with_body(build, *parts):
    """Build a response whose body is concatenated on an executor. An integer part expands to that many characters."""
    part_cols = (
        (
            F.repeat(F.lit("x"), F.col("attempt") * part)
            if isinstance(part, int)
            else F.lit(part)
        )
        for part in parts
    )
    return (
        build.frame("cube_responses", [response_row(1, None)])
        .repartition(1)
        .withColumn("body", F.concat(*part_cols))
    )


def test_classification_is_independent_of_string_length(build):
    complete, truncated = (
        parse_responses(
            make_response_with_body(
                build, f'{SMALL_DOCUMENT[:-1]}, "note": "', 21_000_000, suffix
            )
        )
        for suffix in ('"}', '"')
    )
    assert_rows(
        classify_responses(complete.union(truncated)).select("verdict", "filled_cells"),
        [("ok", 3), ("not_json", None)],
    )
    assert_rows(
        decode_cells(complete).select("cell_index", "obs_value"),
        [(0, 1.0), (2, 0.0), (4, 2.5)],
    )

    before, after = document({"geo": ["AT"]}, {0: 1}, {"AT": "LABEL"}).split("LABEL")
    labels = extract_area_labels(
        parse_responses(make_response_with_body(build, before, 21_000_000, after))
    )
    assert_rows(labels.select(F.length("geo_label")), [(21_000_000,)])


def test_key_exceeding_parser_limit_raises_with_response_id(build):
    with pytest.raises(
        Exception, match="answer 1 has a key of more than 50000 characters"
    ):
        classify_responses(
            parse_responses(
                make_response_with_body(
                    build, f'{SMALL_DOCUMENT[:-1]}, "', 60_000, '": 1}'
                )
            )
        ).collect()


def test_large_cube_is_decoded_across_partitions(spark, build):
    n_cells = 2_000_000
    geos = [f"G{i}" for i in range(2000)]
    body = document(
        {"geo": geos, "partner": geos[:1000]}, {n: n // 1000 for n in range(n_cells)}
    )
    folder = build.files(cube_responses=[response_row(1, body)])
    with scratch_table(
        parse_responses(spark.read.parquet(f"{folder}/cube_responses.parquet"))
    ) as documents:
        assert_rows(
            classify_responses(documents), [(1, "cube", "ok", 2, n_cells, n_cells)]
        )
        correct_cells = decode_cells(documents).where(
            F.col("geo") == F.concat(F.lit("G"), F.col("obs_value").cast("int"))
        )
        partition_counts = [
            row["count"]
            for row in correct_cells.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_counts) == n_cells and max(partition_counts) < 0.6 * n_cells


@pytest.mark.parametrize("block_chars", [1, 2**18])
def test_edge_case_values_match_stdlib_json(build, monkeypatch, block_chars):
    # The malformed entries are synthetic.
    monkeypatch.setattr("sectorstats.sources.jsonstat._BLOCK_CHARS", block_chars)
    flat = [
        "1",
        "-0.5",
        "1E2",
        "2.5e-7",
        "9" * 25,
        "null",
        "false",
        '"7"',
        '"a,"',
        r'",\"3\":4"',
        r'"\\"',
        "[1,2]",
    ]
    nested = ['{"1":2,"5":6}', '[{"0":1,"2":[3]}]', '"{"']
    keys = [*map(str, range(120)), "007", "a,", r"x\",\"8", r"\u0031\u0032\u0030", ""]
    rng, bodies, expected = random.Random(8), [], []
    for response_id in range(60):
        sampled_keys = (rng.choices if response_id % 3 == 0 else rng.sample)(
            keys, k=100
        )
        entries = (
            f'"{key}" : {rng.choice(flat + nested * (response_id % 4 == 0))}'
            for key in sampled_keys
        )
        template = document(
            {"a": list("abcdefghijk"), "b": list("abcdefghijk"[: 9 + response_id % 3])},
            {},
        )
        bodies.append(
            template.replace('"value": {}', f'"value": {{{",".join(entries)}}}')
        )
        values = json.loads(bodies[-1])["value"]
        indexed_values = (
            (index, values.get(str(index)))
            for index in range(11 * (9 + response_id % 3))
        )
        expected += [
            (response_id, index, float(value))
            for index, value in indexed_values
            if type(value) in (int, float)
        ]
    documents = parse_bodies(build, *bodies)
    assert_rows(
        decode_cells(documents).select("response_id", "cell_index", "obs_value"),
        expected,
    )
    assert_rows(
        classify_responses(documents).agg(F.sum("filled_cells")), [(len(expected),)]
    )


def test_rejects_stringified_collections_and_nonstandard_json(build):
    bodies = [
        '{"id": "[]", "value": {}}',
        '{"id": [], "value": "{}"}',
        document({"geo": '["AT"]'}, {0: 1}),
    ]
    bodies += [
        SMALL_DOCUMENT.replace('"', "'"),
        SMALL_DOCUMENT.replace("2.5", "NaN"),
        f"{SMALL_DOCUMENT},{{}}]",
    ]
    actual = (
        classify_responses(parse_bodies(build, *bodies))
        .orderBy("response_id")
        .collect()
    )
    assert [row.verdict for row in actual] == [
        "bad_id",
        "bad_value",
        "bad_dimension",
        *["not_json"] * 3,
    ]


def test_tolerates_duplicate_and_unexpected_dimension_keys(spark, build):
    geo = '{"category": {"index": {"AT": 0, "BE": 1, "AT": 2}, "label": {"AT": "old", "BE": "\'b", "AT": "new"}}}'
    body = f'{{"id": ["geo"], "dimension": {{"size": [2], "geo": 5, "geo": {geo}}}, "value": {{"1": 7}}}}'
    documents = parse_bodies(build, body)
    assert_rows(decode_cells(documents).select("geo", "obs_value"), [("AT", 7.0)])
    assert_rows(
        extract_area_labels(documents).select("geo", "geo_label"),
        [("AT", "new"), ("BE", "'b")],
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_extracts_only_string_labels_from_valid_documents(build):
    valid_body = document(
        {"geo": ["AT"]}, {}, labels={"AT": ' "Ä" ', "BE": "unused", "CZ": None, "DE": 5}
    )
    invalid_body = valid_body.replace('"value": {}', '"value": []')
    assert_rows(
        extract_area_labels(parse_bodies(build, valid_body, invalid_body)).select(
            "geo", "geo_label"
        ),
        [("AT", ' "Ä" '), ("BE", "unused")],
    )


def test_keeps_cell_from_latest_response(build):
    responses = [
        response_row(n, document({"geo": ["AT"]}, {0: n}), at=hour)
        for n, hour in [(1, 5), (2, 5), (3, 4)]
    ]
    cells = newest_cells(
        decode_cells(
            parse_deduplicated_responses(build.frame("cube_responses", responses))
        )
    )
    assert_rows(cells, [("cube", "", None, "AT", None, 2.0)])

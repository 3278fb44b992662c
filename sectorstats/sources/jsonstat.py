"""Validate and decode JSON-stat 2.0 cube documents of any size using only built-in Spark functions.

A document indexes all combinations of its dimension codes in row-major order (last dimension varying fastest)
and stores values for a subset of those indices. Only the stored indices are decoded, so the cost
scales with the size of the document rather than the dense cube.

A single task validates each document and splits its unparsed values into blocks. The blocks of a large document are
then repartitioned and decoded independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorstats.codes import CELL_SORT_KEY, CELL_KEY
from sectorstats.functions import json_text
from sectorstats.session import repartition_across_cores
from sectorstats.skew import split_by_bloom_filter

_RESPONSE_COLUMNS = ("response_id", "cube_code", "received_at")

# A block is a sequence of entries such as ,"12":3.5 and holds about 15,000 cells. Each block carries a copy of its
# document's codes, so the block size is raised to at least the size of those codes.
_BLOCK_CHARS = 2**18

# Quotes inside strings are escaped, so these patterns match only actual keys.
_KEY_PATTERN = ',"([0-9]++)":'
_NUMERIC_ENTRY_PATTERN = ',"((?:0|[1-9][0-9]*+)":-?[0-9][^,}]*+)'

# Number of ``dims`` dimensions decoded with codegen; the rest fall back to a slower per-cell higher-order function.
_COMPILED_AXES = 6


def _parse_ordered_codes(index: Column) -> Column:
    """Return the codes of a dimension's index in position order, or null if it is neither an array nor an object."""

    def with_position(entry: Column) -> Column:
        position = F.coalesce(
            json_text.get_string_value(entry["value"]), entry["value"]
        )
        return F.struct(position.try_cast("double"), entry["key"].alias("key"))

    sorted_entries = F.sort_array(F.transform(json_text.members(index), with_position))
    return F.coalesce(json_text.elements(index), sorted_entries["key"])


def _count_combinations(codes: Column) -> Column:
    """Return the product of the dimension sizes, capped at the maximum bigint on overflow."""
    one = F.lit(1).cast("long")
    max_long = F.lit(2**63 - 1)
    return F.aggregate(
        codes,
        one,
        lambda acc, dimension: F.coalesce(
            F.try_multiply(acc, F.size(dimension)), max_long
        ),
    )


def _blocks(values: Column, n_chars: Column) -> Column:
    """Split the entries of the ``value`` object into blocks of about ``n_chars`` characters, deduplicated by key.

    The raw text is split directly. Only an object with duplicate keys or nested objects has to be parsed first.
    """

    def split_entries(entries: Column) -> Column:
        return F.regexp_extract_all(
            entries, F.format_string(r'(?s).{1,%d}+.*?(?=,"|\z)', n_chars), 0
        )

    def format_entry(member: Column) -> Column:
        is_cell = member["key"].rlike(r"^[0-9]++\z") & member["value"].rlike("^-?[0-9]")
        return F.when(
            is_cell, F.concat(F.lit(',"'), member["key"], F.lit('":'), member["value"])
        )

    def normalize_blocks(blocks: Column) -> Column:
        keys = F.transform(
            blocks,
            lambda block: F.regexp_extract_all(block, F.lit(_KEY_PATTERN)).try_cast(
                "array<long>"
            ),
        )
        is_unique = json_text.eval_once(
            F.flatten(keys),
            lambda all_keys: F.size(F.array_distinct(all_keys)) == F.size(all_keys),
        )
        is_flat = ~F.exists(blocks, lambda block: block.contains("{"))
        rewritten = F.array_join(
            F.transform(json_text.members(values), format_entry), ""
        )
        return F.when(is_flat & is_unique, blocks).otherwise(split_entries(rewritten))

    return json_text.eval_once(
        split_entries(F.overlay(values, F.lit(","), 1)), normalize_blocks
    )


def _extract_numeric_entries(block: Column) -> Column:
    """Extract the entries with a canonical non-negative integer key and a numeric value."""
    return F.regexp_extract_all(block, F.lit(_NUMERIC_ENTRY_PATTERN))


def _cell_index(entry: Column) -> Column:
    return F.substring_index(entry, '"', 1).try_cast("long")


def parse_deduplicated_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by ID, then apply ``parse_responses``.

    Duplicates are detected from the IDs alone to avoid shuffling the bodies of unique responses.
    """
    projected = responses.select(*_RESPONSE_COLUMNS, "http_status", "body")
    duplicate_ids = projected.groupBy("response_id").count().where(F.col("count") > 1)
    possible_duplicates, unique = split_by_bloom_filter(
        projected, duplicate_ids, "response_id"
    )
    return parse_responses(
        unique.unionByName(possible_duplicates.dropDuplicates(["response_id"]))
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into its document parts, or set ``fault`` if it is invalid. Write the result before decoding.

    For duplicate object keys, the last value is used. Document size never causes a fault. A key longer than
    ``json_text.MAX_KEY_CHARS`` characters cannot be parsed and fails the job with an error giving the response ID.
    """
    body, document, names, codes = map(F.col, ("body", "document", "names", "codes"))
    is_http_ok = F.col("http_status").eqNullSafe(200)
    is_valid = F.col("fault").isNull()

    def get_category_field(dimension: Column, field: str) -> Column:
        return json_text.get_nested_field(
            F.try_element_at("dimensions", dimension), "category", field
        )

    key_error = F.format_string(
        f"answer %d has a key of more than {json_text.MAX_KEY_CHARS} characters",
        "response_id",
    )
    fault = (
        F.when(~is_http_ok, "http_error")
        .when(
            document.isNull(),
            F.when(
                json_text.has_overlong_key(body), F.raise_error(key_error)
            ).otherwise("not_json"),
        )
        .when(names.isNull(), "bad_id")
        .when(~json_text.is_object(document["value"]), "bad_value")
        .when(F.exists(codes, lambda dimension: dimension.isNull()), "bad_dimension")
    )
    fields = json_text.parse_root_fields(
        F.when(is_http_ok, body), ["id", "value", "dimension"]
    )
    header = json_text.elements(document["id"]), F.map_from_entries(
        json_text.members(document["dimension"])
    )
    all_codes = F.transform(
        F.transform(names, lambda name: get_category_field(name, "index")),
        _parse_ordered_codes,
    )
    blocks = _blocks(
        document["value"],
        F.greatest(F.octet_length(document["dimension"]), F.lit(_BLOCK_CHARS)),
    )
    return (
        repartition_across_cores(
            responses.select(*_RESPONSE_COLUMNS, "http_status", "body"), "response_id"
        )
        # A single-row generator stops the optimizer from inlining this expression into every downstream filter.
        .withColumn("document", F.explode(F.array(fields)))
        .select("*", F.stack(F.lit(1), *header).alias("names", "dimensions"))
        .withColumn("codes", all_codes)
        .select(
            "*",
            F.stack(F.lit(1), fault, _count_combinations(codes)).alias(
                "fault", "n_combinations"
            ),
        )
        .select(
            *_RESPONSE_COLUMNS,
            "http_status",
            "fault",
            F.when(~is_valid, body).alias("body"),
            F.when(is_valid, names).alias("names"),
            F.when(is_valid, codes).alias("codes"),
            F.when(is_valid, F.col("n_combinations")).alias("dense_cells"),
            F.when(is_valid & (F.col("n_combinations") > 0), blocks)
            .otherwise(F.array())
            .alias("blocks"),
            F.when(
                is_valid & F.array_contains(names, "geo"),
                get_category_field(F.lit("geo"), "label"),
            ).alias("labels"),
        )
        .withColumn("n_blocks", F.size("blocks"))
    )


def classify_responses(documents: DataFrame) -> DataFrame:
    """Classify each response as ok, empty or its fault type, and report the size of its cube."""

    def add_cell_count(acc: Column, block: Column) -> Column:
        in_range = F.filter(
            _extract_numeric_entries(block),
            lambda entry: _cell_index(entry) < F.col("dense_cells"),
        )
        return acc + F.size(in_range)

    filled_cells = F.when(
        F.col("fault").isNull(),
        F.aggregate("blocks", F.lit(0).cast("long"), add_cell_count),
    )
    return documents.withColumn("filled_cells", filled_cells).select(
        "response_id",
        "cube_code",
        F.coalesce(
            "fault", F.when(F.col("filled_cells") == 0, "empty").otherwise("ok")
        ).alias("verdict"),
        F.array_size("names").alias("n_dimensions"),
        "dense_cells",
        "filled_cells",
    )


def count_entries(documents: DataFrame) -> int:
    """Return an upper bound on the number of cells in the documents without decoding them."""

    def add_entry_count(acc: Column, block: Column) -> Column:
        return (
            acc + F.octet_length(block) - F.octet_length(F.replace(block, F.lit(",")))
        )

    (n_entries,) = documents.agg(
        F.sum(F.aggregate("blocks", F.lit(0).cast("long"), add_entry_count))
    ).first()
    return n_entries or 0


def get_invalid_responses(documents: DataFrame) -> DataFrame:
    """Return the failed and malformed responses to quarantine, with their ``verdict`` and body."""
    fault = F.col("fault")
    return documents.where(fault.isNotNull()).select(
        *_RESPONSE_COLUMNS, "http_status", fault.alias("verdict"), "body"
    )


def extract_area_labels(documents: DataFrame) -> DataFrame:
    """Extract the label of each area in each document."""
    labels = documents.select(
        *_RESPONSE_COLUMNS,
        F.inline(json_text.members(F.col("labels"))).alias("geo", "geo_label"),
    )
    return labels.withColumn(
        "geo_label", json_text.get_string_value(F.col("geo_label"))
    ).dropna(subset="geo_label")


def _explode_blocks(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per ``block``, shuffling only the blocks of multi-block documents."""
    columns = [
        *_RESPONSE_COLUMNS,
        "names",
        "codes",
        "dense_cells",
        F.posexplode("blocks").alias("block_no", "block"),
    ]
    small, large = (
        documents.where(cond).select(columns)
        for cond in (F.col("n_blocks") == 1, F.col("n_blocks") > 1)
    )
    return small.union(large.repartition("response_id", "block_no"))


def _with_axes(documents: DataFrame) -> DataFrame:
    """Add each document's sector, geo and time axes, plus its remaining axes in ``dims`` order.

    An axis holds a dimension's codes and its stride, the difference in cell index between two adjacent
    codes. The codes of the remaining axes are preformatted as ``name=code`` pairs.
    """
    codes = F.col("codes")

    def build_axis(name: Column, position: Column) -> Column:
        stride = _count_combinations(F.slice(codes, position + 2, F.size(codes)))
        return F.struct(
            name.alias("name"), stride.alias("stride"), codes[position].alias("codes")
        )

    def is_other_axis(axis: Column) -> Column:
        return ~axis["name"].isin("nace_r2", "geo") & ~axis["name"].eqNullSafe(
            F.col("time_axis.name")
        )

    def format_pairs(axis: Column) -> Column:
        pairs = F.transform(
            axis["codes"], lambda code: F.concat(axis["name"], F.lit("="), code)
        )
        return F.struct(axis["stride"].alias("stride"), pairs.alias("codes"))

    def find_axis(keys: Column | str, target: str | bool) -> Column:
        return F.get("axes", F.array_position(keys, target).cast("int") - 1)

    # Prefer exact matches: a name that only contains "time" may be a breakdown, such as "worktime".
    lower_names = F.transform("names", lambda name: F.lower(name))
    has_time = F.transform(lower_names, lambda name: name.contains("time"))
    time_axis = F.coalesce(
        find_axis(lower_names, "time"),
        find_axis(lower_names, "time_period"),
        find_axis(has_time, True),
    )
    named_axes = {
        "sector_axis": find_axis("names", "nace_r2"),
        "geo_axis": find_axis("names", "geo"),
    }
    return (
        documents.withColumn("axes", F.transform("names", build_axis))
        .withColumns(named_axes | {"time_axis": time_axis})
        .withColumn(
            "other_axes",
            F.transform(F.sort_array(F.filter("axes", is_other_axis)), format_pairs),
        )
    )


def decode_cells(documents: DataFrame) -> DataFrame:
    """Decode documents into one row per stored value, with the cell columns and the source response."""
    index = F.col("cell_index")
    entry = F.col("entry")
    n_other_axes = F.size("other_axes")

    def get_code(axis: Column, cell_index: Column = index) -> Column:
        position = F.call_function("div", cell_index, axis["stride"]) % F.array_size(
            axis["codes"]
        )
        return axis["codes"][position.cast("int")]

    def decode_extra_dims(cell_entry: Column) -> Column:
        extra_axes = F.slice("other_axes", _COMPILED_AXES + 1, n_other_axes)
        return F.array_join(
            F.transform(
                extra_axes, lambda axis: get_code(axis, _cell_index(cell_entry))
            ),
            ";",
        )

    named_axes = {
        "nace_r2": "sector_axis",
        "geo": "geo_axis",
        "time_period": "time_axis",
    }
    compiled_axes = {f"axis_{i}": F.get("other_axes", i) for i in range(_COMPILED_AXES)}
    entries = _extract_numeric_entries(F.col("block"))
    extra_dims = F.when(
        n_other_axes > _COMPILED_AXES, F.transform(entries, decode_extra_dims)
    )
    # A single-row generator makes Spark evaluate the axis expressions once per block instead of once per cell.
    per_block = F.stack(
        F.lit(1), entries, *named_axes.values(), *compiled_axes.values(), extra_dims
    )
    dims = F.concat_ws(
        ";",
        *(get_code(F.col(axis)) for axis in compiled_axes),
        F.get("further", "place"),
    )
    return (
        _with_axes(_explode_blocks(documents))
        .select(
            *_RESPONSE_COLUMNS,
            "dense_cells",
            per_block.alias("entries", *named_axes.values(), *compiled_axes, "further"),
        )
        # Whole-stage codegen fuses the explode and the projection, so the code lists are not copied for each cell.
        .select("*", F.posexplode("entries").alias("place", "entry"))
        .withColumns(
            {
                "cell_index": _cell_index(entry),
                "obs_value": F.substring_index(entry, ":", -1).cast("double"),
            }
        )
        .where(index < F.col("dense_cells"))
        .withColumns(
            {
                "dims": dims,
                **{
                    column: get_code(F.col(axis)) for column, axis in named_axes.items()
                },
            }
        )
        .select("response_id", index, *CELL_KEY, "obs_value", "received_at")
    )


def newest_cells(cells: DataFrame) -> DataFrame:
    """Deduplicate cells, keeping the value from the latest response, since slices overlap and get revised."""
    latest = F.max(
        F.struct("received_at", "response_id", "cell_index", "obs_value")
    ).alias("newest")
    return (
        cells.groupBy(*CELL_SORT_KEY).agg(latest).select(*CELL_KEY, "newest.obs_value")
    )


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the label from the latest response for each cube and area."""
    latest = F.max_by("geo_label", F.struct("received_at", "response_id")).alias(
        "geo_label"
    )
    return (
        labels.groupBy("geo", "cube_code")
        .agg(latest)
        .select("cube_code", "geo", "geo_label")
    )

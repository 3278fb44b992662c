"""Parse JSON of any size, one nesting level at a time, using built-in Spark functions.

A *fragment* is a JSON value serialized as a string. Objects, arrays and numbers are serialized without whitespace,
and string values of object members are prefixed with a marker. The first character therefore identifies a fragment's
type, so no schema inference is needed. Unlike a VARIANT, a fragment has no size limit and may contain duplicate keys.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key length is the only size limit in Spark's JSON parser that is not configurable.
MAX_KEY_CHARS = 50_000

# Accept only standard JSON, with strings and numbers of any length.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}

_STRING_MARKER = "'"

# Possessive quantifiers prevent backtracking, so matching runs in linear time without growing the stack.
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_NEXT_MEMBER_STRING_PATTERN = rf'\G((?:[^":]++|"{_STRING_TAIL_PATTERN}|:(?!\s*+"))*+:\s*+")({_STRING_TAIL_PATTERN})'


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once, even in a lambda, where Spark re-evaluates each reference."""
    return F.transform(F.array(value), func)[0]


def parse_root_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the given top-level fields into a struct of fragments; null unless the text is exactly one JSON object."""
    # Spark stops parsing after the first value and ignores trailing content. Wrapping the text in an array,
    # followed by its checksum as a sentinel, verifies that it contains exactly one value.
    checksum = F.xxhash64(text).cast("string")
    marked = F.regexp_replace(
        text, _NEXT_MEMBER_STRING_PATTERN, f"$1{_STRING_MARKER}$2"
    )
    wrapped = F.concat(
        F.lit("["), marked, F.lit(f',{{"{field_names[0]}":'), checksum, F.lit("}]")
    )
    parsed = F.from_json(
        wrapped,
        f"ARRAY<STRUCT<{', '.join(f'{name}: STRING' for name in field_names)}>>",
        _STRICT_JSON_OPTIONS,
    )
    return eval_once(
        parsed,
        lambda values: F.when(F.get(values, 1)[field_names[0]] == checksum, values[0]),
    )


def has_overlong_key(text: Column) -> Column:
    """Check whether the text looks like a JSON object with a key that exceeds the parser's length limit."""
    return text.rlike(r"(?s)^\s*+\{.*\}\s*+\z") & text.rlike(
        rf'"[^"]{{{MAX_KEY_CHARS},}}+"\s*+:'
    )


def is_object(fragment: Column) -> Column:
    return fragment.startswith("{").eqNullSafe(True)


def get_nested_field(fragment: Column, parent: str, name: str) -> Column:
    """Return the fragment at ``parent.name``, or null if it is missing."""
    return F.from_json(
        F.when(is_object(fragment), fragment),
        f"{parent} STRUCT<{name}: STRING>",
        _STRICT_JSON_OPTIONS,
    )[parent][name]


def elements(fragment: Column) -> Column:
    """Return the elements of a JSON array as strings, or null if the fragment is not an array."""
    return F.from_json(
        F.when(fragment.startswith("["), fragment),
        "ARRAY<STRING>",
        _STRICT_JSON_OPTIONS,
    )


def members(fragment: Column) -> Column:
    """Return an object's ``key``/``value`` entries, or null for a non-object. Duplicate keys keep the last value."""

    def keep_last_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: ~entry["key"].eqNullSafe(
                F.get(sorted_entries, i + 1)["key"]
            ),
        )

    def deduplicate_keys(entries: Column) -> Column:
        indexed = F.transform(
            entries, lambda entry, i: F.struct(entry["key"], i, entry.alias("member"))
        )
        has_duplicates = F.size(F.array_distinct(entries["key"])) < F.size(entries)
        return F.when(
            has_duplicates,
            eval_once(F.sort_array(indexed)["member"], keep_last_per_key),
        ).otherwise(entries)

    parsed = F.from_json(
        F.when(is_object(fragment), fragment),
        "MAP<STRING, STRING>",
        _STRICT_JSON_OPTIONS,
    )
    return eval_once(F.map_entries(parsed), deduplicate_keys)


def get_string_value(fragment: Column) -> Column:
    """Return the value of a string member without its marker, or null for any other fragment."""
    return F.when(fragment.startswith(_STRING_MARKER), F.substr(fragment, F.lit(2)))

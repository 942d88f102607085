"""Typed access to JSON strings, where one invalid value must not affect the other fields.

`from_json` with a fixed schema coerces numbers to strings and nulls an entire map if one entry is
invalid. Parsing to variants preserves each value's JSON type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendloom.functions.numbers import finite_or_null
from spendloom.functions.text import is_full_match

# Matches a flat object whose values are all nulls or numbers too short to overflow.
_PLAIN_MEMBER = r'"[^"\\]*+": ?+(?:[-.\d]{1,40}+|null)'
_PLAIN_OBJECT = rf"\{{{_PLAIN_MEMBER}(?:, ?+{_PLAIN_MEMBER})*+\}}"


def _parse_with_duplicate_keys(text: Column) -> Column:
    """Parse like `parse_object` using `from_json`, which is slower but allows duplicate keys."""
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    wrapped = F.concat(F.lit("["), text, F.lit(",{}]"))
    objects = F.from_json(wrapped, "array<map<string,variant>>", strict_options)

    def deduplicate_keys(parsed: Column) -> Column:
        entries = F.reverse(F.map_entries(parsed[0]))
        keys = F.reverse(F.map_keys(parsed[0]))
        last_entries = F.filter(
            entries, lambda entry, i: F.array_position(keys, entry["key"]) == i + 1
        )
        return F.when(F.size(parsed) == 2, F.map_from_entries(last_entries))

    return F.transform(F.array(objects), deduplicate_keys)[0]


def parse_object(text: Column) -> Column:
    """Parse to a `map<string,variant>`, returning null unless the string is a single JSON object.

    For duplicate keys, the last value is kept.
    """
    # The parser stops after the first value. Wrapping in an array makes trailing content an error.
    wrapped = F.when(text.contains("}"), F.concat(F.lit("["), text, F.lit(",0]")))
    values = F.try_parse_json(wrapped).cast("array<variant>")
    # Bind the parsed values to a lambda variable to avoid parsing again on each reference.
    variant = F.transform(
        F.array(values), lambda parsed: F.when(F.size(parsed) == 2, parsed[0])
    )[0]
    return F.coalesce(
        variant.try_cast("map<string,variant>"), _parse_with_duplicate_keys(text)
    )


def as_number(value: Column) -> Column:
    """Cast a variant to a double if it is a finite, unquoted number, else return null."""
    is_string_or_boolean = F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    return F.when(~is_string_or_boolean, finite_or_null(value.try_cast("double")))


def as_integer(value: Column) -> Column:
    """Cast a variant to a bigint if it is an unquoted whole number, else return null."""
    return F.when(as_number(value) % 1 == 0, value.try_cast("bigint"))


def as_string(value: Column) -> Column:
    """Cast a variant to a string if it is a JSON string, else return null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_string_array(value: Column) -> Column:
    """Cast a variant to an array if it is a JSON array of strings, else return null."""
    is_string_array = F.schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return F.when(is_string_array, value.cast("array<string>"))


def as_object(value: Column) -> Column:
    """Cast a variant to a `map<string,variant>` if it is a JSON object, else return null."""
    return value.try_cast("map<string,variant>")


def numeric_members(members: Column) -> Column:
    """Cast map values to doubles. Non-numeric values become null, and a null map becomes empty."""
    numbers = F.transform_values(members, lambda _, value: as_number(value))
    return F.coalesce(numbers, F.create_map().cast("map<string,double>"))


def parse_numeric_members(text: Column) -> Column:
    """Parse a JSON string and return its `numeric_members`.

    Flat numeric objects, the common case, take a fast path that skips variant parsing.
    """
    fast_path = F.when(
        is_full_match(text, _PLAIN_OBJECT), F.from_json(text, "map<string,double>")
    )
    return F.coalesce(fast_path, numeric_members(parse_object(text)))

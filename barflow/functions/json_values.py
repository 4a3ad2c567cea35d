"""Strict, typed parsing of JSON from external services.

Spark's JSON parsers are permissive: they ignore trailing content after the first value and coerce numbers to
strings. These helpers validate the whole document and read fields as variants, which preserve their JSON type.
"""

from collections.abc import Sequence

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def _is_single_json_value(text: str) -> str:
    # Parse [text, hash(text)]. The hash is the second and last element only if text is a single JSON value.
    sentinel = f"string(xxhash64({text}))"
    parsed_array = f"from_json(concat('[', {text}, ',', {sentinel}, ']'), 'array<string>', {_STRICT_JSON_OPTIONS})"
    return f"slice({parsed_array}, 2, 2) = array({sentinel})"


def is_json_object(text: str) -> str:
    """Check whether ``text`` is exactly one strictly valid JSON object. The result is never null."""
    return (
        rf"coalesce({text} rlike r'\A\s*\{{' and {_is_single_json_value(text)}, false)"
    )


def is_json_array(text: str) -> str:
    """Check whether ``text`` is exactly one strictly valid JSON array. The result is never null."""
    return (
        rf"coalesce({text} rlike r'\A\s*\[' and {_is_single_json_value(text)}, false)"
    )


def _variant_struct_schema(fields: Sequence[str]) -> str:
    return f"struct<{', '.join(f'{field}: variant' for field in fields)}>"


def parse_json_object(text: str, fields: Sequence[str]) -> str:
    """Parse a strict JSON object into a struct of variants, or null if invalid. Duplicate keys keep the last value."""
    return f"if({is_json_object(text)}, from_json({text}, '{_variant_struct_schema(fields)}'), null)"


def parse_json_object_array(
    text: str, fields: Sequence[str], key: str | None = None
) -> str:
    """Parse the array at the root of valid JSON ``text``, or under ``key``, into structs of variants.

    Non-object elements become null, so array positions are preserved.
    """
    element_schema = _variant_struct_schema(fields)
    path = f"$.{key}" if key else "$"
    variant_array = (
        f"try_variant_get(try_parse_json({text}), '{path}', 'array<{element_schema}>')"
    )
    # The variant parser rejects documents with duplicate keys, so fall back to parsing each element separately.
    elements = (
        f"from_json({text}, '{key} array<string>').{key}"
        if key
        else f"from_json({text}, 'array<string>')"
    )
    fallback_array = f"transform({elements}, e -> if(startswith(e, '{{'), from_json(e, '{element_schema}'), null))"
    return f"coalesce({variant_array}, {fallback_array})"


def is_missing_or_null(field: str) -> str:
    return f"({field} is null or is_variant_null({field}))"


def _cast_variant(field: str, json_types: str, sql_type: str) -> str:
    type_matches = f"schema_of_variant({field}) rlike '^({json_types})'"
    return f"if({type_matches}, try_variant_get({field}, '$', '{sql_type}'), null)"


def as_text(field: str) -> str:
    """Return the field if it is a JSON string, else null."""
    return _cast_variant(field, "STRING", "string")


def as_integer(field: str, sql_type: str = "bigint") -> str:
    """Return the field if it is a JSON integer that fits ``sql_type``, else null."""
    return _cast_variant(field, "BIGINT", sql_type)


def as_number(field: str) -> str:
    """Return the field as a double if it is any JSON number, else null."""
    return _cast_variant(field, "BIGINT|DECIMAL|DOUBLE", "double")


def as_text_list(field: str) -> str:
    """Return the field if it is a JSON array containing only strings, else null."""
    items = _cast_variant(field, "ARRAY<(STRING|VOID)>", "array<string>")
    return f"if(forall({items}, item -> item is not null), {items}, null)"

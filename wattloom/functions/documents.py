"""Strict JSON parsing on the JVM, built on Spark's variant type.

`from_json` accepts single quotes and NaN, and returns partial results for truncated input.
The variant parser accepts only standard JSON and preserves each value's type, so a type mismatch
in one field does not affect the rest of the record.
"""

from wattloom.functions.sql import literal

JSON_OBJECT_TYPE = "map<string, variant>"


def parse_json_document(json_expr: str, data_type: str, path: str = "") -> str:
    """Extract `path` as `data_type`, or null if the input is not a single well-formed JSON value.

    Values that cannot be cast to their type become null. Field names must match exactly.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    input is parsed as the array `[input, hash of input]`, which must have exactly these elements.
    """
    wrapped = (
        f"try_parse_json(concat('[', {json_expr}, ',', xxhash64({json_expr}), ']'))"
    )
    return f"""transform(array({wrapped}), pair -> CASE
        WHEN try_variant_get(pair, '$[1]', 'bigint') = xxhash64({json_expr})
         AND variant_get(pair, '$[2]') IS NULL
        THEN try_variant_get(pair, '$[0]{path}', {literal(data_type)}) END)[0]"""


def try_cast_variant(value: str, data_type: str) -> str:
    """Cast a variant to `data_type`, returning null if the cast fails."""
    return f"try_variant_get({value}, '$', '{data_type}')"


def json_text(value: str) -> str:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN {try_cast_variant(value, 'string')} END"


def json_integer(value: str) -> str:
    """Return a variant's value if it is a JSON integer, otherwise null (e.g. for "7" or 7.0)."""
    return f"CASE WHEN schema_of_variant({value}) = 'BIGINT' THEN {try_cast_variant(value, 'bigint')} END"


def object_fields(value: str) -> str:
    """Return a variant's fields as an array of (key, value), or null if it is not an object."""
    return f"map_entries({try_cast_variant(value, JSON_OBJECT_TYPE)})"


def flatten_objects(fields: str, separator: str, max_depth: int) -> str:
    """Flatten nested objects in an array of (key, value) entries, up to `max_depth` levels.

    Keys are joined with `separator`. Each output entry also has a `nested` flag, which is true
    for objects left unflattened because of the depth limit.
    """

    def flatten_entries(entries: str, prefix: str, remaining_depth: int) -> str:
        entry = f"entry{remaining_depth}"
        key = f"concat({prefix}{entry}.key)"
        children = object_fields(f"{entry}.value")
        is_nested = "false" if remaining_depth else f"{children} IS NOT NULL"
        result = f"array(named_struct('key', {key}, 'value', {entry}.value, 'nested', {is_nested}))"
        if remaining_depth:
            flattened = flatten_entries(
                children,
                f"{prefix}{entry}.key, {literal(separator)}, ",
                remaining_depth - 1,
            )
            result = f"coalesce({flattened}, {result})"
        return f"flatten(transform({entries}, {entry} -> {result}))"

    return flatten_entries(fields, "", max_depth)

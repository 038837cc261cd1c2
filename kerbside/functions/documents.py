"""Strict JSON parsing.

`from_json` is fast, but it cannot distinguish a missing key from a null, or `"7"` from `7`, and it
ignores trailing content. `parse_typed` uses it as a fast path whose result can be checked for these
cases. The other functions use Spark's variant type, which preserves these distinctions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+)'
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}


def parse_typed(text: Column, types: Mapping[str, str]) -> Column:
    """Parse the dotted paths in `types` from a JSON object into a nested struct.

    A hash of the text is appended as a sentinel field, which the parser reaches only if the object
    ends at the text's last closing brace. `is_valid_parse` checks for this sentinel.
    """
    prefix_length = F.octet_length(text) - F.octet_length(_after_last_brace(text)) - 1
    prefix = F.substring(text.cast("binary"), 1, prefix_length).cast("string")
    with_sentinel = F.concat(
        prefix, F.lit(',"_seal":'), F.xxhash64(text).cast("string"), F.lit("}")
    )
    schema = _nested_schema({**types, "_seal": "long", "_error": "string"})
    return F.from_json(with_sentinel, schema, _STRICT_OPTIONS)


def is_valid_parse(parsed: Column, text: Column) -> Column:
    """Return true only if `parse_typed` read exactly one strict object with no type mismatches."""
    return (
        parsed["_seal"].eqNullSafe(F.xxhash64(text))
        & parsed["_error"].isNull()
        & _after_last_brace(text).rlike(r"\A[ \t\r\n]*+\z")
    )


def has_only_string_values(text: Column, keys: Sequence[str]) -> Column:
    """Return true only if every occurrence of `keys` in the JSON text has a string value."""
    if not keys:
        return F.lit(True)
    key_pattern = "|".join(map(re.escape, keys))
    escape_pattern = "|".join(f"{ord(char):04x}" for char in sorted(set("".join(keys))))
    may_have_escaped_key = text.contains("\\u") & text.rlike(
        rf"\\u(?i:{escape_pattern})"
    )
    return ~text.rlike(rf'"(?:{key_pattern})"\s*+:\s*+[^"]') & ~may_have_escaped_key


def parse_object(text: Column) -> Column:
    """Parse `text` as a variant, returning null unless it is exactly one strict JSON object.

    The parser stops after one value, so the text is wrapped in an array with its hash as a
    sentinel. The sentinel is the second element only if the text has no trailing content.
    """
    sentinel = F.xxhash64(text)
    with_sentinel = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    elements = array_elements(F.try_parse_json(with_sentinel))

    def unwrap_if_valid(items: Column) -> Column:
        return F.when(F.get(items, 1).try_cast("long") == sentinel, F.get(items, 0))

    return F.when(
        text.rlike(r"^\s*+\{"),
        F.get(F.transform(F.array(elements), unwrap_if_valid), 0),
    )


def get_path(document: Column | str, path: str) -> Column:
    """Look up a dotted, case-sensitive path: SQL null if missing, variant null for a JSON null."""
    return F.try_variant_get(document, f"$.{path}", "variant")


def array_elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other value."""
    return value.try_cast("array<variant>")


def object_members(value: Column) -> Column:
    """Return a JSON object as a map, or null for any other value."""
    return value.try_cast("map<string,variant>")


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object."""
    return value.try_cast("struct<>").isNotNull()


def as_string(value: Column) -> Column:
    """Return the text of a JSON string, or null for any other value."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_long(value: Column) -> Column:
    """Return a 64-bit JSON integer (no fraction or exponent), or null for any other value."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def as_boolean(value: Column) -> Column:
    """Return a JSON boolean, or null for any other value."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def is_number(value: Column) -> Column:
    """Check whether the value is an unquoted JSON number."""
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return type_name.isin("BIGINT", "DECIMAL", "DOUBLE")


def as_double(value: Column) -> Column:
    """Return an unquoted JSON number as a double, or null for any other value."""
    return F.when(is_number(value), value.try_cast("double"))


def as_doubles(value: Column) -> Column:
    """Apply `as_double` to each element of a JSON array; return null for any other value."""
    return F.transform(array_elements(value), as_double)


def as_text(value: Column, source: Column, path: str) -> Column:
    """Return a JSON string's text, or an unquoted number exactly as written in `source` at `path`.

    Parsing turns `1.0` into `1`, so in the rare case of an unquoted number the source is reparsed
    with all of its numbers quoted.
    """
    quoted = F.try_parse_json(F.regexp_replace(source, _STRING_OR_NUMBER, '"$1$2"'))
    number_literal = F.try_variant_get(quoted, f"$.{path}", "string")
    return F.coalesce(as_string(value), F.when(is_number(value), number_literal))


def _after_last_brace(text: Column) -> Column:
    return F.substring_index(text, "}", -1)


def _nested_schema(types: Mapping[str, str]) -> str:
    """Build a nested struct DDL schema from a mapping of dotted paths to types."""
    if "" in types:
        return types[""]
    children = defaultdict(dict)
    for path, data_type in types.items():
        name, _, subpath = path.partition(".")
        children[name][subpath] = data_type
    fields = [
        f"`{name}`:{_nested_schema(child_types)}"
        for name, child_types in children.items()
    ]
    return f"struct<{','.join(fields)}>"

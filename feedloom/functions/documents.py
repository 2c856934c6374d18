"""Strict, single-pass parsing of JSON objects."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.schemas import Columns, to_struct_ddl

_CORRUPT_RECORD_FIELD = "_flaw"
# Names the wrapper array and its sentinel element. It is random so that input cannot close the array and spoof it.
_SENTINEL_FIELD = f"_{secrets.token_hex(8)}"
_MAX_DIGITS = 1_000_000


def parse_object(
    text: Column, members: Columns, *, single_quotes: bool = False
) -> Column:
    """Parse ``text`` into a struct of ``members``, or return null if it is not exactly one JSON object.

    A field that is missing or has the wrong type becomes null without affecting the other fields.

    On its own, ``from_json`` ignores content after the first value and reports syntax errors and type mismatches
    identically. To detect trailing content, the text is parsed as the first element of a two-element array. Only the
    few records flagged as corrupt are parsed again, with an empty schema, to distinguish the two kinds of error.
    """

    def parse(fields: Columns) -> Column:
        return _parse_with_sentinel(
            text, f'{{"{_SENTINEL_FIELD}":true}}', to_struct_ddl(fields), single_quotes
        )

    def unwrap(parsed: Column) -> Column:
        values = parsed[_SENTINEL_FIELD]
        well_formed = (
            parsed[_CORRUPT_RECORD_FIELD].isNull()
            | parse({})[_CORRUPT_RECORD_FIELD].isNull()
        )
        return F.when(
            (F.size(values) == 2) & F.get(values, 1)[_SENTINEL_FIELD] & well_formed,
            values[0].dropFields(_SENTINEL_FIELD),
        )

    return F.transform(F.array(parse({**members, _SENTINEL_FIELD: "boolean"})), unwrap)[
        0
    ]


def is_single_json_value(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value of any type, allowing single-quoted strings."""

    def is_valid(parsed: Column) -> Column:
        return (
            parsed[_CORRUPT_RECORD_FIELD].isNull()
            & (F.size(parsed[_SENTINEL_FIELD]) == 2)
            & F.get(parsed[_SENTINEL_FIELD], 1).eqNullSafe(_SENTINEL_FIELD)
        )

    return F.exists(
        F.array(
            _parse_with_sentinel(
                text, f'"{_SENTINEL_FIELD}"', "string", single_quotes=True
            )
        ),
        is_valid,
    )


def _parse_with_sentinel(
    text: Column, sentinel: str, element_type: str, single_quotes: bool
) -> Column:
    options = {
        "allowSingleQuotes": str(single_quotes).lower(),
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD,
        "maxNumLen": str(_MAX_DIGITS),
    }
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['), text, F.lit(f",{sentinel}]}}")
    )
    return F.from_json(
        wrapped,
        to_struct_ddl(
            {_SENTINEL_FIELD: f"array<{element_type}>", _CORRUPT_RECORD_FIELD: "string"}
        ),
        options,
    )


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` as a top-level column that is evaluated only once per row.

    Catalyst inlines an expression into every filter that it pushes below a projection, which would repeat the
    parse for each field tested. It cannot push a filter below the generator that produces the filtered column.
    """
    return F.explode_outer(F.array(value))


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty, or only spaces, tabs and line breaks."""
    return text.isNull() | ~text.rlike(r"[^ \t\r\n]")


def strict_variant_get(value: Column, data_type: str, path: str = "$") -> Column:
    """Extract the value at ``path`` if it has type ``data_type`` (``string``, ``boolean`` or ``bigint``), else null.

    A plain cast would also coerce ``"7"`` or ``7.5`` to an integer and ``7`` to a string.
    """
    field = F.try_variant_get(value, path, "variant")
    return F.when(
        F.schema_of_variant(field) == data_type.upper(), field.cast(data_type)
    )


def variant_to_map(document: Column) -> Column:
    """Convert a variant object to a map whose values round-trip through ``to_json``; null for non-objects."""
    return F.try_variant_get(document, "$", "map<string, variant>")


def with_map_entry(members: Column, name: str, value: Column) -> Column:
    """Return a map from ``variant_to_map`` with the key ``name`` set to the variant ``value``."""
    return F.map_concat(
        F.map_filter(members, lambda key, _: key != name),
        F.create_map(F.lit(name), value),
    )

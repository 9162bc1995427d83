"""Typed columns for the fields that the service adds to its records, filled from each log row's ``payload``."""

import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    from_json,
    inline,
    lit,
    struct,
    when,
)

from almanark.ingest.discovery import free_name, leaves_of, narrowest_kind
from almanark.session import ship_with_tasks
from almanark.sources.literals import literal_frame

ship_with_tasks(__name__)

# More new fields than this mean that the service uses data as keys; the load fails rather than grow without end.
MAX_FIELDS = 2_000

# The columns that every log has, with the fields of those that are nested.
_FIXED = {
    "row_hash": None,
    "indicator": ("id", "value"),
    "country": ("value",),
    "countryiso3code": None,
    "date": None,
    "value": None,
    "obs_status": None,
    "inserted_at": None,
    "payload": None,
}

_TYPES = {
    "boolean": "boolean",
    "integer": "bigint",
    "float": "double",
    "string": "string",
    "array": "array<string>",
}


@dataclass(frozen=True)
class NewField:
    """A field at a ``path`` of keys, stored at the ``column`` path. ``huge`` integers are stored as doubles."""

    path: Sequence[str]
    column: Sequence[str]
    kind: str
    huge: bool

    @property
    def data_type(self) -> str:
        return "double" if self.huge and self.kind == "integer" else _TYPES[self.kind]

    def stored(self) -> Column:
        return col(".".join(self.column))


def grow_fields(known: Sequence[NewField], rows: DataFrame) -> list[NewField]:
    """The known fields, widened where the rows' payloads need it, followed by the new fields in those."""
    earlier = [(field.path, field.kind, field.huge) for field in known]
    leaves = leaves_of(rows.select("payload")).drop("n_values").distinct()
    leaves = leaves.union(
        literal_frame(
            rows.sparkSession, earlier, "path array<string>, kind string, huge boolean"
        )
    )
    kinds = leaves.groupBy(array_join("path", ".")).agg(
        collect_set("path").alias("paths"),
        narrowest_kind().alias("kind"),
        F.max("huge").alias("huge"),
    )
    found = kinds.select(explode("paths"), "kind", "huge").take(MAX_FIELDS + 1)
    if len(found) > MAX_FIELDS:
        raise ValueError(f"the records have more than {MAX_FIELDS} different fields")

    fields = {tuple(field.path): field for field in known}
    for keys, kind, huge in sorted(found):
        if (path := tuple(keys)) in fields:
            fields[path] = replace(fields[path], kind=kind, huge=huge)
        elif not _is_fixed(path):
            fields[path] = NewField(path, _place(path, fields.values()), kind, huge)
    return list(fields.values())


def with_fields(rows: DataFrame, fields: Sequence[NewField]) -> DataFrame:
    """The fixed columns of log rows, and the fields as they stand in each row's payload."""
    paths = [field.path for field in fields]

    @arrow_udf("array<string>")
    def field_texts(payloads: pa.Array) -> pa.Array:
        records = (
            json.loads(payload) if payload else None for payload in payloads.to_pylist()
        )
        return pa.array(
            [[_text_at(record, path) for path in paths] for record in records],
            pa.list_(pa.string()),
        )

    def typed(at: int, field: NewField) -> Column:
        text = col("_texts")[at]
        return (
            from_json(text, field.data_type)
            if field.kind == "array"
            else text.cast(field.data_type)
        )

    values = [(field.column, typed(at, field)) for at, field in enumerate(fields)]
    columns = {name: col(name) for name in _FIXED}
    columns |= _nest(
        (column, value) for column, value in values if column[0] not in _FIXED
    )
    for parent in filter(_FIXED.get, _FIXED):
        for name, value in _nest(
            (column[1:], value) for column, value in values if column[0] == parent
        ).items():
            columns[parent] = columns[parent].withField(name, value)
    filled = rows.withColumn("_texts", field_texts("payload"))
    return filled.select(*(value.alias(name) for name, value in columns.items()))


def field_values(log: DataFrame, fields: Sequence[NewField]) -> DataFrame:
    """What the new columns hold: a row per fingerprint and field with a value, and the ``n_rows`` that have it."""
    cell_type = (
        "struct<field: string, kind: string, number_value: double, text_value: string>"
    )

    def cell(field: NewField) -> Column:
        number = field.stored() if field.kind in ("integer", "float") else lit(None)
        text = field.stored() if field.kind in ("string", "boolean") else lit(None)
        content = struct(lit(".".join(field.path)), lit(field.kind), number, text).cast(
            cell_type
        )
        return when(field.stored().isNotNull(), content)

    cells = array_compact(array(*map(cell, fields)).cast(f"array<{cell_type}>"))
    values = log.select("row_hash", "inserted_at", inline(cells))
    counted = values.groupBy(*values.columns).agg(count("*").alias("n_rows"))
    return counted.select(
        "row_hash",
        "field",
        "kind",
        "inserted_at",
        "n_rows",
        "number_value",
        "text_value",
    )


def _is_fixed(path: tuple[str, ...]) -> bool:
    if len(path) == 1:
        return path[0] in _FIXED and path[0] != "payload"
    return len(path) == 2 and path[1] in (_FIXED.get(path[0]) or ())


def _place(path: tuple[str, ...], fields: Iterable[NewField]) -> tuple[str, ...]:
    """Where to store a path: within the objects that it shares with stored fields, and apart from all else."""
    fixed = [
        (name, *member)
        for name, members in _FIXED.items()
        for member in (zip(members) if members else [()])
    ]
    stored = [
        *zip(fixed, fixed),
        *((tuple(field.path), tuple(field.column)) for field in fields),
    ]
    column = ()
    for depth, key in enumerate(path):
        siblings = [
            (keys, names[depth])
            for keys, names in stored
            if names[:depth] == column and len(names) > depth
        ]
        shared = [
            name
            for keys, name in siblings
            if keys[depth] == key and min(len(keys), len(path)) > depth + 1
        ]
        plain = re.sub(r"^(?![A-Za-z])", "field_", re.sub(r"[^A-Za-z0-9]", "_", key))
        column += (
            shared[0] if shared else free_name(plain, [name for _, name in siblings]),
        )
    return column


def _nest(values: Iterable[tuple[Sequence[str], Column]]) -> dict[str, Column]:
    """Values at paths as named columns, with a struct for each object."""
    members = {}
    for (name, *rest), value in values:
        members.setdefault(name, []).append((rest, value))
    return {
        name: (
            struct(*(value.alias(key) for key, value in _nest(inner).items()))
            if inner[0][0]
            else inner[0][1]
        )
        for name, inner in members.items()
    }


def _text_at(record: object, path: Sequence[str]) -> str | None:
    value = reduce(
        lambda node, key: node.get(key) if isinstance(node, dict) else None,
        path,
        record,
    )
    if value is None or isinstance(value, dict):
        return None
    return value if isinstance(value, str) else json.dumps(value, sort_keys=True)

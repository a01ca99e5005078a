"""Strictly typed access to JSON documents.

`from_json` coerces numbers to strings and cannot distinguish a missing field from a null one. Both
distinctions matter here, so a document is a map from field names to variants: a missing field
evaluates to SQL null, and a JSON null is a variant null.
"""

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallybook.functions.logic import any_of
from tallybook.functions.times import parse_date, parse_day, parse_iso_timestamp

DOCUMENT_TYPE = "map<string,variant>"


def get_json_field(document: Column, path: str) -> Column:
    """Return the value at a dotted path. Field names are case-sensitive."""
    name, _, subpath = path.partition(".")
    return (
        get_json_field(as_document(document[name]), subpath)
        if subpath
        else document[name]
    )


def is_missing(value: Column) -> Column:
    """Return true if the value is absent or a JSON null."""
    return value.isNull() | F.is_variant_null(value)


def as_text(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return _cast_if_type(value, "STRING")


def as_integer(value: Column) -> Column:
    """Return the value if it is a JSON integer that fits in a bigint, otherwise null."""
    return _cast_if_type(value, "BIGINT")


def as_document(value: Column) -> Column:
    """Return the value as a map of variants if it is a JSON object, otherwise null."""
    return F.try_variant_get(value, "$", DOCUMENT_TYPE)


def as_list(value: Column) -> Column:
    """Return the value as an array of variants if it is a JSON array, otherwise null."""
    return F.try_variant_get(value, "$", "array<variant>")


def is_non_nullable(column: StructField, non_nullable: Collection[str]) -> bool:
    """Return whether the column rejects nulls: a boolean, an array or listed in `non_nullable`."""
    return column.name in non_nullable or isinstance(
        column.dataType, BooleanType | ArrayType
    )


def has_type_mismatch(
    document: Column,
    fields: Collection[StructField],
    non_nullable: Collection[str] = (),
) -> Column:
    """Return true if any field is present with a JSON type that does not match its column type.

    Dates and timestamps only need to be strings. Null is valid except for booleans, arrays, array
    elements and the fields in `non_nullable`.
    """

    def has_invalid_type(column: StructField) -> Column:
        value = document[column.name]
        if is_non_nullable(column, non_nullable):
            return _is_type_mismatch(column.dataType, value)
        return _is_type_mismatch(column.dataType, value) & ~F.is_variant_null(value)

    return any_of(map(has_invalid_type, fields))


@dataclass(frozen=True)
class DocumentSchema:
    """Options for parsing documents into typed records. Nested fields use dotted paths.

    Values of the wrong JSON type become null and unknown fields are dropped. The fallbacks below
    apply only to missing fields; an explicit null stays null.

    Attributes:
        defaults: default values for missing fields.
        default_text: default for missing string fields that have no entry in `defaults`.
        former_names: legacy paths to try for missing fields, relative to the parent object.
        joined_lists: string fields that also accept an array, whose strings are joined with ', '.
        dates_may_have_times: whether date fields also accept datetime strings.
    """

    defaults: Mapping[str, object] = field(default_factory=dict)
    default_text: str | None = None
    former_names: Mapping[str, str] = field(default_factory=dict)
    joined_lists: tuple[str, ...] = ()
    dates_may_have_times: bool = False

    def default_for(self, column: StructField, prefix: str = "") -> object:
        """Return the default value to use when the field is missing."""
        is_string = isinstance(column.dataType, StringType)
        return self.defaults.get(
            prefix + column.name, self.default_text if is_string else None
        )

    def read(self, document: Column, schema: StructType, prefix: str = "") -> Column:
        """Parse the document into a struct with the given schema."""
        return F.struct(
            *[
                self._member(document, column, prefix).alias(column.name)
                for column in schema
            ]
        )

    def _member(self, document: Column, column: StructField, prefix: str) -> Column:
        path = prefix + column.name
        candidates = [document[column.name]]
        if path in self.former_names:
            candidates.append(get_json_field(document, self.former_names[path]))
        if (default := self.default_for(column, prefix)) is not None:
            candidates.append(F.parse_json(F.lit(json.dumps(default))))
        return self._typed(F.coalesce(*candidates), column.dataType, path)

    def _nested(self, document: Column, schema: StructType, path: str) -> Column:
        return F.when(document.isNotNull(), self.read(document, schema, f"{path}."))

    def _typed(self, value: Column, data_type: DataType, path: str) -> Column:
        match data_type:
            case StructType():
                return self._nested(as_document(value), data_type, path)
            case ArrayType(elementType=StructType() as schema):
                items = F.transform(as_list(value), as_document)
                return F.array_compact(
                    F.transform(items, lambda item: self._nested(item, schema, path))
                )
            case ArrayType():
                return F.array_compact(F.transform(as_list(value), as_text))
            case BooleanType():
                return _cast_if_type(value, "BOOLEAN")
            case TimestampNTZType():
                return parse_iso_timestamp(as_text(value))
            case DateType():
                return (parse_day if self.dates_may_have_times else parse_date)(
                    as_text(value)
                )
            case _ if path in self.joined_lists:
                joined = F.array_join(F.transform(as_list(value), as_text), ", ")
                return F.coalesce(as_text(value), joined)
            case _:
                return as_text(value)


def _cast_if_type(value: Column, sql_type: str) -> Column:
    return F.when(
        F.schema_of_variant(value) == sql_type, F.try_variant_get(value, "$", sql_type)
    )


def _is_type_mismatch(data_type: DataType, value: Column) -> Column:
    """Return true for a JSON type mismatch, including JSON null. Never true for an absent value."""
    match data_type:
        case StructType():
            document = as_document(value)
            is_wrong_type = value.isNotNull() & document.isNull()
            return is_wrong_type | has_type_mismatch(document, data_type.fields)
        case ArrayType(elementType=item_type):
            items = as_list(value)
            is_wrong_type = value.isNotNull() & items.isNull()
            return is_wrong_type | F.exists(
                items, lambda item: _is_type_mismatch(item_type, item)
            )
        case BooleanType():
            return F.schema_of_variant(value) != "BOOLEAN"
        case _:
            return F.schema_of_variant(value) != "STRING"

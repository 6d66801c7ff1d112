"""Strictly typed accessors for JSON whose schema varies between rows.

``from_json`` coerces types, for example reading the number 5 as the string "5". Log parsing needs
strict typing, so these accessors return null for missing fields, type mismatches and malformed
JSON. Documents are variants from `parse_json`, and paths take the form ``$.choices[0].text``.
"""

import json
import operator
import uuid
from functools import reduce
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StructType,
    VariantType,
)

from modelkeel.functions.columns import ColumnOrName, as_column, let

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_END_SENTINEL = uuid.uuid4().hex[:12]


def parse_json(text: ColumnOrName) -> Column:
    """Parse text into a variant, returning null unless it is exactly one JSON value.

    For duplicate object keys, the last value is kept; see `allow_duplicate_keys`.
    """
    allow_duplicate_keys(SparkSession.active())
    # The parser ignores anything after the first value. To detect trailing content, wrap the text in
    # an array with a random sentinel, which is the second element only if the text is a single value.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )

    def unwrap_value(array: Column) -> Column:
        value = F.try_variant_get(array, "$[0]", "variant")
        return F.when(json_string(array, "$[1]") == _END_SENTINEL, value)

    return let(wrapped, unwrap_value)


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys, which JSON permits, unless the session explicitly disables them.

    Spark exposes this only as a session config, not as a per-expression option.
    """
    if spark.conf.get(_ALLOW_DUPLICATE_KEYS_CONF, None) is None:
        spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, True)


def might_contain_words(text: ColumnOrName, *words: str) -> Column:
    """Check whether any key or string in the JSON text could be one of the plain ASCII ``words``.

    This prefilter is much cheaper than parsing but allows false positives. Text with a Unicode
    escape that could encode an ASCII character always passes.
    """
    return reduce(
        operator.or_,
        (as_column(text).contains(substring) for substring in (*words, "\\u00")),
    )


def json_literal(value: Any) -> Column:
    """Convert a Python value to a variant literal."""
    return F.parse_json(F.lit(json.dumps(value)))


def key_path(key: str) -> str:
    """Build the JSON path for a top-level key, which may contain dots."""
    return f'$["{key}"]'


def json_string(document: ColumnOrName, path: str = "$") -> Column:
    """Extract the string at ``path``."""
    # Every JSON value can be cast to a string, but only a string can be cast to binary.
    return F.try_variant_get(document, path, "binary").cast("string")


def json_integer(document: ColumnOrName, path: str = "$") -> Column:
    """Extract the integer at ``path`` as a bigint."""
    value = F.try_variant_get(document, path, "variant")
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_number(document: ColumnOrName, path: str = "$") -> Column:
    """Extract the number at ``path`` as a double."""
    value = F.try_variant_get(document, path, "variant")
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("double")
    )


def json_boolean(document: ColumnOrName, path: str = "$") -> Column:
    """Extract the boolean at ``path``."""
    value = F.try_variant_get(document, path, "variant")
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def json_array(document: ColumnOrName, path: str = "$") -> Column:
    """Extract the array at ``path`` as an array of variants."""
    return F.try_variant_get(document, path, "array<variant>")


def json_object(document: ColumnOrName, path: str = "$") -> Column:
    """Extract the object at ``path`` as a map from key to variant."""
    return F.try_variant_get(document, path, "map<string,variant>")


def is_json_object(document: ColumnOrName, path: str = "$") -> Column:
    """Check whether the value at ``path`` is an object, without copying its fields."""
    return F.try_variant_get(document, path, "struct<_unused:int>").isNotNull()


def json_value(document: ColumnOrName, path: str, data_type: DataType) -> Column:
    """Extract the value at ``path`` as ``data_type``. Dates and times are parsed from strings."""
    if isinstance(data_type, StructType):
        nested = F.try_variant_get(document, path, "variant")
        return F.when(is_json_object(nested), F.struct(*json_fields(nested, data_type)))
    if isinstance(data_type, ArrayType):
        items = json_array(document, path)
        return F.transform(
            items, lambda item: json_value(item, "$", data_type.elementType)
        )
    if isinstance(data_type, MapType):
        entries = json_object(document, path)
        return F.transform_values(
            entries, lambda _, v: json_value(v, "$", data_type.valueType)
        )
    if isinstance(data_type, VariantType):
        return F.try_variant_get(document, path, "variant")
    if isinstance(data_type, BooleanType):
        return json_boolean(document, path)
    if isinstance(data_type, IntegralType):
        return json_integer(document, path).try_cast(data_type)
    if isinstance(data_type, NumericType):
        return json_number(document, path).try_cast(data_type)
    return json_string(document, path).try_cast(data_type)


def json_fields(document: ColumnOrName, schema: StructType) -> list[Column]:
    """Extract one column per field of ``schema`` from the top level of a JSON object."""
    return [
        json_value(document, key_path(field.name), field.dataType).alias(field.name)
        for field in schema
    ]

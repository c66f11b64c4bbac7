"""Extract values from parsed JSON (Spark's ``variant`` type) without type coercion.

A plain cast would turn ``"12"`` into 12 and ``1.5`` into 1. These functions instead return null for
a type mismatch at any nesting level, without affecting sibling fields.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tillhouse.functions.parsing import parse_text


def get_fields(value: Column, keys: Iterable[str]) -> Column:
    """Extract ``keys`` from a JSON object as a struct of variants, or null for a non-object.

    A missing key yields SQL null, whereas a JSON null is preserved as a variant value.
    """
    return value.try_cast(StructType([StructField(key, VariantType()) for key in keys]))


def get_field(value: Column, key: str) -> Column:
    """Extract the value of ``key`` from a JSON object."""
    return get_fields(value, [key]).getField(key)


def elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for a non-array."""
    return value.try_cast(ArrayType(VariantType()))


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object."""
    return get_fields(value, []).isNotNull()


def fields(raw_fields: Column, schema: StructType) -> list[Column]:
    """Convert a struct from :func:`get_fields` into one typed column per field of ``schema``."""
    return [
        cast_variant(raw_fields.getField(field.name), field.dataType).alias(field.name)
        for field in schema
    ]


def cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, returning null on a type mismatch or out-of-range value."""
    if isinstance(data_type, StructType):
        raw_fields = get_fields(value, data_type.names)
        return F.when(raw_fields.isNotNull(), F.struct(*fields(raw_fields, data_type)))
    if isinstance(data_type, ArrayType):
        return F.transform(
            elements(value), lambda item: cast_variant(item, data_type.elementType)
        )
    variant_type = F.schema_of_variant(value)
    if isinstance(data_type, BooleanType):
        return F.when(variant_type == "BOOLEAN", value.try_cast(data_type))
    if isinstance(data_type, IntegralType):
        return F.when(variant_type == "BIGINT", value.try_cast(data_type))
    if isinstance(data_type, NumericType):
        return F.when(
            variant_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), value.try_cast(data_type)
        )
    return F.when(
        variant_type == "STRING", parse_text(value.try_cast(StringType()), data_type)
    )

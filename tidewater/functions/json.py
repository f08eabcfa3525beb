"""Parsing of message payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

def _nulls(schema: T.StructType) -> Column:
    return F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def _untyped_text(kind: T.DataType) -> T.DataType:
    """The same type with VARIANT for text: read as text, numbers and objects would turn into their JSON."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _untyped_text(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_untyped_text(kind.elementType))
    return T.VariantType() if isinstance(kind, T.StringType) else kind


def _text_only(value: Column, kind: T.DataType) -> Column:
    """``value``, read by :func:`_untyped_text`, as ``kind``, with NULL for text fields that held anything but text."""
    if isinstance(kind, T.StructType):
        fields = F.struct(*[_text_only(value[f.name], f.dataType).alias(f.name) for f in kind.fields])
        return F.when(value.isNotNull(), fields)
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda item: _text_only(item, kind.elementType))
    if isinstance(kind, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
    return value


def _is_one_object(text: Column) -> Column:
    """Whether the text is one complete JSON object with nothing but white space around it.

    Spark's parsers stop behind the first value. Put into an array and into an object, the text must leave
    both with one entry: what closes the one too early is an error in the other.
    """
    begins = F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    field = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1
    return F.coalesce(begins & element & field, F.lit(False))


def with_parsed_columns(df: DataFrame, value: str, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus the fields of the JSON payload (UTF-8 bytes or text) in ``value``.

    Only one complete JSON object is parsed: anything else (truncated text, text behind the
    object, ``[...]``, a bare value) gives NULL in every field. Inside a valid object, a field that
    is absent, JSON null or of the wrong type (an event time given as text, a user id given as a
    number) is NULL while the others keep their values.

    All this happens in a projection below a generator (``inline``), so later
    filters on parsed fields cannot be pushed below it and repeat the parse.
    """
    text = F.col(value).cast("string")
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    staged = df.select(*keep, text.alias("__text"), F.from_json(text, _untyped_text(schema), strict).alias("__parsed"))
    fields = F.struct(*[_text_only(F.col("__parsed")[f.name], f.dataType).alias(f.name) for f in schema.fields])
    return staged.select(*keep, F.inline(F.array(F.when(_is_one_object(F.col("__text")), fields).otherwise(_nulls(schema)))))

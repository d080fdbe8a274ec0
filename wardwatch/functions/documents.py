"""Parsing of raw bytes as exactly one JSON object with a declared schema.

Two parsers give the same result. `parse` accepts any bytes. `extract_plain_values` is a much
cheaper fast path for *plain*, machine-generated documents: only the declared fields in the
declared order, one element per array, ASCII strings without escapes, and short unsigned integers.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_PLAIN_STRING = r'"([\]-~#-\[ !]*)"'
_PLAIN_NUMBER = r"(0|[1-9]\d{0,8})"

# Maps Spark type names to JSON type names for non-numeric scalars.
_NON_NUMERIC_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def json_object_schema(**fields: DataType) -> StructType:
    """Build the schema of a JSON object with the given fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def _with_variant_leaves(schema: DataType) -> DataType:
    if isinstance(schema, StructType):
        return json_object_schema(
            **{f.name: _with_variant_leaves(f.dataType) for f in schema}
        )
    if isinstance(schema, ArrayType):
        return ArrayType(_with_variant_leaves(schema.elementType))
    return VariantType() if isinstance(schema, StringType) else schema


def _with_text_leaves(value: Column, schema: DataType) -> Column:
    if isinstance(schema, StructType):
        fields = (
            _with_text_leaves(value[f.name], f.dataType).alias(f.name) for f in schema
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(schema, ArrayType):
        return F.transform(
            value, lambda element: _with_text_leaves(element, schema.elementType)
        )
    return (
        _scalar_or_null(value).try_cast("string")
        if isinstance(schema, StringType)
        else value
    )


def parse(raw: Column, schema: DataType) -> Column:
    """Parse `raw` with `schema`, or return null. A type mismatch nulls only the affected field.

    Spark's JSON readers stop after the first value and ignore trailing content. The text is
    therefore wrapped in an array ending in a sentinel, which is only reached if the text ends
    cleanly. The sentinel is a hash of the text, so the input cannot forge it.
    """

    def parse_with_sentinel(text: Column, sentinel: Column) -> Column:
        def extract_document(elements: Column) -> Column:
            has_sentinel = (
                _scalar_or_null(F.get(elements, 1)).try_cast("string") == sentinel
            )
            is_single_value = (F.size(elements) == 2) & has_sentinel
            document = F.when(
                is_single_value, elements[0].try_cast(_with_variant_leaves(schema))
            )
            return bind_once(document, lambda value: _with_text_leaves(value, schema))

        wrapped = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
        return bind_once(
            F.try_parse_json(wrapped).try_cast("array<variant>"), extract_document
        )

    text = F.try_validate_utf8(raw.cast("string"))
    return bind_once(
        F.md5(raw.cast("binary")), lambda sentinel: parse_with_sentinel(text, sentinel)
    )


def _build_plain_pattern(layout: DataType) -> str:
    if isinstance(layout, StructType):
        field_patterns = (
            f'"{field.name}": ?+{_build_plain_pattern(field.dataType)}'
            for field in layout
        )
        return r"\{" + ", ?+".join(field_patterns) + r"\}"
    if isinstance(layout, ArrayType):
        return rf"\[{_build_plain_pattern(layout.elementType)}\]"
    return _PLAIN_STRING if isinstance(layout, StringType) else _PLAIN_NUMBER


def _leaf_paths(schema: DataType, path: str = "") -> list[str]:
    if isinstance(schema, StructType):
        return [
            leaf for f in schema for leaf in _leaf_paths(f.dataType, f"{path}.{f.name}")
        ]
    return (
        _leaf_paths(schema.elementType, path)
        if isinstance(schema, ArrayType)
        else [path]
    )


def is_plain(raw: Column, layout: StructType) -> Column:
    """Check whether `raw` is a plain document matching `layout`."""
    return raw.cast("string").rlike(rf"\A{_build_plain_pattern(layout)}\z")


def extract_plain_values(raw: Column, layout: StructType, schema: StructType) -> Column:
    """Extract the leaf values of `schema`, a subset of `layout`, for `assemble_document`.

    Returns null unless `is_plain` holds. Values are delimited by quotes, which plain strings
    cannot contain. Any other message matches the pattern's second branch and leaves only the
    delimiters, so `schema` must include a numeric field to tell the two cases apart.
    """
    groups = [f"${_leaf_paths(layout).index(leaf) + 1}" for leaf in _leaf_paths(schema)]
    pattern = rf"(?s)\A(?:{_build_plain_pattern(layout)}\z|.*)"
    joined = F.regexp_replace(raw.cast("string"), pattern, '"'.join(groups))
    return F.split(F.nullif(joined, F.lit('"' * (len(groups) - 1))), '"')


def assemble_document(leaf_values: Column, schema: StructType) -> Column:
    """Build a struct from the output of `extract_plain_values`, casting numbers to int."""

    def build(data_type: DataType, values: Iterator[Column]) -> Column:
        if isinstance(data_type, StructType):
            return F.struct(
                *(
                    build(field.dataType, values).alias(field.name)
                    for field in data_type
                )
            )
        if isinstance(data_type, ArrayType):
            return F.array(build(data_type.elementType, values))
        return (
            next(values)
            if isinstance(data_type, StringType)
            else next(values).cast("int")
        )

    return build(
        schema, (leaf_values[index] for index in range(len(_leaf_paths(schema))))
    )


def _container_type(value: Column) -> Column:
    is_object = value.try_cast("map<string, variant>").isNotNull()
    return F.when(is_object, "object").when(
        value.try_cast("array<variant>").isNotNull(), "array"
    )


def _scalar_or_null(value: Column) -> Column:
    """Return the variant, or null if it is an object or array.

    Spark serializes those and infers their schemas recursively, so deep nesting overflows the stack.
    """
    return F.when(_container_type(value).isNull(), value)


def _scalar_type(value: Column) -> Column:
    return F.schema_of_variant(_scalar_or_null(value))


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    type_names = F.create_map(
        *(F.lit(name) for pair in _NON_NUMERIC_TYPES.items() for name in pair)
    )
    non_numeric_type = F.try_element_at(type_names, _scalar_type(value))
    return F.coalesce(_container_type(value), non_numeric_type, F.lit("number"))


def as_integer(value: Column) -> Column:
    """Cast a variant to int if it is a 32-bit integer literal; 110.0 and "110" return null."""
    return F.when(_scalar_type(value) == "BIGINT", value.try_cast("int"))


def as_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number, otherwise return null."""
    return F.when(
        ~_scalar_type(value).isin(list(_NON_NUMERIC_TYPES)), value.try_cast("double")
    )


def as_quoted_number(value: Column) -> Column:
    """Cast a variant to double if it is a decimal string, such as "145" or "-8.5"."""
    text = F.when(_scalar_type(value) == "STRING", value.try_cast("string"))
    return F.when(text.rlike(r"\A-?\d+(\.\d+)?\z"), value.try_cast("double"))

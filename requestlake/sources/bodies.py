"""Parse the `body` of a file or response: a JSON array with one object per record.

A body is *valid* if it consists of exactly one well-formed array of objects. Spark's JSON file
reader can't verify this: it returns the first records of a truncated file, treats a single object
as an array and ignores trailing text. Bodies are therefore parsed whole, with `from_json`.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    col,
    concat,
    element_at,
    explode,
    expr,
    forall,
    from_json,
    inline,
    isnotnull,
    lit,
    map_keys,
    posexplode_outer,
    regexp_replace,
    reverse,
    sha2,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from requestlake.functions.parsing import parse_flag
from requestlake.operators.ranking import count_by
from requestlake.schema import RECORD_SCHEMA

# Above this limit, field names are assumed to be data (such as IDs) and schema inference fails.
MAX_INFERRED_FIELDS = 1_000

_STANDARD_JSON_ONLY = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_CHARS_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"

# These patterns skip whole strings to match the next number or the next JSON-like string.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"\d-]++|"{_STRING_CHARS_PATTERN}")*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
)
_NEXT_JSON_LIKE_STRING_PATTERN = rf'\G((?:[^"]++|"(?![\[{{]|\\u00[57][bB]){_STRING_CHARS_PATTERN}")*+")({_STRING_CHARS_PATTERN}")'

# Type markers embedded in strings during parsing. They are random to avoid collisions with data.
_WAS_NUMBER = f"~{uuid4().hex[:16]}"
_WAS_STRING = f"~{uuid4().hex[:16]}"


def explode_records(bodies: DataFrame, schema: StructType = RECORD_SCHEMA) -> DataFrame:
    """Explode `body` into one row per `record` (a struct of `schema`) with a zero-based `index`.

    Missing fields are null and unknown fields are dropped. String fields keep any value as its
    JSON text; in other fields, values that can't be cast are null. A body without records yields
    one row with a null index, where `sound` distinguishes an empty array from a malformed body.
    """
    # Convert numbers to marked strings, or `38.3600` would be read as `38.36`. Most bodies have no
    # numbers, and searching from colons detects that faster because they are rarer than quotes.
    body = col("body")
    marked_body = regexp_replace(body, _NEXT_NUMBER_PATTERN, f'$1"{_WAS_NUMBER}$2"')
    needs_markers = body.rlike(r':(?!")(?<!\d:)\s*+[-\d\[]')
    if any(_is_nested(field.dataType) for field in schema):
        marked_body = regexp_replace(
            marked_body, _NEXT_JSON_LIKE_STRING_PATTERN, f"$1{_WAS_STRING}$2"
        )
        needs_markers = lit(True)

    has_markers = col("has_marks")
    raw_records = col("elements").cast(ArrayType(_to_positional_schema(schema)))
    text = when(has_markers, marked_body).otherwise(body)
    unmarked_records = transform(
        raw_records,
        lambda record: _convert_struct_fields(_strip_markers, record, schema),
    )
    records = posexplode_outer(
        when(has_markers, unmarked_records).otherwise(raw_records)
    )
    typed_record = _convert_struct_fields(_cast_value, col("record"), schema).cast(
        schema.toNullable()
    )
    passthrough_cols = [name for name in bodies.columns if name != "body"]
    return (
        _with_elements(
            bodies.withColumn("has_marks", needs_markers),
            text,
            _to_string_schema(schema),
        )
        .select(
            *passthrough_cols,
            isnotnull("elements").alias("sound"),
            "elements",
            "has_marks",
        )
        .select(*passthrough_cols, "sound", records.alias("index", "record"))
        .withColumn("record", typed_record)
    )


def parse_records(bodies: DataFrame, schema: StructType = RECORD_SCHEMA) -> DataFrame:
    """Parse `body` with `explode_records` and flatten each record into the columns of `schema`.

    Other columns of `bodies` whose names collide with a field are prefixed with an underscore.
    """
    field_names = {name.lower() for name in schema.names}
    passthrough_cols = [name for name in bodies.columns if name != "body"]
    aliased_cols = [
        col(name).alias("_" * (name.lower() in field_names) + name)
        for name in passthrough_cols
    ]
    return (
        explode_records(bodies, schema)
        .filter("index IS NOT NULL")
        .select(*aliased_cols, "record.*")
    )


def with_record_count(bodies: DataFrame) -> DataFrame:
    """Add a `records` column with each body's record count, or null if the body is malformed."""
    parsed = _with_elements(bodies, col("body"), StructType([]))
    return parsed.withColumn("records", array_size("elements").cast("long")).drop(
        "elements"
    )


def record_shapes(bodies: DataFrame) -> DataFrame:
    """Replace `body` with one row per distinct record shape, with its count in `records`.

    A shape's `members` list each `field` with its `json_type`. For duplicate keys in a record, the
    last value is used. Most records in a body share a shape, so few rows remain after grouping.
    """
    # Read as text, "7" and 7 are identical. Prefix every string with a marker to distinguish them.
    marked_body = regexp_replace("body", f'"({_STRING_CHARS_PATTERN})"', '"s$1"')
    parsed = _with_elements(bodies, marked_body, MapType(StringType(), StringType()))
    passthrough_cols = [name for name in bodies.columns if name != "body"]
    shapes = count_by(
        parsed.select(*passthrough_cols, explode("elements").alias("record")),
        *passthrough_cols,
        map_keys("record").alias("names"),
        expr("transform(map_values(record), value -> left(value, 1))").alias(
            "openings"
        ),
        name="records",
    )
    field_names = col("names")
    members = transform(
        array_distinct(field_names),
        lambda name: _infer_field_type(name, field_names, "openings"),
    )
    return shapes.select(*passthrough_cols, members.alias("members"), "records")


def infer_schema(bodies: DataFrame, nested: bool = False) -> StructType:
    """Infer a raw schema from valid bodies, typing boolean fields as such and the rest as strings.

    With `nested`, a field that is always an object becomes a StructType, and one that is always an
    array becomes an ArrayType. Each such field requires another pass over the bodies.
    """
    bodies = bodies.select("body")
    members = record_shapes(bodies).select(inline("members"))
    non_null_types = expr("collect_set(json_type) FILTER (WHERE json_type != 'null')")
    fields = (
        members.groupBy("field")
        .agg(non_null_types)
        .orderBy("field")
        .take(MAX_INFERRED_FIELDS + 1)
    )
    if len(fields) > MAX_INFERRED_FIELDS:
        raise ValueError(
            f"the records have over {MAX_INFERRED_FIELDS} fields; supply a schema"
        )

    def infer_data_type(name: str, json_types: list[str]) -> DataType:
        if not nested or json_types not in (["object"], ["array"]):
            return BooleanType() if json_types == ["boolean"] else StringType()
        values = parse_records(bodies, StructType().add(name, StringType())).toDF(
            "body"
        )
        if json_types == ["array"]:
            return ArrayType(infer_schema(values, nested) or StringType())
        return (
            infer_schema(values.selectExpr("'[' || body || ']' AS body"), nested)
            or StringType()
        )

    return StructType(
        [
            StructField(name, infer_data_type(name, json_types))
            for name, json_types in fields
        ]
    )


def _with_elements(
    bodies: DataFrame, text: Column, element_type: DataType
) -> DataFrame:
    """Add an `elements` column with each body's parsed objects, or null if it is malformed."""
    # The parser stops after the first value. To detect trailing text, wrap the body in an object
    # with a sentinel key it can't contain: its own hash. That key must be parsed second and last.
    with_sentinel = bodies.withColumn("seal", sha2("body", 256))
    wrapped = from_json(
        concat(lit('{"":'), text, lit(',"'), "seal", lit('":null}')),
        MapType(StringType(), ArrayType(element_type)),
        _STANDARD_JSON_ONLY,
    )
    # Exploding a single value keeps the optimizer from inlining `from_json` in downstream filters.
    parsed = with_sentinel.withColumn("wrapped", explode(array(wrapped)))
    is_fully_parsed = map_keys("wrapped") == array(lit(""), "seal")
    elements = try_element_at("wrapped", lit(""))
    valid_elements = when(is_fully_parsed & forall(elements, isnotnull), elements)
    return parsed.withColumn("elements", valid_elements).drop("wrapped", "seal")


def _to_string_schema(schema: StructType) -> StructType:
    return StructType([StructField(name, StringType()) for name in schema.names])


def _to_positional_schema(schema: StructType) -> StructType:
    """Name fields by position, since names may have special characters or differ only in case."""
    return StructType(
        [StructField(f"_{position}", StringType()) for position in range(len(schema))]
    )


def _is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, StructType | ArrayType)


def _convert_struct_fields(
    convert: Callable[[Column, DataType], Column],
    raw_struct: Column,
    schema: StructType,
) -> Column:
    positional_fields = zip(_to_positional_schema(schema).names, schema)
    return struct(
        *(
            convert(raw_struct[name], field.dataType).alias(name)
            for name, field in positional_fields
        )
    )


def _strip_markers(text: Column, wanted: DataType) -> Column:
    """Remove type markers from a value. Nested values keep them until their contents are parsed."""
    if _is_nested(wanted):
        return text
    return regexp_replace(text, f'{_WAS_STRING}|"?{_WAS_NUMBER}([^"]*)"?', "$1")


def _cast_value(text: Column, wanted: DataType) -> Column:
    def cast_child(marked_value: Column, data_type: DataType) -> Column:
        return _cast_value(_strip_markers(marked_value, data_type), data_type)

    if isinstance(wanted, StructType):
        raw_struct = from_json(text, _to_string_schema(wanted)).cast(
            _to_positional_schema(wanted)
        )
        return when(
            text.startswith("{"), _convert_struct_fields(cast_child, raw_struct, wanted)
        )
    if isinstance(wanted, ArrayType):
        items = when(text.startswith("["), from_json(text, ArrayType(StringType())))
        return transform(items, lambda item: cast_child(item, wanted.elementType))
    if wanted == BooleanType():
        return parse_flag(text)
    return text if wanted == StringType() else text.try_cast(wanted)


def _infer_field_type(
    marked_name: Column, field_names: Column, first_chars_col: str
) -> Column:
    """Return a field's name and JSON type, inferred from the first character of its last value."""
    position_from_end = array_position(reverse(field_names), marked_name).cast("int")
    first_char = element_at(first_chars_col, -position_from_end)
    json_type = (
        when(first_char == "s", "string")
        .when(first_char.isNull(), "null")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .otherwise("number")
    )
    return struct(
        substr(marked_name, lit(2)).alias("field"), json_type.alias("json_type")
    )

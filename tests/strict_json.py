"""Line-by-line reference JSON Lines parser, used to validate the Spark reader."""

import json

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)


def parse_line(line: str, schema: StructType) -> tuple | str:
    """Parse a line into a record, or return 'blank', 'malformed' or 'wrong_type'."""
    if not line.strip(" \t\r\n"):
        return "blank"
    try:
        # `int` raises on the constants NaN and Infinity, which are not valid JSON.
        document = json.loads(line, parse_constant=int)
    except ValueError:
        return "malformed"
    if not isinstance(document, dict):
        return "malformed"
    try:
        return tuple(
            _convert(document.get(field.name), field.dataType) for field in schema
        )
    except TypeError:
        return "wrong_type"


def _convert(value: object, data_type: DataType) -> object:
    value_type = type(value)
    if value is None:
        return None
    if data_type == StringType() and value_type in (str, int):
        return str(value)
    if data_type == LongType() and value_type is int and -(2**63) <= value < 2**63:
        return value
    if data_type == DoubleType() and value_type in (int, float):
        return float(value)
    if isinstance(data_type, ArrayType) and value_type is list:
        return [_convert(element, data_type.elementType) for element in value]
    if data_type.typeName() == "map" and value_type is dict:
        return {key: _serialize_entry(entry) for key, entry in value.items()}
    raise TypeError(data_type)


def _serialize_entry(entry: object) -> str | None:
    if entry is None or isinstance(entry, str):
        return entry
    return json.dumps(entry, separators=(",", ":"))

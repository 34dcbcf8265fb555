"""JSON Lines reader with schema validation that rejects invalid lines instead of coercing them.

A line is rejected as `malformed` unless it is exactly one JSON object, and as `wrong_type` if a
declared field has a non-null value of another type. String fields also accept integers. Unknown
fields are ignored, duplicate fields keep their last value, and blank lines are skipped.

Spark's JSON reader is more lenient: it ignores trailing text after an object and coerces any value
into a string field. Parsing therefore has two stages: a single-parse fast path that accepts nearly
all lines, and a slow path that validates the remainder field by field.
"""

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from offerlens.errors import DataQualityError
from offerlens.functions.cleaning import evaluate_once
from offerlens.operators.skew import Transform
from offerlens.sources.files import overwrite_dataset
from offerlens.sources.scratch import materialize

MALFORMED = "malformed"
WRONG_TYPE = "wrong_type"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NON_STRING_JSON_PATTERN = r'\A(?:[\[{"]|(?:true|false|-?[0-9]++[.eE][0-9eE+-]*+)\z)'

logger = logging.getLogger(__name__)


def read_jsonl(
    spark: SparkSession,
    path: str,
    schema: StructType,
    strict: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Read the valid records from JSON Lines files and log the number of rejected lines.

    Rejected lines are written to the `quarantine` folder, if given. If `strict` is set and any
    line was rejected, `DataQualityError` is raised after that write.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )
    valid_df, rejected_df = parse_lines(lines_df, schema)
    if quarantine:
        overwrite_dataset(rejected_df, quarantine)
    if rejected_count := rejected_df.count():
        if strict:
            raise DataQualityError(f"Rejected {rejected_count} lines of {path}")
        logger.warning("Rejected %d lines of %s", rejected_count, path)
    return valid_df.select("record.*")


def parse_lines(
    lines_df: DataFrame, schema: StructType, clean_fn: Transform | None = None
) -> tuple[DataFrame, DataFrame]:
    """Parse JSON lines and return the valid rows and the rejected rows.

    Valid rows have a `record` column in place of `line`; rejected rows are as returned by
    `get_rejected_lines`. Both are backed by materialized data, so downstream actions do not
    reparse the lines. `clean_fn` transforms the record fields before materialization. It must be
    a row-wise transform that passes other columns through.
    """

    def clean_and_materialize(df: DataFrame) -> DataFrame:
        return materialize(_clean_records(df, clean_fn) if clean_fn else df)

    fast_path_df = clean_and_materialize(_parse_fast_path(lines_df, schema))
    slow_path_df = clean_and_materialize(_parse_slow_path(fast_path_df, schema))
    records_df = fast_path_df.drop("line").unionByName(
        slow_path_df.drop("line", "reason")
    )
    rejected_df = slow_path_df.filter(F.col("reason").isNotNull()).drop("record")
    return records_df.filter(F.col("record").isNotNull()), rejected_df


def get_rejected_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the rows whose `line` fails validation, with a `reason` column added."""
    slow_path_df = _parse_slow_path(_parse_fast_path(lines_df, schema), schema)
    return slow_path_df.filter(F.col("reason").isNotNull()).drop("record")


def _clean_records(df: DataFrame, clean_fn: Transform) -> DataFrame:
    """Apply `clean_fn` to the fields of each `record`. Null records stay null."""
    cleaned_df = clean_fn(df.select(F.struct(*df.columns).alias("_row"), "record.*"))
    record = F.when(
        F.isnotnull("_row.record"), F.struct(*cleaned_df.drop("_row").columns)
    )
    other_cols = [
        F.col("_row")[name].alias(name) for name in df.columns if name != "record"
    ]
    return cleaned_df.select(*other_cols, record.alias("record"))


def _parse_fast_path(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse unambiguously valid lines into `record`, keeping `line` only for the slow path."""
    parsed_df = _parse_single_object(
        lines_df.filter(F.col("line").rlike(r"[^ \t\r\n]")), schema
    )
    is_valid = F.col("_read").isNotNull()
    for field in schema:
        is_valid &= ~_needs_validation(
            F.col("_read")[field.name], field.dataType
        ).eqNullSafe(True)
    records_df = parsed_df.withColumn(
        "record", evaluate_once(F.when(is_valid, F.col("_read")))
    ).drop("_read")
    return records_df.withColumn(
        "line", F.when(F.col("record").isNull(), F.col("line"))
    )


def _parse_slow_path(fast_path_df: DataFrame, schema: StructType) -> DataFrame:
    """Validate the remaining lines by field text and JSON type, setting `record` or `reason`."""
    lines_df = fast_path_df.filter(F.col("line").isNotNull()).drop("record")
    text_schema = StructType([StructField(name, StringType()) for name in schema.names])
    node_schema = StructType(
        [StructField(f.name, _get_parse_type(f.dataType)) for f in schema]
    )
    nodes = F.from_json("line", node_schema, _STRICT_JSON_OPTIONS)
    parsed_df = _parse_single_object(lines_df, text_schema).withColumn(
        "_nodes", evaluate_once(nodes)
    )

    is_well_formed = F.col("_read").isNotNull()
    is_valid, typed_cols = is_well_formed, []
    for field in schema:
        text = F.col("_read")[field.name]
        node = F.col("_nodes")[field.name]
        is_valid &= _matches_type(text, node, field.dataType)
        typed_cols.append(
            _cast_to_declared_type(text, node, field.dataType).alias(field.name)
        )
    reason = (
        F.when(is_valid, None).when(is_well_formed, WRONG_TYPE).otherwise(MALFORMED)
    )
    record = F.when(is_valid, F.struct(*typed_cols))
    return parsed_df.select(
        *lines_df.columns, reason.alias("reason"), record.alias("record")
    )


def _parse_single_object(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse `line` into `_read`, which is null unless exactly one object parses without error."""
    # Wrap the line in an array, followed by a sentinel object. The sentinel only parses as the
    # second element if the line is one complete JSON value with no trailing content.
    sentinel_key = f"_{uuid.uuid4().hex[:10]}"
    wrapped_json = F.concat(
        F.lit('{"pair":['), "line", F.lit(f',{{"{sentinel_key}":1}}]}}')
    )
    element_schema = StructType([*schema, StructField(sentinel_key, LongType())])
    wrapper_schema = (
        StructType().add("pair", ArrayType(element_schema)).add("error", StringType())
    )
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"}
    parsed_df = lines_df.withColumn(
        "_frame", evaluate_once(F.from_json(wrapped_json, wrapper_schema, options))
    )
    payload = F.get("_frame.pair", 0)
    sentinel = F.get("_frame.pair", 1)
    is_single_object = (
        F.col("_frame.error").isNull()
        & payload.isNotNull()
        & sentinel[sentinel_key].isNotNull()
    )
    record = F.struct(*[payload[name].alias(name) for name in schema.names])
    return parsed_df.withColumn(
        "_read", evaluate_once(F.when(is_single_object, record))
    ).drop("_frame")


def _needs_validation(value: Column, data_type: DataType) -> Column:
    """Check whether a leniently parsed value could have a type mismatch or duplicate map keys."""
    match data_type:
        case StringType():
            return value.rlike(_NON_STRING_JSON_PATTERN)
        case ArrayType():
            return F.exists(
                value, lambda element: _needs_validation(element, data_type.elementType)
            )
        case MapType():
            entry_count = F.size(value)
            return (entry_count > 1) & (
                F.size(F.array_distinct(F.map_keys(value))) < entry_count
            )
        case _:
            return F.lit(False)


def _get_parse_type(data_type: DataType) -> DataType:
    """Return the Spark type to parse a field as so that its original JSON type is preserved."""
    if isinstance(data_type, MapType):
        return data_type
    return (
        ArrayType(VariantType()) if isinstance(data_type, ArrayType) else VariantType()
    )


def _matches_type(text: Column, node: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType():
            is_match = (F.schema_of_variant(node) == "STRING") | text.rlike(
                r"\A-?[0-9]+\z"
            )
        case LongType():
            is_match = F.schema_of_variant(node) == "BIGINT"
        case DoubleType():
            is_match = F.schema_of_variant(node).rlike("^(BIGINT|DECIMAL|DOUBLE)")
        case ArrayType(elementType=StringType() as element_type):
            element_matches = F.zip_with(
                F.from_json(text, data_type),
                node,
                lambda t, n: _matches_type(t, n, element_type),
            )
            is_match = text.startswith("[") & F.forall(element_matches, lambda x: x)
        case MapType(keyType=StringType(), valueType=StringType()):
            is_match = text.startswith("{") & node.isNotNull()
        case _:
            raise TypeError(
                f"JSON Lines fields cannot be declared as {data_type.simpleString()}"
            )
    return text.isNull() | is_match


def _cast_to_declared_type(text: Column, node: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType():
            return text
        case ArrayType():
            return F.from_json(text, data_type)
        case MapType():
            return _deduplicate_map_keys(node)
        case _:
            return node.try_cast(data_type)


def _deduplicate_map_keys(map_col: Column) -> Column:
    """Remove the duplicate keys that `from_json` leaves in a map, keeping each key's last value."""
    reversed_keys = F.reverse(F.map_keys(map_col))
    last_entries = F.filter(
        F.reverse(F.map_entries(map_col)),
        lambda entry, index: F.array_position(reversed_keys, entry["key"]) == index + 1,
    )
    return F.map_from_entries(F.reverse(last_entries))

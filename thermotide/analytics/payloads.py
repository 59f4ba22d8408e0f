"""Schema inference and drift detection for raw payloads, regardless of the declared envelope.

Every payload is scanned only to get its shape: the schema string from `schema_of_variant`. Shapes
have low cardinality and are counted before the shuffle; only then is each one parsed into fields.
"""

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from thermotide.functions.envelope import (
    STRICT_JSON_OPTIONS,
    json_elements,
    json_element_texts,
)
from thermotide.functions.shipping import runs_in_tasks
from thermotide.functions.time import utc_day
from thermotide.schemas import ENVELOPE_SCHEMA, OFFSET_KEY
from thermotide.scratch import materialize

CORRUPT_RECORD = "corrupt_record"
WHOLE_RECORD = "whole_record"
MAX_COLUMNS = 1000

_SPARK_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "array": ArrayType(StringType()),
}
_SCHEMA_TOKEN_PATTERN = re.compile(r"(?:(?:`((?:[^`]|``)*)`|(\w+)): )?([A-Z]+)(<)?|>")

Path = tuple[str, ...]


@runs_in_tasks
def _parse_schema_fields(shape: str) -> list[dict]:
    """Parse paths and types from text like 'OBJECT<a: OBJECT<b: BIGINT>>'. Arrays are leaves."""
    fields, parents = [], []
    for token in _SCHEMA_TOKEN_PATTERN.finditer(shape):
        quoted_name, unquoted_name, type_name, open_bracket = token.groups()
        name = unquoted_name if quoted_name is None else quoted_name.replace("``", "`")
        if type_name is None:
            parents.pop()
        elif name is not None and None not in parents[1:]:
            fields.append({"path": [*parents[1:], name], "kind": type_name.lower()})
        if open_bracket:
            parents.append(name)
    return fields


def _fields(shape: str) -> Column:
    @F.pandas_udf("array<struct<path: array<string>, kind: string>>")
    def parse_schemas(schemas: pd.Series) -> pd.Series:
        return schemas.map(_parse_schema_fields)

    return parse_schemas(shape)


def schema_drift(messages: DataFrame) -> DataFrame:
    """List the fields and JSON types seen per topic and day, flagging the new ones."""
    payload_schema = F.schema_of_variant(
        F.try_parse_json(F.col("msg_value").cast("string"))
    )
    explode_fields_expr = """inline(array_distinct(transform(fields, field -> (
        array_join(field.path, '.') AS field_path,
        CASE WHEN field.kind IN ('bigint', 'decimal', 'double') THEN 'number'
             WHEN field.kind = 'void' THEN 'null'
             ELSE field.kind END AS json_type))))"""
    is_new = F.expr("day = min(day) OVER (PARTITION BY topic, field_path, json_type)")
    return (
        messages.groupBy(
            "topic",
            utc_day("msg_time").alias("day"),
            F.coalesce(payload_schema, F.lit("")).alias("shape"),
        )
        .agg(F.count("*").alias("messages"), F.min("msg_time").alias("first_seen_at"))
        .withColumn("fields", _fields("shape"))
        .selectExpr("*", explode_fields_expr)
        .groupBy("topic", "day", "field_path", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen_at").alias("first_seen_at"),
        )
        .withColumn("is_new", is_new)
    )


def infer_fields(messages: DataFrame) -> DataFrame:
    """Infer a merged payload schema, as one row per field: `path`, `field_type` and `value_count`.

    Each object in a top-level array is a separate record. Integers widen to doubles, and any other
    type conflict falls back to string, which drops that field's nested fields from the schema.
    """
    field_type_expr = """
        CASE WHEN size(kinds) = 1 AND kinds[0] IN ('bigint', 'boolean', 'array') THEN kinds[0]
             WHEN kinds = array('object') THEN 'struct'
             WHEN size(kinds) > 0 AND forall(kinds, kind -> kind IN ('bigint', 'decimal', 'double'))
                 THEN 'double'
             ELSE 'string' END AS field_type"""
    observed_fields = (
        messages.select(F.explode(json_elements("msg_value")).alias("record"))
        .where("record IS NOT NULL")
        .groupBy(F.schema_of_variant("record").alias("shape"))
        .count()
        .select("count", F.inline(_fields("shape")))
        .groupBy("path")
        .agg(
            F.expr("collect_set(nullif(kind, 'void')) AS kinds"),
            F.expr("sum(IF(kind = 'void', 0, count)) AS value_count"),
        )
        .selectExpr("path", field_type_expr, "value_count")
    )
    observed_fields = materialize(observed_fields, "fields")
    leaf_paths = observed_fields.where("field_type != 'struct'").selectExpr(
        "path AS ancestor"
    )
    ancestor_paths = observed_fields.selectExpr(
        "path", "explode(transform(path, (_, i) -> slice(path, 1, i))) ancestor"
    )
    return observed_fields.join(
        ancestor_paths.join(leaf_paths, "ancestor", "semi"), "path", "anti"
    )


def add_declared_types(fields: DataFrame) -> DataFrame:
    """Add each inferred field's `declared_type` from the envelope schema, or null if undeclared."""
    declared_type = F.lit(None).cast("string")
    for path, data_type in _walk_fields(ENVELOPE_SCHEMA):
        type_name = (
            "struct" if isinstance(data_type, StructType) else data_type.simpleString()
        )
        declared_type = F.when(F.col("path") == F.lit(list(path)), type_name).otherwise(
            declared_type
        )
    return fields.select(
        F.array_join("path", ".").alias("field_path"),
        "field_type",
        "value_count",
        declared_type.alias("declared_type"),
    )


def build_inferred_table(
    messages: DataFrame, fields: DataFrame, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Parse all records into a flat table using the inferred `fields`.

    Table width is capped because a single payload can add any number of fields. If there are more
    than `max_columns`, only the most frequent get a column, and `whole_record` holds each record's
    JSON so that the rest can be read with `variant_get` or `get_json_object`.
    """
    # A field is never more frequent than its parent, so parents sort first.
    ranked = fields.orderBy(F.desc("value_count"), F.size("path"), "path")
    top_fields = ranked.select("path", "field_type").take(max_columns + 1)
    return parse_records(
        messages, _build_schema(top_fields[:max_columns]), len(top_fields) > max_columns
    )


def _build_schema(rows: list[Row]) -> StructType:
    children: dict[Path, list[tuple[str, str]]] = {}
    for path, field_type in sorted(rows):
        children.setdefault(tuple(path[:-1]), []).append((path[-1], field_type))

    def build_struct(parent: Path) -> StructType:
        struct = StructType()
        for name, field_type in children.get(parent, []):
            path = (*parent, name)
            leaf_type = _SPARK_TYPES.get(field_type, StringType())
            struct.add(name, build_struct(path) if path in children else leaf_type)
        return struct

    return build_struct(())


def parse_records(
    messages: DataFrame, schema: StructType, include_raw: bool = False
) -> DataFrame:
    """Parse each record into a row with a column per `schema` leaf, e.g. `data_location_latitude`.

    Records that are not JSON objects keep their raw text in `corrupt_record`. With `include_raw`,
    all other records keep theirs in `whole_record`.
    """
    corrupt_field = _reserve_column_name(
        "unparsed", {name.lower() for name in schema.names}
    )
    parse_schema = StructType(list(schema)).add(corrupt_field, StringType())
    parsed = F.from_json(
        "text",
        parse_schema,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": corrupt_field},
    )

    # JSON keys are case-sensitive but Spark column names are not, so select fields by position.
    positional_schema = _rename_fields_by_position(parse_schema)
    used_names = {*OFFSET_KEY, "element_index", CORRUPT_RECORD, WHOLE_RECORD}
    columns = [
        F.col(".".join(["record", *positional_path])).alias(
            _reserve_column_name("_".join(path), used_names)
        )
        for (path, data_type), (positional_path, _) in zip(
            _walk_fields(schema), _walk_fields(positional_schema)
        )
        if not isinstance(data_type, StructType)
    ]
    is_corrupt = (
        F.col("record").isNull()
        | F.col("record")[positional_schema.names[-1]].isNotNull()
    )
    if include_raw:
        columns.append(
            F.when(~is_corrupt, F.make_valid_utf8("text")).alias(WHOLE_RECORD)
        )
    return (
        messages.select(*OFFSET_KEY, F.posexplode(json_element_texts("msg_value")))
        .toDF(*OFFSET_KEY, "element_index", "text")
        .withColumn("record", parsed.cast(positional_schema))
        .select(
            *OFFSET_KEY,
            "element_index",
            *columns,
            F.when(is_corrupt, F.make_valid_utf8("text")).alias(CORRUPT_RECORD),
        )
    )


def _walk_fields(
    struct: StructType, parent: Path = ()
) -> Iterator[tuple[Path, object]]:
    for field in struct:
        yield (*parent, field.name), field.dataType
        if isinstance(field.dataType, StructType):
            yield from _walk_fields(field.dataType, (*parent, field.name))


def _rename_fields_by_position(struct: StructType) -> StructType:
    renamed = StructType()
    for position, field in enumerate(struct):
        is_struct = isinstance(field.dataType, StructType)
        renamed.add(
            f"f{position}",
            _rename_fields_by_position(field.dataType) if is_struct else field.dataType,
        )
    return renamed


def _reserve_column_name(name: str, used_names: set[str]) -> str:
    """Sanitize `name` into a unique column name and record it in `used_names`."""
    name = re.sub(r"\W", "_", name) or "_"
    while name.lower() in used_names:
        name += "_"
    used_names.add(name.lower())
    return name

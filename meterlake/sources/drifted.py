"""Read Parquet files with schema drift as a single table.

A writer that infers a schema on each flush produces such files. Spark's Parquet reader can fill in
missing columns, but it fails when a column is a string in one file and numeric in another. Instead,
tasks read only the footers, the files are grouped by schema, and Spark scans each group separately.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    create_map,
    lit,
    map_keys,
    nullif,
    regexp_extract,
    replace,
    struct,
    to_json,
    try_url_decode,
    when,
)
from pyspark.sql.types import (
    AtomicType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from meterlake.functions import json_values
from meterlake.functions.times import arrival_partition_columns, to_utc
from meterlake.operators.encoding import non_null_map
from meterlake.operators.events import Events
from meterlake.operators.validation import extract_known_flags, extract_extra_flags
from meterlake.schemas import (
    ARRIVAL_FIELDS,
    BRONZE_SCHEMAS,
    EVENT_SCHEMAS,
    PROMPTS,
    RESPONSES,
    Schema,
    to_ddl,
)
from meterlake.sources import files
from meterlake.sources.tables import create_empty_df, read_paths


def read_with_schema_drift(spark: SparkSession, root: str, schema: Schema) -> DataFrame:
    """Read all files under ``root`` and conform them to a schema of scalars and structs.

    A column missing from a file is taken from a ``name=value`` partition directory in its path, or
    is null otherwise. Values that fail to cast become null and are counted in an added
    ``unconverted`` column. No rows are dropped.
    """
    target_schema = StructType.fromDDL(to_ddl(schema))

    def conform(df: DataFrame) -> DataFrame:
        columns, cast_failures = [], []
        for field in target_schema:
            if field.name in df.columns:
                source = _quoted_column(field.name), df.schema[field.name].dataType
            else:
                source = _partition_value(field.name), StringType()
            columns.append(
                _convert(*source, field.dataType, cast_failures).alias(field.name)
            )
        failure_count = sum((failed.cast("int") for failed in cast_failures), lit(0))
        return df.select(*columns, failure_count.alias("unconverted"))

    return _read_each_schema(spark, root, conform, {**schema, "unconverted": "int"})


def read_events_with_schema_drift(spark: SparkSession, root: str) -> Events:
    """Read an external writer's ``prompts`` and ``responses`` directories into the Bronze schemas.

    Undeclared columns go to ``extra`` and unknown flags to ``extra_flags``, as JSON. A declared
    field that fails to cast becomes null, and its raw value is kept in ``extra`` under its name.
    Partitions may be named ``date`` and ``hour``, or ``arrival_date`` and ``arrival_hour``; without
    them, arrival time falls back to the file's modification time. ``responses`` may not exist yet.
    """

    def read_events(kind: str) -> DataFrame:
        if kind == RESPONSES and not files.exists(spark, f"{root}/{kind}"):
            return create_empty_df(spark, BRONZE_SCHEMAS[kind])
        return _read_each_schema(
            spark,
            f"{root}/{kind}",
            lambda df: _conform_to_bronze(df, kind),
            BRONZE_SCHEMAS[kind],
        )

    return Events(read_events(PROMPTS), read_events(RESPONSES))


def unconverted_fields(kind: str) -> Column:
    """Return the names of a stored event's declared fields that failed to cast on import."""
    return array_intersect(map_keys("extra"), lit(list(EVENT_SCHEMAS[kind])))


def _read_each_schema(
    spark: SparkSession,
    root: str,
    conform: Callable[[DataFrame], DataFrame],
    schema: Schema,
) -> DataFrame:
    """Union one native scan per schema under ``root``. Only paths are collected to the driver."""
    resolve_path = files.make_arrow_path_resolver(spark, root)

    def read_footers(batches):
        import pyarrow as pa
        import pyarrow.parquet as pq

        for batch in batches:
            locations = map(resolve_path, batch["path"].to_pylist())
            file_schemas = (
                pq.read_schema(path, filesystem=file_system)
                for file_system, path in locations
            )
            fingerprints = [str(sorted(map(str, fields))) for fields in file_schemas]
            yield batch.append_column("layout", pa.array(fingerprints, pa.string()))

    reader = spark.read.format("binaryFile")
    reader = reader.options(recursiveFileLookup="true", pathGlobFilter="*.parquet")
    paths_df = reader.load(_escape_globs([root])).select("path")
    footers_df = paths_df.mapInArrow(read_footers, "path string, layout string")
    groups = (
        footers_df.groupBy("layout").agg(collect_list("path").alias("paths")).collect()
    )
    scans = (conform(read_paths(spark, _escape_globs(group.paths))) for group in groups)
    return reduce(DataFrame.union, scans, create_empty_df(spark, schema))


def _escape_globs(paths: Sequence[str]) -> list[str]:
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


def _conform_to_bronze(df: DataFrame, kind: str) -> DataFrame:
    source_types = {field.name: field.dataType for field in df.schema}
    target_schema = StructType.fromDDL(
        to_ddl({**EVENT_SCHEMAS[kind], **ARRIVAL_FIELDS})
    )
    columns, extra = {}, {}
    for name, source_type in source_types.items():
        raw_json = json_values.json_text(_quoted_column(name))
        if name == "flags" and name in target_schema.names:
            if isinstance(source_type, (StructType, MapType)):
                members = json_values.as_members(
                    json_values.mark_strings(to_json(name))
                )
                columns[name] = extract_known_flags(members)
                columns["extra_flags"] = extract_extra_flags(members, columns[name])
            else:
                extra[name] = raw_json
        elif name in target_schema.names:
            columns[name] = _convert(
                _quoted_column(name),
                source_type,
                target_schema[name].dataType,
                cast_failures := [],
            )
            extra.update({name: when(failed, raw_json) for failed in cast_failures})
        else:
            extra[name] = raw_json

    mtime_partitions = arrival_partition_columns(
        to_utc(col("_metadata.file_modification_time"))
    )
    for name, dtype in ARRIVAL_FIELDS.items():
        path_value = _partition_value(name, name.removeprefix("arrival_")).try_cast(
            dtype
        )
        columns[name] = coalesce(
            columns.get(name, path_value), path_value, mtime_partitions[name]
        )
    columns = {"extra": non_null_map(extra), "extra_flags": create_map(), **columns}
    return df.select(
        *(
            columns.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in BRONZE_SCHEMAS[kind].items()
        )
    )


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def _partition_value(*names: str) -> Column:
    """Extract the value of the last ``name=value`` directory in a row's path, for any of ``names``."""
    # Without the anchor, the regex is retried from every character of a non-matching path.
    pattern = rf"^.*/(?:{'|'.join(map(re.escape, names))})=([^/]*)/"
    encoded = regexp_extract("_metadata.file_path", pattern, 1)
    return nullif(try_url_decode(replace(encoded, lit("+"), lit("%2B"))), lit(""))


def _convert(
    value: Column,
    source_type: DataType,
    target_type: DataType,
    cast_failures: list[Column],
) -> Column:
    """Cast a value leniently, accepting booleans as numbers and values like ``500.0`` as integers.

    For each field whose cast can fail, appends a boolean failure column to ``cast_failures``.
    """
    if source_type == target_type:
        return value
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        members = {field.name: lit(None).cast(field.dataType) for field in target_type}
        for name in members.keys() & source_type.names:
            members[name] = _convert(
                value[name],
                source_type[name].dataType,
                target_type[name].dataType,
                cast_failures,
            )
        aliased = (member.alias(name) for name, member in members.items())
        return when(value.isNotNull(), struct(*aliased))

    candidates = [lit(None).cast(target_type)]
    if isinstance(source_type, AtomicType) and isinstance(target_type, AtomicType):
        text = value.cast("string")
        candidates.append(text.try_cast(target_type))
        if isinstance(target_type, IntegralType):
            number = text.try_cast("decimal(38, 18)")
            candidates.append(when(number % 1 == 0, number.try_cast(target_type)))
        if isinstance(target_type, NumericType):
            candidates.append(
                when(text.isin("true", "false"), (text == "true").cast(target_type))
            )
    cast_failures.append(value.isNotNull() & coalesce(*candidates).isNull())
    return coalesce(*candidates)

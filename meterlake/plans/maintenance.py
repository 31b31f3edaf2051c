"""Bronze maintenance: backfilling archives, compacting small files and scrubbing leaked PII."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, pmod, size, xxhash64

from meterlake.operators.encoding import as_bronze
from meterlake.operators.events import Events, get_flagged_ids
from meterlake.operators.matching import bloom_semi_join
from meterlake.schemas import PROMPTS, RESPONSES, to_ddl
from meterlake.session import session_settings
from meterlake.sources.drifted import read_events_with_schema_drift, unconverted_fields
from meterlake.sources.lake import Lake
from meterlake.sources.tables import (
    FILE_NO,
    PartitionKey,
    PartitionedTable,
    create_empty_df,
    write_concurrently,
)
from meterlake.sources.workspace import scratch

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 2**20

_FILE_LISTING_SCHEMA = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}


def backfill(lake: Lake, archived: Events) -> None:
    """Append archived events to Bronze under their original arrival date and hour."""
    prompts, responses = as_bronze(archived)
    write_concurrently(
        lake.spark,
        lambda: lake.prompts.append(prompts),
        lambda: lake.responses.append(responses),
    )


def migrate(lake: Lake, source_root: str) -> int:
    """Import Bronze data from another writer, allowing for schema drift between files.

    Returns the number of values that failed type conversion. Their rows are kept, with the values
    preserved in ``extra``. Column names are case-sensitive, like the original JSON keys.
    """
    with session_settings(lake.spark, {"spark.sql.caseSensitive": "true"}):
        events = read_events_with_schema_drift(lake.spark, source_root)
        backfill(lake, events)
        return sum(
            rows.agg(F.sum(size(unconverted_fields(kind)))).first()[0] or 0
            for kind, rows in zip((PROMPTS, RESPONSES), events)
        )


def get_partition_sizes(table: PartitionedTable) -> DataFrame:
    """Return the number of data ``files`` and their ``bytes`` per partition. No file is opened."""
    partition_schema = {name: table.schema[name] for name in table.folder_columns}
    listing_schema = {**_FILE_LISTING_SCHEMA, **partition_schema}
    if table.stored_days():
        data_files = (
            table.spark.read.format("binaryFile")
            .schema(to_ddl(listing_schema))
            .load(table.path)
        )
    else:
        data_files = create_empty_df(table.spark, listing_schema)
    size_aggs = count("*").alias("files"), F.sum("length").alias("bytes")
    return data_files.groupBy(*partition_schema).agg(*size_aggs)


def compact(
    table: PartitionedTable,
    before: date = date.max,
    target_bytes: int = TARGET_FILE_BYTES,
) -> int:
    """Compact partitions with too many files for their size and return the number rewritten.

    Rows and partitioning are preserved, even if a run is interrupted and retried. A large partition
    is written by one task per output file. While ingest is running, ``before`` must exclude the
    days it is still writing to.
    """
    table.finish_rewrites()
    fragmented = (
        get_partition_sizes(table)
        .where(col(table.folder_columns[0]) < before.isoformat())
        .withColumn("wanted_files", ceil(col("bytes") / target_bytes))
        .where("files > wanted_files")
        .select(*table.folder_columns, "wanted_files")
    )
    hash_columns = [
        name for name, dtype in table.schema.items() if not dtype.startswith("map")
    ]
    with scratch(table.spark) as stage:
        fragmented = stage(fragmented)
        partitions = table.folders_of(fragmented)
        rows = table.read_folders(partitions).join(
            fragmented, list(table.folder_columns), "left"
        )
        file_no = pmod(xxhash64(*hash_columns), "wanted_files")
        table.rewrite_folders(
            rows.select(*table.schema, file_no.alias(FILE_NO)), partitions
        )
    return len(partitions)


def scrub_leaked_pii(
    prompts: PartitionedTable, responses: DataFrame, before: date = date.max
) -> int:
    """Clear the text of each stored prompt whose call was flagged as leaking PII.

    Only partitions that still contain such text are rewritten, and their count is returned. Text is
    read only in partitions with a flagged id, so a routine run given just the recent ``responses``
    skips most of Bronze. ``before`` has the same meaning as in ``compact``.
    """
    prompts.finish_rewrites()
    with scratch(prompts.spark) as stage:
        flagged_ids = stage(get_flagged_ids(responses, "pii_leak"))

        def find_flagged_partitions(rows: DataFrame) -> set[PartitionKey]:
            candidates = bloom_semi_join(rows, flagged_ids, ["prompt_id"])
            return prompts.folders_of(
                candidates.join(flagged_ids, "prompt_id", "left_semi")
            )

        partitions = find_flagged_partitions(
            prompts.read().where(f"arrival_date < DATE'{before}'")
        )
        partitions = find_flagged_partitions(
            prompts.read_folders(partitions).where("prompt != ''")
        )
        scrubbed = (
            prompts.read_folders(partitions)
            .join(flagged_ids.withColumn("blank", lit("")), "prompt_id", "left")
            .withColumn("prompt", coalesce("blank", "prompt"))
        )
        prompts.rewrite_folders(scrubbed.drop("blank"), partitions)
    for path in prompts.leftovers():
        log.warning(
            "A stopped run left a copy of prompts in %s. It may hold leaked texts.",
            path,
        )
    return len(partitions)

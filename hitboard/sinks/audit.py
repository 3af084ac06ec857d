"""Run data quality checks on parsed entries before ranking, and publish only the days that pass.

A single write populates three tables, so every entry ends up in exactly one of them:

    <path>/kind=published/day_folder=20240301/    valid entries from days that pass
    <path>/kind=held/day_folder=20240302/         valid entries from days that fail
    <path>/kind=quarantine/day_folder=20240301/   all other entries

Each row keeps its original columns, plus its audit ``outcome`` and whether its day ``passed``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, expr, lit, when
from pyspark.sql.types import StructType

from hitboard.functions.clock import day_key
from hitboard.functions.traffic import day_partition, all_not_null
from hitboard.operators.joins import lookup_join
from hitboard.sinks.replacing import replacing
from hitboard.workspace import materialize, scratch_block

OUTCOMES = ("repeated", "incomplete", "implausible", "sound")
_PARTITION_COLUMNS = ("kind", "day_folder")
_AUDIT_COLUMNS = "outcome string, passed boolean, kind string, day_folder string"


def publish_audited(
    entries: DataFrame, path: str, max_faulty_share: float = 0.05
) -> None:
    """Audit entries and write them to ``path``, replacing any previous output. ``entry_id`` must be unique.

    An entry is a duplicate (``repeated``) if one with a lower ID matches it on all other columns. A day passes
    if at most ``max_faulty_share`` of its deduplicated entries are ``incomplete`` or ``implausible``.
    """
    spark = entries.sparkSession
    dedup_keys = entries.drop("entry_id").columns
    with scratch_block(spark), replacing(spark, path) as staging_path:
        deduped = materialize(
            entries.groupBy(*dedup_keys)
            .agg(F.min("entry_id").alias("entry_id"), count("*").alias("copies"))
            .withColumn("outcome", _outcome())
        )
        dup_groups = materialize(
            deduped.filter("copies > 1").select(
                *dedup_keys, col("entry_id").alias("original_id")
            )
        )
        duplicates = lookup_join(entries, dup_groups, dedup_keys).filter(
            "entry_id > original_id"
        )
        duplicates = duplicates.select(
            *entries.columns, lit("repeated").alias("outcome")
        )
        classified = duplicates.unionByName(deduped.drop("copies"))

        passed = expr("count_if(outcome <> 'sound')") <= count("*") * Decimal(
            str(max_faulty_share)
        )
        daily_status = materialize(deduped.groupBy("day").agg(passed.alias("passed")))
        kind = expr(
            "CASE WHEN outcome <> 'sound' THEN 'quarantine' WHEN passed THEN 'published' ELSE 'held' END"
        )
        routed = lookup_join(classified, daily_status, ["day"]).select(
            "*", kind.alias("kind"), day_partition()
        )
        routed.hint("rebalance", *_PARTITION_COLUMNS).write.partitionBy(
            *_PARTITION_COLUMNS
        ).parquet(staging_path)


def read_audited(spark: SparkSession, path: str, entry_schema: StructType) -> DataFrame:
    """Read all three tables. Filtering on ``kind`` or ``day_folder`` enables partition pruning."""
    return spark.read.schema(
        StructType([*entry_schema, *StructType.fromDDL(_AUDIT_COLUMNS)])
    ).parquet(path)


def account(audited: DataFrame) -> DataFrame:
    """Summarize the audit per ``day``: row counts by outcome, pass status and published row count."""
    return audited.groupBy("day").agg(
        *(
            count_if(col("outcome") == outcome).alias(f"{outcome}_rows")
            for outcome in OUTCOMES
        ),
        every("passed").alias("passed"),
        expr("count_if(kind = 'published') AS published_rows"),
    )


def _outcome() -> Column:
    has_required_fields = all_not_null(
        "visitor", "url", "day", "logged_at", "status_code", "bytes_sent"
    )
    is_in_range = expr("status_code BETWEEN 100 AND 599 AND bytes_sent >= 0")
    return (
        when(~has_required_fields | expr("'' IN (visitor, url)"), "incomplete")
        .when(is_in_range & (col("day") == day_key(col("logged_at"))), "sound")
        .otherwise("implausible")
    )

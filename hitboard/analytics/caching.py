"""Exact simulation of an LRU cache of URLs at multiple capacities.

An LRU cache processes the log sequentially, but its state at any point is just the most recent
distinct URLs. The log is therefore partitioned by time into evenly sized blocks. Each block is
summarized by its most recent URLs, a prefix scan over the summaries gives each block's initial
cache state, and all blocks are then replayed in parallel.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
)

from hitboard import tuning
from hitboard.functions.traffic import bytes_total, all_not_null, log_date
from hitboard.operators.ranking import collect_top_n
from hitboard.operators.sequences import with_block_index
from hitboard.workspace import materialize

_ORDER_COLUMNS = ("logged_at", "entry_id")
# Number of block summaries merged per iteration.
_FAN_IN = 16


def simulate_lru_cache(entries: DataFrame, capacities: Collection[int]) -> DataFrame:
    """Return total and cached request and byte counts for successful GETs, per ``capacity`` and date.

    Each task holds up to ``sum(capacities)`` URLs in memory.
    """
    capacities = sorted(set(capacities))
    if not capacities or capacities[0] < 1:
        raise ValueError(
            f"capacities must be positive numbers of urls, not {capacities}"
        )
    requests = entries.filter(all_not_null("url", "logged_at")).filter(
        "request = 'GET' AND status_code = 200"
    )
    sorted_requests = with_block_index(
        requests.select("url", "bytes_sent", *_ORDER_COLUMNS), _ORDER_COLUMNS
    ).sortWithinPartitions(*_ORDER_COLUMNS)
    sequence_id = monotonically_increasing_id().alias("turn")
    blocks = materialize(
        sorted_requests.select("_block", sequence_id, "url", "bytes_sent", log_date())
    )

    warmup_urls = _initial_cache_state(blocks, capacities[-1]).selectExpr(
        "_block", "posexplode(urls) AS (age, url)"
    )
    replayed = _with_min_hit_capacity(
        blocks.unionByName(
            warmup_urls.selectExpr("_block", "-1L - age AS turn", "url"),
            allowMissingColumns=True,
        )
        .repartitionById(tuning.shuffle_partitions(entries.sparkSession), "_block")
        .sortWithinPartitions("_block", "turn"),
        capacities,
    )
    is_cache_hit = col("least_capacity") <= col("capacity")
    return (
        replayed.filter(all_not_null("log_date"))
        .groupBy("log_date", "least_capacity")
        .agg(count("*").alias("requests"), bytes_total())
        .withColumn("capacity", explode(lit(capacities)))
        .groupBy("capacity", "log_date")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum(when(is_cache_hit, col("requests")).otherwise(0)).alias(
                "cached_requests"
            ),
            F.sum("bytes_total").alias("bytes_total"),
            F.sum(when(is_cache_hit, col("bytes_total")).otherwise(0)).alias(
                "cached_bytes"
            ),
        )
        .withColumn("cached_share", expr("cached_requests / requests"))
    )


def _initial_cache_state(blocks: DataFrame, capacity: int) -> DataFrame:
    """Return the cached ``urls`` at the start of each block except the first, ordered most recent first."""
    last_access = blocks.groupBy("_block", "url").agg(F.max("turn").alias("turn"))
    cache_states = materialize(
        collect_top_n(last_access, "_block", "url", ["turn"], capacity, "urls")
    )
    last_block = cache_states.agg(F.max("_block")).first()[0] or 0
    span = 1
    # Each row covers ``span`` blocks, ending with its own. It is final once it is at capacity or covers block 0.
    while not cache_states.filter(
        f"size(urls) < {capacity} AND _block >= {span}"
    ).isEmpty():
        merged_urls = flatten(sort_array(collect_list(struct("steps", "urls")))["urls"])
        cache_states = materialize(
            cache_states.withColumn(
                "steps", explode(sequence(lit(0), lit(_FAN_IN - 1)))
            )
            .groupBy(expr(f"_block + steps * {span} AS _block"))
            .agg(F.slice(array_distinct(merged_urls), 1, capacity).alias("urls"))
            .filter(col("_block") <= last_block)
        )
        span *= _FAN_IN
    return cache_states.filter(col("_block") < last_block).withColumn(
        "_block", col("_block") + 1
    )


def _with_min_hit_capacity(
    partitioned_requests: DataFrame, capacities: Sequence[int]
) -> DataFrame:
    """Replay requests (one block per partition) and add the smallest capacity that gives a cache hit, or null."""

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caches = [(capacity, OrderedDict()) for capacity in reversed(capacities)]

        def access_caches(url: str) -> int | None:
            min_hit_capacity = None
            for capacity, cache in caches:
                if url in cache:
                    min_hit_capacity = capacity
                    cache.move_to_end(url)
                else:
                    cache[url] = None
                    if len(cache) > capacity:
                        cache.popitem(last=False)
            return min_hit_capacity

        for batch in batches:
            min_hit_capacities = pa.array(
                list(map(access_caches, batch["url"].to_pylist())), pa.int32()
            )
            yield batch.select(["log_date", "bytes_sent"]).append_column(
                "least_capacity", min_hit_capacities
            )

    projected = partitioned_requests.select("url", "log_date", "bytes_sent")
    return projected.mapInArrow(
        replay_partition, "log_date date, bytes_sent bigint, least_capacity int"
    )

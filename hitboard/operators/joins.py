"""Equi-joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from hitboard import tuning
from hitboard.functions.traffic import all_not_null
from hitboard.workspace import (
    get_cached_size,
    materialize,
    materialize_if_expensive,
    get_table_size,
)

LEFT_ROWS = "_left_rows"
RIGHT_ROWS = "_right_rows"

_SKEW_SAMPLE_FRACTION = 0.01
# Caps the broadcast list of hot keys. Any key past the cap holds at most about 0.01% of the rows.
_MAX_HOT_KEYS = 10_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` table with few rows per key.

    The lookup table is broadcast if its measured size allows; otherwise both sides are shuffled with
    the hot keys salted. ``lookup`` should be materialized. Key comparison is null-safe. ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if is_broadcastable(lookup):
        return _join(df, broadcast(lookup), on, how, nulls_match=True)
    return SaltedRows(df, on).join(lookup, how, nulls_match=True)


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized table's measured size is within the broadcast threshold."""
    return get_table_size(table).bytes <= tuning.BROADCAST_BYTES.get(table.sparkSession)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough. Use for joins without key skew."""
    return broadcast(table) if is_broadcastable(table) else table


class SaltedRows:
    """A DataFrame prepared for repeated shuffle joins on ``on``, with its hot keys salted.

    Sampling identifies the hot keys and how many tasks each needs. Only their rows are salted and only
    the matching lookup rows are replicated, so the sample affects partitioning but never the result.
    Inputs that are expensive to compute are materialized before sampling.
    """

    def __init__(self, df: DataFrame, on: Sequence[str]):
        self._rows = df = materialize_if_expensive(df)
        self._on = list(on)
        self._hot_keys = None
        spark = df.sparkSession
        if (size := get_cached_size(df)) and size.rows <= tuning.TASK_ROWS.get(spark):
            return
        tasks_per_key = ceil(
            count("*") / (tuning.TASK_ROWS.get(spark) * _SKEW_SAMPLE_FRACTION)
        )
        hot_keys = materialize(
            df.sample(_SKEW_SAMPLE_FRACTION, seed=0)
            .groupBy(xxhash64(*on).alias("_hash"))
            .agg(
                least(tasks_per_key, lit(4 * tuning.shuffle_partitions(spark))).alias(
                    "_salts"
                )
            )
            .filter("_salts > 1")
            .orderBy(desc("_salts"))
            .limit(_MAX_HOT_KEYS)
        )
        self._hot_keys = hot_keys if get_table_size(hot_keys).rows else None

    def join(
        self, lookup: DataFrame, how: str = "inner", nulls_match: bool = False
    ) -> DataFrame:
        """Join to a lookup table with few rows per key."""
        if self._hot_keys is None:
            return _join(self._rows, lookup, self._on, how, nulls_match)
        num_salts = coalesce("_salts", lit(1))
        # Include the partition ID in the hash so that duplicate rows are also spread across salts.
        salted = self._with_salt(
            self._rows,
            _hash_salt([*self._rows.columns, spark_partition_id()], num_salts),
        )
        replicated = self._with_salt(lookup, _explode_salts(num_salts))
        return _join(salted, replicated, [*self._on, "_salt"], how, nulls_match).drop(
            "_salt"
        )

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        key_hash = xxhash64(
            *(col(key).cast(self._rows.schema[key].dataType) for key in self._on)
        )
        with_salt_counts = df.join(
            broadcast(self._hot_keys), key_hash == col("_hash"), "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_hash", "_salts")


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], outer: bool = False
) -> DataFrame:
    """Perform an inner or full outer join on keys that have many rows on both sides.

    Each key's rows are salted into buckets on both sides, and each pair of buckets (a tile) is joined
    separately to bound the output per task. Unmatched rows are not shuffled, and downstream filters on
    the keys are pushed down to both inputs. The inputs are read several times and should be materialized.
    Null keys never match.
    """
    is_left = col("_is_left")
    key_counts = materialize(
        left.select(*on, lit(True).alias("_is_left"))
        .unionByName(right.select(*on, lit(False).alias("_is_left")))
        .filter(all_not_null(*on))
        .groupBy(*on)
        .agg(count_if(is_left).alias(LEFT_ROWS), count_if(~is_left).alias(RIGHT_ROWS))
        .filter(f"{LEFT_ROWS} > 0 AND {RIGHT_ROWS} > 0")
    )
    joined = tiled_join_with_counts(
        lookup_join(left, key_counts, on), lookup_join(right, key_counts, on), on
    )
    if outer:
        all_rows = left.unionByName(right, allowMissingColumns=True)
        joined = joined.unionByName(lookup_join(all_rows, key_counts, on, "left_anti"))
    return joined


def tiled_join_with_counts(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Perform an inner ``tiled_join`` using precomputed key counts, reading each input once.

    Every row must include its key's positive row counts for both sides, as ``LEFT_ROWS`` and ``RIGHT_ROWS``.
    """
    spark = left.sparkSession
    left_salts, right_salts = (
        ceil(col(count_col) / tuning.STRIPE_ROWS.get(spark))
        for count_col in (LEFT_ROWS, RIGHT_ROWS)
    )
    left_cols, right_cols = (
        df.drop(LEFT_ROWS, RIGHT_ROWS).columns for df in (left, right)
    )
    left_tiles = left.select(
        *left_cols,
        _hash_salt(left_cols, left_salts).alias("_row"),
        _explode_salts(right_salts).alias("_column"),
    )
    right_tiles = right.select(
        *right_cols,
        _explode_salts(left_salts).alias("_row"),
        _hash_salt(right_cols, right_salts).alias("_column"),
    )
    # An explicit partition count stops AQE from coalescing tiles, which are small until they are joined.
    num_partitions = tuning.shuffle_partitions(spark)
    tile_keys = [*on, "_row", "_column"]
    joined = left_tiles.repartition(num_partitions, *tile_keys).join(
        right_tiles.repartition(num_partitions, *tile_keys), tile_keys
    )
    return joined.drop("_row", "_column")


def _join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    if not nulls_match:
        return left.join(right, list(on), how)
    aliases = {key: f"_other_{key}" for key in on}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _hash_salt(columns: Sequence[str | Column], num_salts: Column) -> Column:
    """Return a salt in ``[0, num_salts)``, derived from a hash so it is deterministic across task retries."""
    return pmod(xxhash64(*columns), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0).cast("bigint"), num_salts - 1))

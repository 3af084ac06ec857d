"""Size thresholds for choosing between equivalent query plans. They never affect results.

Each can be set like any Spark config, for example ``--conf spark.hitboard.taskRows=5000000``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum uncompressed size of a broadcast table.
BROADCAST_BYTES = Limit("spark.hitboard.broadcastBytes", 32 * 2**20)
# Maximum rows per join key in a single task before the key is salted.
TASK_ROWS = Limit("spark.hitboard.taskRows", 500_000)
# Rows per side in one tile of a many-to-many join.
STRIPE_ROWS = Limit("spark.hitboard.stripeRows", 1_000)
# Maximum basket size for which item pairs are counted directly.
SMALL_BASKET_ITEMS = Limit("spark.hitboard.smallBasketItems", 48)
# Maximum edge count for finding connected components in a single task, avoiding a shuffle per iteration.
SMALL_GRAPH_EDGES = Limit("spark.hitboard.smallGraphEdges", 30_000)
# Gzip files up to this size are always parsed by the task that decompresses them.
PACKED_FILE_BYTES = Limit("spark.hitboard.packedFileBytes", 2**20)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

"""Corpus-wide exact and near-duplicate line removal, using only DataFrame operations.

Every normalized line gets a 64-bit SimHash: the signs of random projections of its distinct words.
The bits are split into five blocks, and lines that match on two blocks share a bucket. By the pigeonhole
principle, all pairs within Hamming distance 3 share one; most within distance 5 do as well. Lines in
a bucket are connected by an edge if their edit similarity meets the threshold.

The projections are heavy-tailed (Li, Samorodnitsky and Hopcroft, 2013), so a few words dominate
each bit. An edit then flips about two thirds as many bits as with uniform word weights.

A single-character edit can still flip many bits in a line with few words, so every line also gets a
MinHash sketch of its character n-grams. Lines that match on an LSH band of four MinHash values
are compared as well, regardless of their SimHash distance.
"""

from __future__ import annotations

import functools
import itertools
import operator
import random
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_overlap,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    log2,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from hitboard import tuning
from hitboard.functions.text import with_pushdown_barrier
from hitboard.llm.documents import select_keyed_texts
from hitboard.llm.groups import (
    merge_components,
    doc_id_sort_key,
    find_unresolved_members,
    with_representative,
)
from hitboard.operators.graphs import connected_components
from hitboard.operators.joins import broadcast_if_small, lookup_join
from hitboard.workspace import materialize, scratch_block, get_table_size

# (bit offset, bit width) of each block.
SIMHASH_BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
# For each nibble of the SimHash, a word's hash selects one of these base-2 exponents for its weight.
WEIGHT_EXPONENTS = (8, 6, 4, 2, *[0] * 12)
# Short words always get the minimum weight. They are common, and would put unrelated lines in the same bucket.
SHORT_WORD_BYTES = 5
# (minimum line length, n-gram size) in characters. Long lines share short n-grams by chance.
NGRAM_SIZES = ((0, 3), (24, 5), (64, 6), (200, 8), (1000, 12), (5000, 16))
_NUM_MINHASHES = 32
# One band starts at each MinHash value. With these offsets, no two bands share more than one value.
_BAND_OFFSETS = (0, 1, 3, 7)
# Bands are processed in batches to limit how many shuffle files exist at once.
_BANDS_PER_BATCH = 8
# Adjacent n-grams are batched into one row, so the running minima are updated once per batch.
_NGRAMS_PER_BATCH = 16
_HASH_MASK = 2**31 - 1
_SAMPLE_FRACTION = 0.01
_ANSI_MODE_KEY = "spark.sql.ansi.enabled"
# A single sum accumulates the weights for four SimHash bits, each packed into its own lane.
_LANE_BITS = 14
_LANES = sum(1 << _LANE_BITS * lane for lane in range(4))
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_LINE_END = "\n"
# Letters, marks and digits. Leading letters are matched separately, since testing one category is faster than three.
_WORD_PATTERN = r"(?:\p{L}+|[\p{M}\p{N}])[\p{L}\p{M}\p{N}]*"
_LOOK_AHEAD = 4
# The greedy alignment uses Levenshtein distance for words up to this length, and replaces longer words entirely.
_MAX_SUBSTITUTION_CHARS = 32
# Up to this length, computing the exact edit distance is cheaper than running the heuristics first.
_SHORT_LINE_BYTES = 128
# Up to this length, the prefix/suffix check is cheap, even for pairs that the greedy alignment would accept.
_MEDIUM_LINE_BYTES = 2048
# Prefix/suffix length per allowed edit. Unrelated texts differ by about 0.7 edits per character.
_AFFIX_CHARS_PER_EDIT = 1.7
_SNIPPET_CHARS = 8
# Lines per side of a tile. Comparing two lines is slow, so these tiles are smaller than those of plain joins.
_STRIPE_LINES = 128
_PAIR_SIDES = ("src", "dst")


def remove_near_duplicate_lines(
    docs: DataFrame, similarity: float = 0.8, max_bits: int = 8
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines``, ``n_removed`` and ``removed_lines`` for each row.

    Lines are split on line feeds and numbered from 0; an empty text has none. Before comparison they are
    lowercased, and everything except letters, marks and digits is collapsed to single spaces. A candidate
    pair matches if one minus its edit distance divided by the longer length is at least ``similarity``.
    Each connected component keeps its first occurrence in the document with the smallest id, with null
    ids sorted last. Lines without a letter or digit are always kept. Duplicate input rows are treated
    as one document and all get the same result.

    Candidate pairs share a MinHash band, or two blocks of SimHashes within Hamming distance ``max_bits``,
    or, for very short lines, one half of the text. Duplicates with many scattered edits can be missed.

    Lines that differ in scattered words are compared in linear time. Otherwise, the comparison is
    quadratic in the length of the differing span.
    """
    if not 0 < similarity <= 1:
        raise ValueError(f"similarity must be above 0 and at most 1, not {similarity}")
    texts = select_keyed_texts(docs)
    with scratch_block(docs.sparkSession) as store:
        lines = materialize(_normalized_lines(texts))
        nodes = materialize(
            _compute_simhashes(lines)
            .groupBy(*_DIGEST_COLUMNS, "simhash", "length")
            .agg(
                _node(),
                F.min(doc_id_sort_key("line_number")).alias("place"),
                count("*").alias("copies"),
            )
        )
        clustered = with_representative(
            nodes, _cluster_similar_lines(nodes, lines, similarity, max_bits)
        )
        duplicates = materialize(
            clustered.filter("copies > 1 OR leader <> place").select(
                *_DIGEST_COLUMNS, "leader"
            )
        )
        removals = store(
            lookup_join(
                lines.select("key", "line_number", *_DIGEST_COLUMNS),
                duplicates,
                _DIGEST_COLUMNS,
            )
            .filter("key <> leader.key OR line_number <> leader.line_number")
            .groupBy("key")
            .agg(sort_array(collect_set("line_number")).alias("removed_lines"))
        )
    return _drop_removed_lines(texts.join(broadcast_if_small(removals), "key", "left"))


def fingerprint_lines(texts: DataFrame) -> DataFrame:
    """Return ``key``, ``line_number``, digest, length and SimHash for each non-empty normalized line."""
    return _compute_simhashes(_normalized_lines(texts)).drop("occurrence")


def _normalized_lines(texts: DataFrame) -> DataFrame:
    """Explode texts into non-empty normalized lines, each with an ``occurrence`` id, digest and length."""
    return (
        texts.select(
            "key", posexplode(split("text", _LINE_END)).alias("line_number", "line")
        )
        .select(
            "key",
            "line_number",
            with_pushdown_barrier(_normalize_line(col("line"))).alias("line"),
        )
        .filter("line <> ''")
        .selectExpr(
            "monotonically_increasing_id() AS occurrence",
            "*",
            "xxhash64(1, line) AS digest_high",
            "xxhash64(2, line) AS digest_low",
            "length(line) AS length",
        )
    )


def _node() -> Column:
    """Return an aggregate that selects a line's smallest occurrence id as its graph node id."""
    return F.min("occurrence").alias("node")


def _compute_simhashes(lines: DataFrame) -> DataFrame:
    """Replace the text of each normalized line with its ``simhash``."""
    line_columns = ["occurrence", "line_number", *_DIGEST_COLUMNS, "length"]
    words = (
        lines.selectExpr(
            "key.*", *line_columns, "explode(array_distinct(split(line, ' '))) AS word"
        )
        .selectExpr(
            "*",
            "xxhash64(word) AS hash",
            f"octet_length(word) <= {SHORT_WORD_BYTES} AS is_short",
        )
        .selectExpr(
            "*",
            "if(is_short, -1, hash) dice",
            "xxhash64(hash, 0L) signs_0",
            "xxhash64(hash, 1L) signs_1",
        )
    )
    simhash = " | ".join(
        f"shiftleft({_positive_lane_bits_sql(f'sum({_lane_weights_sql(nibble)})')}, {4 * nibble})"
        for nibble in range(16)
    )
    with _wrapping_arithmetic(lines.sparkSession):
        hashed = words.groupBy("doc_id", "text_hash", *line_columns).agg(
            expr(simhash).alias("simhash")
        )
    return hashed.selectExpr(
        "struct(doc_id, text_hash) AS key", *line_columns, "simhash"
    )


@contextmanager
def _wrapping_arithmetic(spark: SparkSession) -> Iterator[None]:
    """Disable ANSI mode so integers wrap in plans built in this context. Overflow checks cost more than the hashing."""
    previous_mode = spark.conf.get(_ANSI_MODE_KEY)
    spark.conf.set(_ANSI_MODE_KEY, "false")
    try:
        yield
    finally:
        spark.conf.set(_ANSI_MODE_KEY, previous_mode)


def _lane_weights_sql(nibble: int) -> str:
    """Build SQL that packs a word's signed weight into each of the four lanes."""
    exponents = sum(exponent << 4 * i for i, exponent in enumerate(WEIGHT_EXPONENTS))
    exponent = f"int(shiftright({exponents}L, int(shiftright(dice, {4 * nibble}) & 15) * 4) & 15)"
    return f"shiftleft(shiftleft(shiftright(signs_{nibble // 8}, {nibble % 8}) & {_LANES}, 1) - {_LANES}, {exponent})"


def _positive_lane_bits_sql(lane_sums: str) -> str:
    """Build SQL for a 4-bit mask of the positive lanes, adding a bias that sets their top bit."""
    top_bit = _LANE_BITS - 1
    flags = (
        f"shiftright({lane_sums} + {_LANES * (2**top_bit - 1)}, {top_bit}) & {_LANES}"
    )
    # Under this modulus, each lane is worth twice the previous one, which packs the flags into adjacent bits.
    return f"({flags}) % {2**_LANE_BITS - 2}"


def within_edit_distance(pairs: DataFrame, among: Column | bool = True) -> DataFrame:
    """Keep pairs that satisfy ``among`` and whose ``src_line`` and ``dst_line`` are at most ``limit`` edits apart.

    A greedy word alignment, forward or backward, gives an upper bound on the edit distance, so the
    exact computation is skipped when it is within the limit. The whole check is a single filter, which
    Spark pushes into the join that produces the pairs, ahead of the join's own conditions. Pass those
    conditions as ``among`` to avoid comparing pairs that they would reject.
    """
    src = col("src_line")
    dst = col("dst_line")
    limit = col("limit")

    def check_exact(one: Column, other: Column) -> Column:
        distance = call_function("levenshtein", one, other, limit)
        return (greatest(F.length(one), F.length(other)) <= limit) | (distance >= 0)

    def strip_suffix_and_check(one: Column, other: Column) -> Column:
        return _after_common_start(reverse(one), reverse(other), check_exact)

    is_within_limit = _after_common_start(src, dst, strip_suffix_and_check)
    word_arrays = [f"split({side}_line, ' ')" for side in _PAIR_SIDES]
    aligns = _aligns_greedily(*word_arrays) | _aligns_greedily(
        *(f"reverse({words})" for words in word_arrays)
    )
    max_bytes = greatest(octet_length(src), octet_length(dst))
    affix_exceeds_limit = _affix_exceeds_edit_limit(
        F.left, src, dst, limit
    ) | _affix_exceeds_edit_limit(F.right, src, dst, limit)
    return pairs.filter(
        when(~lit(among), False)
        .when(max_bytes <= _SHORT_LINE_BYTES, check_exact(src, dst))
        .when((max_bytes <= _MEDIUM_LINE_BYTES) & affix_exceeds_limit, False)
        .when(aligns, True)
        .otherwise(is_within_limit)
    )


def _affix_exceeds_edit_limit(
    affix_fn: Callable[[Column, Column], Column],
    one: Column,
    other: Column,
    limit: Column,
) -> Column:
    """Return true only if the prefixes or suffixes selected by ``affix_fn`` are more than ``limit`` edits apart.

    Trimming the same number of characters from the same side of two texts never increases their distance,
    so no pair within the limit is rejected. Affixes that share a snippet are likely similar and are skipped.
    """
    opposite_affix_fn = F.right if affix_fn is F.left else F.left
    snippets = (
        opposite_affix_fn(
            affix_fn(one, (limit * third / 3).cast("int")), lit(_SNIPPET_CHARS)
        )
        for third in (1, 2, 3)
    )
    search_span = affix_fn(other, limit + _SNIPPET_CHARS)
    shares_snippet = functools.reduce(operator.or_, map(search_span.contains, snippets))
    trim_length = greatest(F.length(one), F.length(other)) - (
        limit * _AFFIX_CHARS_PER_EDIT
    ).cast("int")
    affixes = (affix_fn(text, F.length(text) - trim_length) for text in (one, other))
    return ~shares_snippet & (call_function("levenshtein", *affixes, limit) < 0)


def _aligns_greedily(src_words: str, dst_words: str) -> Column:
    """Check whether a greedy alignment of two SQL word arrays costs at most ``limit``, short-circuiting above it."""
    src_word = "get(ours, at.i)"
    dst_word = "get(theirs, at.j)"

    def advance(src_step: int, dst_step: int, cost: str) -> str:
        return f"struct(at.i + {src_step} AS i, at.j + {dst_step} AS j, at.cost + {cost} AS cost)"

    def is_in_lookahead(word: str, words: str, position: str) -> str:
        return f"array_contains(slice({words}, {position} + 2, {_LOOK_AHEAD}), {word})"

    max_length = f"greatest(length({src_word}), length({dst_word}))"
    substitution_cost = f"if({max_length} <= {_MAX_SUBSTITUTION_CHARS}, levenshtein({src_word}, {dst_word}), {max_length})"
    substitution = advance(
        1,
        1,
        f"if({src_word} IS NULL OR {dst_word} IS NULL, {max_length} + 1, {substitution_cost})",
    )
    max_steps = "greatest(size(ours), size(theirs)) * 9 div 8 + 2"
    # Bind the arrays as lambda arguments so they are evaluated once rather than at every step.
    return expr(
        f"""exists(array({src_words}), ours -> exists(array({dst_words}), theirs ->
            aggregate(sequence(0, {max_steps}), struct(0 AS i, 0 AS j, 0L AS cost), (at, step) -> CASE
            WHEN at.cost > `limit` THEN at
            WHEN {src_word} <=> {dst_word} THEN {advance(1, 1, "0")}
            WHEN get(ours, at.i + 1) <=> get(theirs, at.j + 1) THEN {substitution}
            WHEN {is_in_lookahead(dst_word, "ours", "at.i")} THEN {advance(1, 0, f"length({src_word}) + 1")}
            WHEN {is_in_lookahead(src_word, "theirs", "at.j")} THEN {advance(0, 1, f"length({dst_word}) + 1")}
            ELSE {substitution} END, at -> at.i >= size(ours) AND at.j >= size(theirs) AND at.cost <= `limit`)))"""
    )


def _after_common_start(
    left: Column, right: Column, compare_fn: Callable[[Column, Column], Column]
) -> Column:
    """Strip the common prefix of two texts by binary search, then apply ``compare_fn`` to the remainders."""

    def strip_prefix(pair: Column, exponent: Column) -> Column:
        size = F.pow(2, exponent).cast("int")
        stripped = transform(pair, lambda text: substr(text, size + 1))
        return when(F.left(pair[0], size) == F.left(pair[1], size), stripped).otherwise(
            pair
        )

    exponents = sequence(floor(log2(F.length(left) + 1)), lit(0))
    return aggregate(
        exponents,
        array(left, right),
        strip_prefix,
        lambda pair: compare_fn(pair[0], pair[1]),
    )


def _normalize_line(line: Column) -> Column:
    """Lowercase the words and join them with single spaces. A run of single-spaced words is one regex match."""
    return array_join(
        regexp_extract_all(
            lower(line), lit(f"{_WORD_PATTERN}(?: {_WORD_PATTERN})*+"), 0
        ),
        " ",
    )


def _cluster_similar_lines(
    nodes: DataFrame, lines: DataFrame, similarity: float, max_bits: int
) -> DataFrame:
    """Cluster lines by comparing each to its buckets' pivots, then comparing the unresolved pairs in each bucket."""
    with scratch_block(lines.sparkSession) as store:
        non_pivots = _non_pivot_members(
            [
                _simhash_bucket_members(nodes),
                *_character_bucket_members(lines, similarity),
            ],
            store,
        )
    components = connected_components(
        _find_pivot_edges(non_pivots, lines, similarity, max_bits)
    )

    unresolved = find_unresolved_members(
        non_pivots.filter("has_peers").drop("other", "has_peers"), components
    )
    if not get_table_size(unresolved).rows:
        return components
    return merge_components(
        components, _find_remaining_edges(unresolved, lines, similarity, max_bits)
    )


def _max_edit_distance(length: Column, similarity: float) -> Column:
    """Return the maximum edit distance allowed by ``similarity``, given the length of the longer line."""
    return floor(length * (1 - lit(similarity).cast("decimal(7, 6)"))).cast("int")


def _lookup_line_texts(
    lines: DataFrame, node_dfs: Iterable[DataFrame]
) -> list[DataFrame]:
    """Return a (``src_node``, ``src_line``) lookup and its ``dst`` equivalent for the single-column ``node_dfs``."""
    node_ids = materialize(_union(df.toDF("node") for df in node_dfs).distinct())
    line_texts = lines.selectExpr("occurrence AS node", "line").join(
        broadcast_if_small(node_ids), "node", "semi"
    )
    return [line_texts.toDF(f"{side}_node", f"{side}_line") for side in _PAIR_SIDES]


def _find_pivot_edges(
    non_pivots: DataFrame, lines: DataFrame, similarity: float, max_bits: int
) -> DataFrame:
    """Return edges from each line (``src``) to the similar pivots (``dst``) of its buckets, at most one per bucket."""
    limit = _max_edit_distance(greatest("length", "other.length"), similarity)
    candidates = materialize(
        non_pivots.filter(expr("bit_count(simhash ^ other.simhash)") <= max_bits)
        .filter(expr("abs(length - other.length)") <= limit)
        .select(
            col("node").alias("src_node"),
            col("other.node").alias("dst_node"),
            limit.alias("limit"),
        )
        .distinct()
    )
    src, dst = _lookup_line_texts(
        lines, (candidates.select(f"{side}_node") for side in _PAIR_SIDES)
    )
    # An explicit partition count stops AQE from coalescing partitions that are small but slow to compare.
    repartitioned = candidates.join(dst, "dst_node").repartition(
        tuning.shuffle_partitions(lines.sparkSession), "src_node"
    )
    return within_edit_distance(repartitioned.join(src, "src_node")).selectExpr(
        "src_node AS src", "dst_node AS dst"
    )


def _find_remaining_edges(
    unresolved: DataFrame, lines: DataFrame, similarity: float, max_bits: int
) -> DataFrame:
    """Return edges (``src``, ``dst``) between distinct components that have similar lines in the same bucket.

    The number of pairs is quadratic in bucket size, so they are never materialized or shuffled. A
    line's text is shuffled once to each tile where it has a candidate, and each tile outputs only edges.
    """
    num_partitions = tuning.shuffle_partitions(lines.sparkSession)
    same_tile = expr("src_tile = dst_tile")
    is_candidate = expr(
        """src_component <> dst_component AND (src_stripe < dst_stripe OR src_node < dst_node)
        AND abs(src_length - dst_length) <= greatest(src_limit, dst_limit)"""
    )
    is_candidate &= expr("bit_count(src_simhash ^ dst_simhash)") <= max_bits
    is_candidate &= ~arrays_overlap("src_earlier", "dst_earlier")

    def partition_by_tile(side_dfs: Iterable[DataFrame]) -> list[DataFrame]:
        return [
            df.repartition(num_partitions, f"{side}_tile").hint("merge")
            for side, df in zip(_PAIR_SIDES, side_dfs)
        ]

    src, dst = partition_by_tile(_build_tile_sides(unresolved, similarity))
    side_dfs = [
        materialize(left.join(right, same_tile & is_candidate, "semi"))
        for left, right in ((src, dst), (dst, src))
    ]
    line_texts = _lookup_line_texts(
        lines, (df.select(f"{side}_node") for side, df in zip(_PAIR_SIDES, side_dfs))
    )
    src, dst = partition_by_tile(
        df.join(texts, f"{side}_node")
        for side, df, texts in zip(_PAIR_SIDES, side_dfs, line_texts)
    )
    pairs = src.join(dst, same_tile).withColumn(
        "limit", greatest("src_limit", "dst_limit")
    )
    edges = within_edit_distance(pairs, among=is_candidate)
    return edges.selectExpr("src_component AS src", "dst_component AS dst").distinct()


def _build_tile_sides(unresolved: DataFrame, similarity: float) -> list[DataFrame]:
    """Build both sides of the tiled self-join, with columns prefixed ``src_`` and ``dst_``.

    A bucket's ``outsider`` rows fill its first stripes, each of which is paired with itself and every later stripe.
    A pair is compared only in the first bucket it shares, so each line lists its ``earlier`` buckets.
    SimHash buckets sort last, since only they reject pairs by Hamming distance.
    """
    stripe_lines = min(_STRIPE_LINES, tuning.STRIPE_ROWS.get(unresolved.sparkSession))
    stripe_counts = materialize(
        unresolved.groupBy("bucket").agg(
            ceil(count_if("outsider") / stripe_lines).alias("outside"),
            ceil(count_if(~col("outsider")) / stripe_lines).alias("inside"),
        )
    )
    node_window = Window.partitionBy("node").orderBy(expr("simhash <> 0"), "bucket")
    extra_columns = {
        "stripe": expr(
            "if(outsider, pmod(xxhash64(node), outside), outside + pmod(xxhash64(node), inside))"
        ),
        "earlier": collect_list("bucket").over(
            node_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "limit": _max_edit_distance(col("length"), similarity),
    }
    members = materialize(
        lookup_join(unresolved, stripe_counts, ["bucket"]).withColumns(extra_columns)
    )

    def build_side(
        side: str, df: DataFrame, partners_sql: str, coordinates_sql: str
    ) -> DataFrame:
        columns = (
            f"`{name}` AS {side}_{name}"
            for name in ("node", "component", "simhash", "length", *extra_columns)
        )
        replicated = df.withColumn("partner", explode(expr(partners_sql)))
        return replicated.selectExpr(
            f"array(bucket, {coordinates_sql}) AS {side}_tile", *columns
        )

    return [
        build_side(
            "src",
            members.filter("outsider"),
            "sequence(stripe, outside + inside - 1)",
            "stripe, partner",
        ),
        build_side(
            "dst", members, "sequence(0, least(stripe, outside - 1))", "partner, stripe"
        ),
    ]


def _non_pivot_members(
    dfs: list[DataFrame], store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one row per ``bucket`` and non-pivot member, with the bucket's pivot in ``other``.

    ``has_peers`` is false for a bucket's only non-pivot member. A bucket must not span multiple DataFrames.

    Nearly all buckets hold a single line, so each DataFrame is shuffled only once, for a window. Skewed
    buckets would overload a window task, so their pivots come from a sample and their rows skip that shuffle.
    Any member can be the pivot, so sampling affects how work is distributed but not the resulting clusters.
    """
    member_struct = struct("node", "simhash", "length")
    bucket_window = Window.partitionBy("bucket")

    def explode_buckets(df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", explode("buckets")).drop("buckets")

    def assign_pivots(df: DataFrame) -> DataFrame:
        collisions = df.withColumn("lines", count("*").over(bucket_window)).filter(
            "lines > 1"
        )
        bucket_columns = {
            "other": F.min(member_struct).over(bucket_window),
            "has_peers": expr("lines > 2"),
        }
        return collisions.withColumns(bucket_columns).drop("lines")

    # Equivalent to min(struct), but avoids a sort-based aggregation.
    pivot = expr(
        "struct(min(node) AS node, min_by(simhash, node) AS simhash, min_by(length, node) AS length)"
    )
    skewed_buckets = materialize(
        explode_buckets(_union(df.sample(_SAMPLE_FRACTION, seed=0) for df in dfs))
        .groupBy("bucket")
        .agg(count("*").alias("sampled"), pivot.alias("other"))
        .filter(
            col("sampled")
            > tuning.TASK_ROWS.get(dfs[0].sparkSession) * _SAMPLE_FRACTION
        )
        .selectExpr("bucket", "other", "true AS has_peers")
    )
    member_dfs, skewed_dfs = [explode_buckets(df) for df in dfs], []
    if get_table_size(skewed_buckets).rows:
        skewed_dfs = [lookup_join(_union(member_dfs), skewed_buckets, ["bucket"])]
        member_dfs = [
            lookup_join(df, skewed_buckets, ["bucket"], "left_anti")
            for df in member_dfs
        ]
    return _union(
        store(df.filter("node <> other.node"))
        for df in (*skewed_dfs, *map(assign_pivots, member_dfs))
    )


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, dfs)


def _simhash_bucket_members(nodes: DataFrame) -> DataFrame:
    """Assign each line its ``buckets``, one per pair of SimHash blocks."""
    blocks = [
        f"int(shiftright(simhash, {offset}) & {2**width - 1})"
        for offset, width in SIMHASH_BLOCKS
    ]
    keys = ", ".join(
        f"{table_id << 26}L | shiftleft({high_block}, 13) | {low_block}"
        for table_id, (high_block, low_block) in enumerate(
            itertools.combinations(blocks, 2)
        )
    )
    return nodes.selectExpr("node", "simhash", "length", f"array({keys}) AS buckets")


def _character_bucket_members(lines: DataFrame, similarity: float) -> list[DataFrame]:
    """Return DataFrames of lines and their ``buckets``: one for line halves, and one per batch of MinHash bands."""
    # The shortest lines have too few n-grams to rely on, but a single edit always leaves one half unchanged.
    half_keys = [
        f"xxhash64('{side}', {side}(line, (length + {round_up}) div 2))"
        for side in ("left", "right")
        for round_up in (0, 1)
    ]
    band_keys = [
        f"xxhash64({band}, {', '.join(f'least_{(band + offset) % _NUM_MINHASHES}' for offset in _BAND_OFFSETS)})"
        for band in range(_NUM_MINHASHES)
    ]

    def assign_buckets(df: DataFrame, keys: str) -> DataFrame:
        # The Hamming distance limit applies only to SimHash buckets, so use a constant SimHash here.
        return df.selectExpr("node", "0L AS simhash", "length", f"{keys} AS buckets")

    short_lines = materialize(
        lines.filter(col("length") <= NGRAM_SIZES[1][0])
        .groupBy("line", "length")
        .agg(_node())
    )
    sketches = materialize(_compute_minhash_sketches(lines, similarity))
    batches = (
        ", ".join(band_keys[start : start + _BANDS_PER_BATCH])
        for start in range(0, _NUM_MINHASHES, _BANDS_PER_BATCH)
    )
    return [
        assign_buckets(short_lines, f"array_distinct(array({', '.join(half_keys)}))"),
        *(assign_buckets(sketches, f"array({batch})") for batch in batches),
    ]


def _compute_minhash_sketches(lines: DataFrame, similarity: float) -> DataFrame:
    """Compute each line's MinHash sketches, for its own n-gram size and that of any shorter line it could match."""
    ends = [*(start for start, _ in NGRAM_SIZES[1:]), float("inf")]
    length = col("length")
    sizes = (
        when((length >= start) & (length * similarity < end), n)
        for (start, n), end in zip(NGRAM_SIZES, ends)
    )
    ngram_batches = (
        lines.select("*", explode(array(*sizes)).alias("n"))
        .filter("n IS NOT NULL")
        # Fixed-width code units allow slicing an n-gram without scanning the preceding characters.
        .withColumn(
            "units",
            expr("encode(concat(space(n - 1), line, space(n - 1)), 'UTF-16BE')"),
        )
        .selectExpr("*", "length(units) - 2 * n + 1 AS last")
        .selectExpr(
            "*", f"explode(sequence(1, last, {2 * _NGRAMS_PER_BATCH})) AS first"
        )
    )
    hashes = {
        f"hash_{i}": expr(
            f"int(xxhash64(substring(units, least(first + {2 * i}, last), 2 * n)) & {_HASH_MASK})"
        )
        for i in range(_NGRAMS_PER_BATCH)
    }
    minhashes = [
        expr(
            f"min(least({', '.join(f'{name} * {multiplier} & {_HASH_MASK}' for name in hashes)})) AS least_{i}"
        )
        for i, multiplier in enumerate(
            random.Random(0).sample(range(1, _HASH_MASK, 2), _NUM_MINHASHES)
        )
    ]
    with _wrapping_arithmetic(lines.sparkSession):
        sketches = (
            ngram_batches.withColumns(hashes)
            .groupBy(*_DIGEST_COLUMNS, "length", "n")
            .agg(_node(), *minhashes)
        )
    return sketches.drop(*_DIGEST_COLUMNS)


def _drop_removed_lines(texts: DataFrame) -> DataFrame:
    retained_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed_lines), number -> lines[number])"
    )
    removed_lines = coalesce("removed_lines", array())
    return texts.select(
        "*", with_pushdown_barrier(split("text", _LINE_END)).alias("lines")
    ).select(
        "key.doc_id",
        when(isnull("removed_lines"), col("text"))
        .otherwise(array_join(retained_lines, _LINE_END))
        .alias("text"),
        expr("bigint(if(text = '', 0, size(lines))) AS n_lines"),
        F.size(removed_lines).cast("bigint").alias("n_removed"),
        removed_lines.alias("removed_lines"),
    )

"""Tests for near-duplicate line removal against a brute-force all-pairs reference."""

import functools
import itertools
import random
from collections import Counter

import numpy as np
import regex
import xxhash
from pyspark.sql.functions import col, expr, lit

from hitboard import tuning
from hitboard.llm import line_dedup
from hitboard.llm.documents import select_keyed_texts
from hitboard.llm.line_dedup import (
    SIMHASH_BLOCKS,
    SHORT_WORD_BYTES,
    WEIGHT_EXPONENTS,
    fingerprint_lines,
    remove_near_duplicate_lines,
    within_edit_distance,
)
from hitboard.workspace import materialize, get_table_size
from tests.llm.made_up import (
    brute_force_connected_components,
    create_documents_df,
    replace_random_words,
    edge_case_rows,
    generate_prose,
)
from tests.support import (
    assert_rows_equal,
    with_row_counter,
    create_df,
    get_physical_plan,
)


def normalize_line(line):
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def spark_hash(*values):
    return functools.reduce(
        lambda seed, n: xxhash.xxh64_intdigest(n.to_bytes(8, "little"), seed),
        values,
        42,
    )


def simhash(line):
    votes = [0] * 64
    for word in set(line.encode().split()):
        word_hash = xxhash.xxh64_intdigest(word, seed=42)
        signs = [spark_hash(word_hash, 0), spark_hash(word_hash, 1)]
        weight_bits = word_hash if len(word) > SHORT_WORD_BYTES else -1
        for bit in range(64):
            nibble, lane = divmod(bit, 4)
            weight = 2 ** WEIGHT_EXPONENTS[weight_bits >> 4 * nibble & 15]
            votes[bit] += (
                weight
                if signs[nibble // 8] >> (nibble % 8 + 14 * lane) & 1
                else -weight
            )
    return sum((vote > 0) << bit for bit, vote in enumerate(votes))


def edit_distance(src, dst):
    offsets = np.arange(len(dst) + 1)
    dst_chars = np.array(list(dst), str)
    row = offsets
    for i, src_char in enumerate(src, start=1):
        row = np.concatenate(
            [[i], np.minimum(row[1:] + 1, row[:-1] + (dst_chars != src_char))]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def brute_force_line_dedup(rows):
    sorted_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    occurrences = [
        (row, i, normalize_line(line))
        for row in sorted_rows
        for i, line in enumerate((row[1] or "").split("\n"))
    ]
    occurrences = [occurrence for occurrence in occurrences if occurrence[2]]
    hashes = [simhash(line) for _, _, line in occurrences]

    def is_near_duplicate(a, b):
        diff_bits = hashes[a] ^ hashes[b]
        src = occurrences[a][2]
        dst = occurrences[b][2]
        shares_bucket = (
            sum(
                diff_bits >> offset & (2**width - 1) == 0
                for offset, width in SIMHASH_BLOCKS
            )
            >= 2
        )
        assert shares_bucket or diff_bits.bit_count() > 3
        limit = max(len(src), len(dst)) // 5
        return abs(len(src) - len(dst)) <= limit and edit_distance(src, dst) <= limit

    duplicates = {
        occurrences[i][:2]
        for i, root in enumerate(
            brute_force_connected_components(len(occurrences), is_near_duplicate)
        )
        if root != i
    }
    for row in rows:
        lines = row[1].split("\n") if row[1] else []
        removed_lines = [i for i in range(len(lines)) if (row, i) in duplicates]
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_lines
        )
        yield row[0], deduplicated_text, len(lines), len(removed_lines), removed_lines


def test_matches_brute_force_reference(spark, large_plans):
    base_line = generate_prose(1, 40)
    words = generate_prose(2, 30).split()
    near_duplicates = [
        f"{replace_random_words(base_line, seed, 1 + seed % 3)}\nHome | About\n{generate_prose(seed + 9, 8)}"
        for seed in range(90)
    ]
    # Permutations of the same words share a SimHash but are not duplicates.
    permutations = [
        " ".join(random.Random(seed // 2).sample(words, 30)) + " a" * (seed % 2)
        for seed in range(8)
    ]
    repetitive_lines = ["la " * count for count in (1, 2, 10, 12, 14, 30)]
    rows = [
        *enumerate(near_duplicates + permutations + repetitive_lines),
        *edge_case_rows("twice\n\nTwice!\n---\n---"),
    ]

    assert_rows_equal(
        remove_near_duplicate_lines(create_documents_df(spark, rows)),
        brute_force_line_dedup(rows),
    )


def test_simhash_matches_weighted_reference(spark):
    lines = [normalize_line(generate_prose(seed, 1 + seed)) for seed in range(50)]

    fingerprints = fingerprint_lines(
        select_keyed_texts(create_documents_df(spark, [(1, "\n".join(lines))]))
    ).collect()

    assert {row.line_number: row.simhash % 2**64 for row in fingerprints} == dict(
        enumerate(map(simhash, lines))
    )


def test_detects_near_duplicates_across_lengths_with_or_without_spaces(spark):
    # The lines and their typos are synthetic.
    rng, pairs = random.Random(0), []
    for length in (5, 12, 23, 24, 40, 63, 64, 120, 199, 200, 400, 1000):
        for _ in range(50):
            spaced = (
                normalize_line(generate_prose(len(pairs), length))[: length - 1] + "a"
            )
            unspaced = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(length))
            for kind, line in (("spaced", spaced), ("unspaced", unspaced)):
                variant = line
                for _ in range(1 + length // 150):
                    i = rng.choice([i for i, char in enumerate(variant) if char != " "])
                    variant = (
                        variant[:i]
                        + rng.choice(("q", "q" + variant[i], ""))
                        + variant[i + 1 :]
                    )
                if 5 * edit_distance(line, normalize_line(variant)) <= length:
                    pairs.append(((kind, length), f"{line}\n{variant}"))

    result = remove_near_duplicate_lines(
        create_documents_df(spark, [(i, text) for i, (_, text) in enumerate(pairs)])
    )

    false_negatives = Counter(
        pairs[row.doc_id][0] for row in result.collect() if 1 not in row.removed_lines
    )
    assert all(
        count <= 1 and length >= 24 for (_, length), count in false_negatives.items()
    ), false_negatives


def test_keeps_first_occurrence_regardless_of_line_length(spark):
    long_line = generate_prose(3, 40_000)
    near_duplicate = (
        replace_random_words(long_line, 0, 30)
        .replace(" ba ", " ")
        .replace(" zo ", " zo and so ")
    )
    multiline_text = "\n".join(generate_prose(seed, 6) for seed in range(3000))
    rows = [
        (2, f"ALL rights reserved!\n\nOwn text\n{near_duplicate}"),
        (1, f"{long_line}\nAll rights, reserved"),
        (3, multiline_text),
    ]

    result = remove_near_duplicate_lines(create_documents_df(spark, rows))

    assert_rows_equal(
        result,
        [
            (2, "\nOwn text", 4, 2, [0, 3]),
            (*rows[1], 2, 0, []),
            (3, multiline_text, 3000, 0, []),
        ],
    )
    assert "Python" not in get_physical_plan(result)


def test_the_shortcuts_agree_with_the_edit_distance(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(("a", "ab", "bä", "abc"), k=rng.randint(1, 9)))
        for _ in range(600)
    ]
    pairs = [
        (src, dst, edit_distance(src, dst))
        for src, dst in zip(texts[::2], texts[1::2], strict=True)
    ]
    over_limit_pairs = [
        (src, dst, distance - 1) for src, dst, distance in pairs if distance
    ]

    result = within_edit_distance(
        create_df(
            spark,
            pairs + over_limit_pairs,
            "src_line string, dst_line string, limit int",
        )
    )

    assert_rows_equal(result, pairs)


def test_the_shortcuts_agree_with_the_edit_distance_at_zero_short_line_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_SHORT_LINE_BYTES", 0)

    test_the_shortcuts_agree_with_the_edit_distance(spark)


def test_dropped_prefix_and_typos_match_without_exact_edit_distance(spark, monkeypatch):
    # The lines and their typos are synthetic.
    line = normalize_line(generate_prose(4, 2000))
    without_prefix = replace_random_words(line, 0, 40).split(" ", 150)[-1]
    with_typos = " ".join(word + "q" * (len(word) > 4) for word in line.split())
    pairs = [
        (line, variant, len(line) // 5) for variant in (without_prefix, with_typos)
    ]
    monkeypatch.setattr(line_dedup, "_after_common_start", lambda *_: lit(False))

    result = within_edit_distance(
        create_df(spark, pairs, "src_line string, dst_line string, limit int")
    )

    assert_rows_equal(result, pairs)


def test_deduplicates_large_cluster_with_single_input_scan(spark, set_limit):
    set_limit(tuning.TASK_ROWS, 200)
    base_line = generate_prose(5, 40)
    rare_line = generate_prose(6, 40)
    rows = [
        (seed, replace_random_words(base_line, seed, 1)) for seed in range(2000)
    ] + [(2000, f"{rare_line}\n{rare_line} too")]
    docs, row_counter = with_row_counter(
        create_df(spark, rows, "doc_id bigint, text string")
    )
    original_ansi_mode = spark.conf.get("spark.sql.ansi.enabled")

    result = remove_near_duplicate_lines(docs)

    assert row_counter.value == len(rows)
    assert spark.conf.get("spark.sql.ansi.enabled") == original_ansi_mode
    expected_duplicates = [(seed, "", 1, 1, [0]) for seed in range(1, 2000)]
    assert_rows_equal(
        result,
        [(*rows[0], 1, 0, []), *expected_duplicates, (2000, rare_line, 2, 1, [1])],
    )


def test_does_not_materialize_all_pairs_for_shared_passage(spark, monkeypatch):
    # The lines are synthetic. Random suffixes make them dissimilar, except for one near-duplicate.
    rng = random.Random(0)
    passage = normalize_line(generate_prose(7, 20))[:70]
    row_counts = []
    rows = [
        (i, passage + "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(25)))
        for i in range(300)
    ]
    near_duplicate = (300, rows[-1][1] + "q")

    def materialize_spy(df):
        df = materialize(df)
        row_counts.append(get_table_size(df).rows)
        return df

    monkeypatch.setattr(line_dedup, "materialize", materialize_spy)

    result = remove_near_duplicate_lines(
        create_documents_df(spark, [*rows, near_duplicate])
    )

    assert_rows_equal(
        result, [*((*row, 1, 0, []) for row in rows), (300, "", 1, 1, [0])]
    )
    assert max(row_counts) < 60 * len(rows)


def test_tiles_find_all_edges_within_buckets(spark, large_plans):
    # The lines and their SimHashes are synthetic. Buckets 0 and 1 represent SimHash blocks.
    rng = random.Random(0)
    texts = [
        "shared " + "".join(rng.choices("ab", k=rng.randint(6, 14))) for _ in range(120)
    ]
    components = [0 if node < 50 else node // 2 for node in range(len(texts))]
    hashes = [rng.choice((0, rng.getrandbits(16))) for _ in texts]
    buckets = [set(rng.sample(range(5), 3)) for _ in texts]
    members = [
        (
            node,
            hashes[node] if bucket < 2 else 0,
            len(text),
            bucket,
            components[node],
            components[node] > 0,
        )
        for node, text in enumerate(texts)
        for bucket in buckets[node]
    ]
    schema = "node bigint, simhash bigint, length int, bucket bigint, component bigint, outsider boolean"
    lines = create_df(spark, enumerate(texts), "occurrence bigint, line string")

    edges = line_dedup._find_remaining_edges(
        create_df(spark, members, schema), lines, similarity=0.8, max_bits=8
    )

    assert {frozenset(edge) for edge in edges.collect()} == {
        frozenset((components[a], components[b]))
        for a, b in itertools.combinations(range(len(texts)), 2)
        if components[a] != components[b]
        and any(
            bucket >= 2 or (hashes[a] ^ hashes[b]).bit_count() <= 8
            for bucket in buckets[a] & buckets[b]
        )
        and edit_distance(texts[a], texts[b]) <= max(len(texts[a]), len(texts[b])) // 5
    }


def test_tile_compares_only_candidate_pairs(spark, monkeypatch):
    # The lines are synthetic. All share two buckets and are already grouped into components of two.
    texts = [f"{normalize_line(generate_prose(8, 40))} {node}" for node in range(6)]
    members = [
        (i, 0, len(text), bucket, i // 2, True)
        for i, text in enumerate(texts)
        for bucket in (1, 2)
    ]
    schema = "node bigint, simhash bigint, length int, bucket bigint, component bigint, outsider boolean"
    lines = create_df(spark, enumerate(texts), "occurrence bigint, line string")
    is_candidate = (
        "src_component <> dst_component AND src_node < dst_node AND src_tile[0] = 1"
    )
    monkeypatch.setattr(
        line_dedup,
        "_aligns_greedily",
        lambda *_: expr(f"assert_true({is_candidate}) IS NULL"),
    )

    edges = line_dedup._find_remaining_edges(
        create_df(spark, members, schema), lines, similarity=0.8, max_bits=8
    )

    assert_rows_equal(edges, [(0, 1), (0, 2), (1, 2)])


def test_prunes_pairs_with_shared_passage_but_different_prefix_or_suffix(
    spark, monkeypatch
):
    # The lines are synthetic.
    passage, src_affix, dst_affix = (
        normalize_line(generate_prose(seed, 100))[:300] for seed in (9, 10, 11)
    )
    pairs = [
        (src_affix + passage, dst_affix + passage, 120),
        (passage + src_affix, passage + dst_affix, 120),
    ]
    monkeypatch.setattr(line_dedup, "_after_common_start", lambda *_: lit(True))

    result = within_edit_distance(
        create_df(spark, pairs, "src_line string, dst_line string, limit int")
    )

    assert result.collect() == []


def test_lines_with_different_affixes_match_only_within_distance_limit(spark):
    # The lines are synthetic.
    rng = random.Random(0)

    def generate_affix():
        return "".join(
            rng.choices("abcdä \u4e00\U00020000", k=rng.choice((0, 0, 1, 5, 30, 90)))
        )

    texts = [
        generate_affix() + normalize_line(generate_prose(i // 2, 30)) + generate_affix()
        for i in range(600)
    ]
    pairs = [
        (src, dst, edit_distance(src, dst))
        for src, dst in zip(texts[::2], texts[1::2], strict=True)
    ]
    over_limit_pairs = [
        (src, dst, distance - 1) for src, dst, distance in pairs if distance
    ]

    result = within_edit_distance(
        create_df(
            spark,
            pairs + over_limit_pairs,
            "src_line string, dst_line string, limit int",
        )
    )

    assert_rows_equal(result, pairs)


def test_normalizes_lines_with_any_word_separator(spark):
    # The lines are synthetic, built from random characters.
    rng = random.Random(0)
    lines = [
        "".join(rng.choices("aZÉ7½\u0301\U00020000\U0001f600   \t\r,_", k=i % 20))
        for i in range(2000)
    ]
    rows = list(enumerate([*lines, "no full stop " * 50_000]))

    result = create_df(spark, rows, "number int, line string").select(
        "number", line_dedup._normalize_line(col("line"))
    )

    assert_rows_equal(result, [(number, normalize_line(line)) for number, line in rows])


def test_empty_input_returns_no_rows(spark):
    assert remove_near_duplicate_lines(create_documents_df(spark, [])).collect() == []

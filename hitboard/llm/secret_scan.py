"""Credential detection using only DataFrame operations, with a random forest to filter false positives.

A high-recall regex extracts candidates: long alphanumeric or mixed-case tokens, values assigned to
a name like ``password``, passwords in URLs, and private key blocks. The forest then scores each
candidate on its length, character class transitions, dictionary word coverage, the document's path
and the neighboring words. Scanning is map-only.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_union,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    inline,
    left,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from hitboard.functions.text import with_pushdown_barrier, quoted
from hitboard.llm.documents import text_or_empty
from hitboard.llm.forest import Forest, train_forest
from hitboard.workspace import (
    materialize,
    materialize_if_expensive,
    scratch_block,
    get_table_size,
)

MASK = "[SECRET]"
CONTEXT_CHARACTERS = 48

_TOKEN = r"[A-Za-z0-9_+/\-]"
# Candidate patterns. Each scans forward once, so long texts are matched in linear time.
_PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,6}-----[A-Za-z0-9+/=\\\s:,.\-]{1,16384}?-----END [A-Z ]{11,37}-----"
_WEB_TOKEN = r"(?<![_\-])eyJ[\w\-]{8,}+\.[\w\-]{8,}+\.[\w\-]{8,}+"
_URL_PASSWORD = r"(?<=:)(?=[^\s/@:]{4,128}+@)(?<=://[^\s/@:]{1,64}:)[^\s/@:]++"
_QUOTED_VALUE = "|".join(
    rf"(?<={quote})(?:[^{quote}\\\r\n]|\\.|{quote}{quote}){{6,}}+(?={quote})"
    for quote in "\"'"
)
_BARE_VALUE = r"[^\s\"'=,;][^\s\"',;]{5,}+"
_MIXED_TOKEN = rf"(?={_TOKEN}{{16}})(?<!{_TOKEN})(?={_TOKEN}*?(?:[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]|AKIA)){_TOKEN}++={{0,2}}"
# None of these starts mid-word, so checking that first skips all four alternatives at most positions.
_UNASSIGNED = (
    rf"(?<![a-zA-Z0-9])(?:{_PRIVATE_KEY}|{_WEB_TOKEN}|{_URL_PASSWORD}|{_MIXED_TOKEN})"
)
_CREDENTIAL_NAME = r"(?i:passw(?:or)?d|pwd|secret|token|key)"
_SEPARATOR = r"[\"']?[ \t]*+[=:]"
# The text between a name and its value has unbounded length, which rules out a lookbehind; capture it as group 1.
# A long name may itself match as a candidate, in which case it has already consumed the equals sign.
_ASSIGNMENT_PREFIX = rf"(?<=[dntyDNTY=])((?:(?={_SEPARATOR})(?<={_CREDENTIAL_NAME}){_SEPARATOR}|(?<==)(?<={_CREDENTIAL_NAME}=))[ \t]*+[\"']?+)"
_CANDIDATE = rf"{_ASSIGNMENT_PREFIX}(?:{_PRIVATE_KEY}|{_QUOTED_VALUE}|{_WEB_TOKEN}|{_URL_PASSWORD}|{_BARE_VALUE})|{_UNASSIGNED}"
# Words common in identifiers and placeholders, regardless of the corpus language.
CODE_WORDS = (
    "abstract access account adapter api application array async auth base buffer build cache change check client "
    "config connection context controller create data default delete demo dummy enter environ error event example "
    "factory fake file filter format get goes handler here http index input insert item key list load local manager "
    "message model module name none null number object output page parse password path placeholder provider read "
    "redacted replace request required response result sample secret server service session set settings source "
    "stream string table test text time token type update user value version view window write your"
).split()
# Publicly documented vendor credential prefixes.
_VENDOR_PREFIX = r"^(?:A[KS]IA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|npm_|hf_|eyJ|-----BEGIN)"
_CREDENTIAL_WORDS = r"(?i)passw|pwd|secret|token|credential|bearer|authoriz|api|key"
_IDENTIFIER_WORDS = (
    r"(?i)commit|revision|checksum|digest|hash|\bsha-?\d|md5|integrity|uuid|guid|etag|(?:\b|_)id\b|trace|version|"
    r"public|base64|order|serial"
)
_PLACEHOLDER = r"(?i)example|your|dummy|change_?me|placeholder|redacted|sample|xxxx|\*\*\*\*|^[\[<$%{].*[\]>}]$|\w\.\w+[(\[]"
_SAMPLE_PATH = (
    r"(?i)test|example|sample|fixture|mock|docs?/|readme|\.md$|\.lock$|\.sum$"
)
_SETTINGS_PATH = r"(?i)\.env|config|settings|secret|credential|deploy|\.(?:ya?ml|ini|pem|properties|toml)$"


class SecretModel(NamedTuple):
    """A random forest and the dictionary used to compute its features."""

    forest: Forest
    dictionary: tuple[str, ...]


def common_words(docs: DataFrame, max_words: int = 2000) -> list[str]:
    """Build a corpus dictionary from the words of 4 to 20 ASCII letters with the highest document frequency."""
    words = docs.select(
        explode(array_distinct(split(lower(text_or_empty()), r"[^\p{L}]+"))).alias(
            "word"
        )
    )
    counts = words.filter(octet_length("word").between(4, 20)).groupBy("word").count()
    ascii_words = counts.filter("octet_length(word) = length(word)").orderBy(
        desc("count"), "word"
    )
    return [row.word for row in ascii_words.limit(max_words).collect()]


def train_secret_model(
    findings: DataFrame,
    dictionary: Iterable[str] = (),
    num_trees: int = 24,
    max_depth: int = 8,
) -> SecretModel:
    """Train on findings in the ``find_secrets`` output format, labelled by a boolean ``is_secret`` column.

    Requires ``value``, ``before``, ``after`` and ``path``; nulls are treated as empty strings. Findings
    without a label or a value are dropped. Raises ``ValueError`` if none remain.
    """
    words = tuple(
        sorted({*CODE_WORDS, *(word.lower() for word in dictionary if word.isalnum())})
    )
    input_cols = [
        coalesce(name, lit("")) for name in ("value", "before", "after", "path")
    ]
    labelled = findings.filter("is_secret IS NOT NULL AND value <> ''")
    features_df = labelled.select(
        inline(array(_build_features(*input_cols, words))),
        expr("double(is_secret) AS label"),
    )
    with scratch_block(findings.sparkSession):
        examples = materialize(features_df)
        if not get_table_size(examples).rows:
            raise ValueError("there is no labelled finding to learn from")
        return SecretModel(
            train_forest(
                examples, examples.drop("label").columns, num_trees, max_depth
            ),
            words,
        )


def find_secrets(
    docs: DataFrame, model: SecretModel, path: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return one row per candidate, including false positives, ready for labelling.

    The columns are ``doc_id``, ``start`` (zero-based character offset), ``length``, ``value``, the
    context ``before`` and ``after`` it, ``path``, ``score`` and ``is_secret``. The optional ``path``
    argument names the column that holds the document's path or source.
    """
    candidates = _score_candidates(
        materialize_if_expensive(docs), model, path, ["doc_id"]
    ).withColumn("document", monotonically_increasing_id())
    candidates = candidates.selectExpr(
        "document", "doc_id", "path", "posexplode(candidates) AS (number, candidate)"
    )
    candidates = candidates.selectExpr("*", "candidate.*").withColumn(
        "length", F.length("value").cast("bigint")
    )
    end = F.sum(F.length("gap") + col("length")).over(
        Window.partitionBy("document").orderBy("number")
    )
    return candidates.select(
        col("doc_id").cast("bigint"),
        (end - col("length")).alias("start"),
        *("length", "value", "before", "after", "path", "score"),
        (col("score") >= threshold).alias("is_secret"),
    )


def scan_documents(
    docs: DataFrame, model: SecretModel, path: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the masked ``text``, ``n_candidates``, ``n_secrets`` and ``top_score`` for each row.

    Null text stays null, and ``top_score`` is null if there are no candidates.
    """
    scores = col("candidates.score")
    return _score_candidates(docs, model, path, ["doc_id"]).select(
        col("doc_id").cast("bigint"),
        _masked_text(threshold).alias("text"),
        size(scores).cast("bigint").alias("n_candidates"),
        size(F.filter(scores, lambda score: score >= threshold))
        .cast("bigint")
        .alias("n_secrets"),
        array_max(scores).alias("top_score"),
    )


def mask_secrets(
    docs: DataFrame, model: SecretModel, path: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """Replace each secret in ``text`` with ``MASK``, preserving all rows and columns. Null text stays null."""
    aliases = {
        name: f"column_{index}"
        for index, name in enumerate(docs.columns)
        if name != "text"
    }
    scanned = _score_candidates(
        docs,
        model,
        path,
        [col(quoted(name)).alias(alias) for name, alias in aliases.items()],
    )
    return scanned.select(
        *(aliases.get(name) or _masked_text(threshold) for name in docs.columns)
    ).toDF(*docs.columns)


def _score_candidates(
    docs: DataFrame,
    model: SecretModel,
    path: str | None,
    passthrough_cols: Sequence[Column | str],
) -> DataFrame:
    """Extract scored ``candidates`` from ``text``, with the ``gap`` before each and the ``tail`` after the last."""
    text = col("text")
    matches = col("matches")
    prefixes = col("leads")
    gaps = col("gaps")
    pattern = lit(_CANDIDATE)
    has_matches = size(matches) > 0

    def build_candidate(match: Column, index: Column) -> Column:
        gap, prefix = gaps[index], prefixes[index]
        value = substr(match, F.length(prefix) + 1)
        # Collapse alignment whitespace so it cannot push the name out of the context window.
        before = right(
            concat(gap, regexp_replace(prefix, r"[ \t]+", " ")), lit(CONTEXT_CHARACTERS)
        )
        after = left(gaps[index + 1], lit(CONTEXT_CHARACTERS))
        # A quoted value scores at least as high as any nested candidate, so harmless words cannot hide a secret.
        nested_matches = regexp_extract_all(
            value, lit(f"{_UNASSIGNED}|^{_BARE_VALUE}"), 0
        )
        parts = array_union(
            array(value),
            when(prefix.rlike("[\"']$"), nested_matches).otherwise(array()),
        )
        features = transform(
            parts,
            lambda part: _build_features(
                part, before, after, col("path"), model.dictionary
            ),
        )
        fields = {
            "gap": concat(gap, prefix),
            "value": value,
            "before": before,
            "after": after,
            "features": features,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    path_col = coalesce(col(path).cast("string"), lit("")) if path else lit("")
    score_sql = (
        f"array_max(transform(c.features, part -> {model.forest.as_sql('part')}))"
    )
    candidate_sql = f"struct(c.gap, c.value, c.before, c.after, {score_sql} AS score)"
    return (
        docs.select(*passthrough_cols, text.cast("string"), path_col.alias("path"))
        .select(
            "*",
            with_pushdown_barrier(
                regexp_extract_all(text_or_empty(), pattern, 0)
            ).alias("matches"),
        )
        .select(
            "*",
            with_pushdown_barrier(
                when(has_matches, regexp_extract_all(text, pattern, 1))
            ).alias("leads"),
        )
        .select(
            "*",
            with_pushdown_barrier(when(has_matches, split(text, _CANDIDATE))).alias(
                "gaps"
            ),
        )
        .withColumns(
            {
                "found": transform(matches, build_candidate),
                "tail": try_element_at(gaps, lit(-1)),
            }
        )
        .select(
            "*",
            with_pushdown_barrier(
                expr(f"transform(found, c -> {candidate_sql})")
            ).alias("candidates"),
        )
    )


def _masked_text(threshold: float) -> Column:
    parts = transform(
        "candidates",
        lambda c: concat(c.gap, when(c.score >= threshold, MASK).otherwise(c.value)),
    )
    return when(
        size("candidates") > 0, concat(array_join(parts, ""), "tail")
    ).otherwise(col("text"))


def _build_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    length = F.length(value)

    def match_ratio(pattern: str, text: Column = value) -> Column:
        return 1 - F.length(regexp_replace(text, pattern, "")) / length

    # Take the preceding context on the same line; in an assignment, its last word is the variable name.
    line_context = substring_index(before, "\n", -1)
    name = regexp_extract(line_context, r"([\w\-]+)[^\w\-]*$", 1)
    features = {
        "length": length,
        "digit_share": match_ratio("[0-9]"),
        "upper_share": match_ratio("[A-Z]"),
        "hex_share": match_ratio("[0-9A-Fa-f]"),
        "separator_share": match_ratio(r"[_/.\-]"),
        "blank_share": match_ratio(" "),
        "kind_changes": match_ratio("[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"),
        "digit_changes": match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "repeats": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": match_ratio(
            _build_trie_pattern(dictionary), lower(value)
        ),
        "vendor_prefix": value.rlike(_VENDOR_PREFIX),
        "placeholder": value.rlike(_PLACEHOLDER),
        "sample_path": path.rlike(_SAMPLE_PATH),
        "settings_path": path.rlike(_SETTINGS_PATH),
        "assigned": line_context.rlike(r"[=:]\s*[\"']?$"),
        "quoted": line_context.rlike(r"[\"']$") & after.rlike(r"^[\"']"),
        "credential_name": name.rlike(_CREDENTIAL_WORDS),
        "password_name": name.rlike("(?i)passw|pwd|secret"),
        "credential_nearby": line_context.rlike(_CREDENTIAL_WORDS),
        "identifier_name": name.rlike(_IDENTIFIER_WORDS),
        "identifier_nearby": line_context.rlike(_IDENTIFIER_WORDS),
        "in_address": line_context.rlike(r"\w\.$") | after.rlike(r"^\.\w"),
        "before_host": after.startswith("@") & line_context.endswith(":"),
    }
    return struct(
        *(feature.cast("double").alias(name) for name, feature in features.items())
    )


def _build_trie_pattern(words: Sequence[str]) -> str:
    """Build a longest-match regex from sorted words, nested by common prefix so that mismatches fail fast."""
    branches = [
        first_char + _build_trie_pattern([word[1:] for word in group])
        for first_char, group in itertools.groupby(
            filter(None, words), key=lambda word: word[0]
        )
    ]
    return f"(?:{'|'.join(branches)}){'?' if '' in words else ''}" if branches else ""

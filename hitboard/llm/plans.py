"""Apply each operator with production settings to the full tables in a data directory.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels``
(``doc_id``, ``quality``) for a subset of the documents, and ``embeddings`` (``vec_id``, ``embedding``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, regexp_replace, sha2, trim

from hitboard.functions.text import ascii_lower
from hitboard.llm.byte_bpe import encode_and_decode
from hitboard.llm.documents import text_or_empty
from hitboard.llm.exact_dedup import mark_exact_duplicates
from hitboard.llm.language_model import score_documents, train_language_model
from hitboard.llm.line_dedup import remove_near_duplicate_lines
from hitboard.llm.max_score import quantize, top_k_search
from hitboard.llm.near_dedup import near_duplicate_groups
from hitboard.llm.packing import tokenize_and_split, pack_pieces
from hitboard.llm.prefix_bpe import read_vocabulary
from hitboard.llm.quality import score_quality, train_quality_model
from hitboard.llm.secret_scan import scan_documents
from hitboard.llm.segments import TOKEN_ID, get_tokenizer_path
from hitboard.llm.starter_findings import train_starter_model
from hitboard.llm.substring_dedup import remove_repeated_passages
from hitboard.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
QUALITY_THRESHOLD = 0.7


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of a previous line in the same or an earlier document."""
    return remove_near_duplicate_lines(read_table(spark, data_dir, "documents"))


def byte_bpe_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of both results for auditing."""
    vocabulary = read_vocabulary(get_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), vocabulary
    ).selectExpr(
        "doc_id",
        f"length(ids) div {TOKEN_ID.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def packing_manifest(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences, with a checksum of its ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        docs, get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_ID
    )
    return pack_pieces(
        pieces,
        columns=[
            "doc_id",
            "start",
            "length",
            crc32("ids").alias("ids_crc32"),
            "doc_tokens",
        ],
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, *, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Return the exact top ``k`` other vectors by inner product for each id divisible by ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return top_k_search(vectors.filter(col("vec_id") % query_every == 0), vectors, k)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def masked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its credentials masked, along with its candidate and secret counts."""
    docs = read_table(spark, data_dir, "documents")
    return scan_documents(docs, train_starter_model(docs), path="source")


def repeated_passages(
    spark: SparkSession, data_dir: str, *, window_words: int = 35
) -> DataFrame:
    """Count each document's words in duplicated passages of ``window_words`` words, and hash the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window_words
    )
    normalized_text = trim(regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS start,
           unnest([array_to_string(words[i:i + 34], ' ') FOR i IN range(1, len(words) - 33)]) AS passage
    FROM texts
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 35)) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM texts)
    ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under a model trained on six of seven folds, with a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=7)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    scores = score_documents(docs, model)
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the highest ``doc_id`` with the same text, ignoring ASCII case."""
    digest = sha2(ascii_lower(text_or_empty()), 256)
    marked = mark_exact_duplicates(
        read_table(spark, data_dir, "documents").withColumn("text_sha256", digest)
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
       sha256(folded) AS text_sha256
FROM (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM documents
)
WINDOW same AS (PARTITION BY folded)
"""


def near_duplicates(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 2
) -> DataFrame:
    """Map each document to the lowest ``doc_id`` in its cluster, linking at shingle Jaccard similarity >= 0.8."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words, threshold=0.8
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select("doc_id", held_out, "score", predicted)


def _is_held_out(folds: int) -> Column:
    """Flag one holdout fold by CRC32 of ``doc_id``, so other tools can reproduce it. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string").cast("binary")) % folds)
        .eqNullSafe(2)
        .alias("held_out")
    )

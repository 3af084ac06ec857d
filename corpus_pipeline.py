"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mask secrets and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. All stages except the last preserve the input columns. See
``hitboard.llm`` for the handling of null and empty texts, null and duplicate ids, extra columns
and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from hitboard.llm.exact_dedup import drop_exact_duplicates
from hitboard.llm.near_dedup import drop_near_duplicates
from hitboard.llm.packing import tokenize_and_split, pack_pieces
from hitboard.llm.plans import END_ID, PACKING_TOKENIZER, QUALITY_THRESHOLD
from hitboard.llm.quality import drop_low_quality, train_quality_model
from hitboard.llm.secret_scan import MASK, mask_secrets
from hitboard.llm.segments import get_tokenizer_path
from hitboard.llm.starter_findings import train_starter_model
from hitboard.sources.tables import read_table
from hitboard.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``. No-op without labels."""
    model = train_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, model, QUALITY_THRESHOLD)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (five-word shingles, 0.8 similarity threshold) and keep the smallest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in each document and update ``n_chars`` to match. No documents are dropped."""
    masked = mask_secrets(docs, train_starter_model(docs), path="source")
    n_chars = when(col("text").contains(MASK), length("text")).otherwise(col("n_chars"))
    return masked.withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, split them into chunks and assign each chunk a position in a 2,048-token sequence."""
    chunks = tokenize_and_split(docs, get_tokenizer_path(PACKING_TOKENIZER), END_ID)
    return pack_pieces(chunks).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("minhash_near_dedup", keep_one_near_copy),
    ("secret_scan", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

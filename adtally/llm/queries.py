"""Queries that run each corpus operator on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, lit, raise_error, when

from adtally.llm.embedding_duplicates import PivotIndex, group_near_vectors
from adtally.llm.html_text import extract_main_text
from adtally.llm.line_dedup import deduplicate_lines
from adtally.llm.mixing import assign_cyclic_weights, mix_sources, word_count
from adtally.llm.near_duplicates import DocumentSimilarity, group_near_duplicates
from adtally.llm.packing import tokenize_and_split, pack_pieces
from adtally.llm.quality import assess_quality
from adtally.llm.secret_rules import BASE_RULES
from adtally.llm.secret_training import label_by_rules, train_secret_model
from adtally.llm.tokens import count_tokens
from adtally.llm.warc import read_archives, write_archives
from adtally.session import new_scratch_path


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a similarity threshold of 0.85."""
    return group_near_duplicates(
        _table(spark, data_dir, "documents"), DocumentSimilarity(threshold=0.85)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token ID checksum."""
    pieces = tokenize_and_split(_read_texts(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    return count_tokens(_read_texts(spark, data_dir)).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with weights 1, 2 and 3, and return the words sampled from each document and their shards."""
    documents = _table(spark, data_dir, "documents")
    sizes_df = documents.select("doc_id", "source", word_count(spark).alias("size"))
    return mix_sources(sizes_df, assign_cyclic_weights(documents), col("size")).ledger()


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to new WARC archives with deduplicated payloads, then read back each page's record."""
    records = read_archives(
        write_archives(
            _table(spark, data_dir, "pages"), new_scratch_path(spark, "archives")
        )
    )
    corruption_error = raise_error(
        concat_ws(" ", "status", lit("in"), "path", lit("at"), "offset")
    )
    record_type = when(col("status") == "ok", col("record_type")).otherwise(
        corruption_error
    )
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        record_type.alias("record_type"),
        "refers_to",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition signals and whether it passes the quality filters."""
    return assess_quality(_read_texts(spark, data_dir)).drop("text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping first occurrences and reporting which lines were removed."""
    return deduplicate_lines(_read_texts(spark, data_dir))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbor count and near-duplicate group at a cosine similarity of at least 0.95."""
    return group_near_vectors(
        _table(spark, data_dir, "embeddings"), PivotIndex(threshold=0.95)
    )


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "documents").select("doc_id", "text")

"""Queries that run the text operators on full tables in a data directory, hashing long values."""

from pyspark.sql import DataFrame, SparkSession

from propmart.llm.corpus import read_table
from propmart.llm.line_dedup import remove_duplicate_lines
from propmart.llm.mixing import assign_cyclic_weights, mix_sources
from propmart.llm.packing import tokenize_into_pieces, pack_pieces
from propmart.llm.quality import evaluate_documents
from propmart.llm.recompression import remove_repeated_passages
from propmart.llm.simhash import simhash_groups
from propmart.llm.suffix_index import remove_repeated_bytes
from propmart.llm.tokens import tokenizer_path
from propmart.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table

PACKING_TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    return simhash_groups(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near duplicates of earlier lines removed."""
    docs = read_table(spark, data_dir, "documents")
    with_sizes = docs.selectExpr(
        "doc_id", "text", "bigint(nvl(octet_length(text), 0)) AS n_bytes"
    )
    return remove_duplicate_lines(with_sizes).selectExpr(
        "doc_id", "n_bytes", "n_bytes - nvl(octet_length(text), 0) AS n_removed", "text"
    )


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing all repeated 200-byte substrings."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).selectExpr(
        *("doc_id", "n_bytes", "n_removed"),
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, with the matching rule or the probability."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, create_rule_table(spark, URL_RULES)).drop("url")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of 4,096 tokens."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum."""
    pieces = tokenize_into_pieces(docs, tokenizer_path(PACKING_TOKENIZER))
    return pack_pieces(pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after deduplicating 20-word passages, keeping the first."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).selectExpr("doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals and whether it passes the base rules and learned cutoffs."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return evaluate_documents(docs, labels).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            "kept",
            "array_join(failed_rules, ',') AS failed_rules",
            "risk_bound",
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).report()

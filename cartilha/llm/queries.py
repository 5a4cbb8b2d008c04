"""Queries that run each corpus operator with its production settings on the full tables in a data directory.

Texts and token ids are reported as digests, so comparing two runs, or a run with its source, is cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from cartilha.llm.bpe import round_trip
from cartilha.llm.corpus import read_corpus_table, text_or_empty, words
from cartilha.llm.line_dedup import drop_repeated_lines
from cartilha.llm.packing import tokenize_into_pieces, pack_pieces
from cartilha.llm.quality import BASE_POLICY, CURRENT_POLICY, quality_ledger
from cartilha.llm.secret_scan import PATTERN_KINDS, scan_secrets
from cartilha.llm.simhash import find_near_duplicate_groups
from cartilha.llm.substring_dedup import drop_repeated_passages
from cartilha.llm.tasks import stored
from cartilha.llm.token_files import read_token_files, write_token_files
from cartilha.llm.tokenizing import tokenizer_path
from cartilha.llm.top_k import quantize, top_k_search
from cartilha.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

EMBEDDING_SCALE = 256
QUERY_ID_STEP = 50
NUM_NEIGHBOURS = 5


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its connected component of near-duplicates."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's lines within one edit of an earlier corpus line, and a digest of the remaining text."""
    return drop_repeated_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        size("removed_lines").cast("long").alias("n_removed"),
        array_join(col("removed_lines").cast("array<string>"), ",").alias(
            "removed_lines"
        ),
        length(text_or_empty()).cast("long").alias("kept_chars"),
        _sha256(text_or_empty()).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, by quantized inner product, of each embedding whose id is divisible by 50."""
    vector = quantize(col("embedding"), EMBEDDING_SCALE).alias("vector")
    vectors = read_corpus_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k_search(
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), vectors, NUM_NEIGHBOURS
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and of the decoded text."""
    return round_trip(
        read_corpus_table(spark, data_dir), tokenizer_path(WORD_TOKENIZER)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing the corpus into 2,048-token sequences."""
    pieces = tokenize_into_pieces(
        read_corpus_table(spark, data_dir), tokenizer_path(WORD_TOKENIZER)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("tokens")).drop("tokens"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per pattern, a digest of the matches, and all spans, including entropy hits."""
    secrets = col("secrets")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(secrets, lambda secret: secret["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scan_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        _sha256(format_spans(filter_by_kind(*PATTERN_KINDS))).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, failure bitmask, and results under the base and current policies."""
    return stored(quality_ledger(read_corpus_table(spark, data_dir)), "ledger").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.keeps()).alias("base_failed"),
        CURRENT_POLICY.keeps().alias("kept"),
        "failures",
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, read them back, and report each document's location, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir), output_dir, tokenizer_path(BYTE_TOKENIZER)
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("tokens"))
        .drop("tokens")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's number of words in duplicate 35-word windows, and a digest of the remaining words."""
    deduped = drop_repeated_passages(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    n_removed = aggregate(
        "removed_words",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduped.select(
        "doc_id", n_removed.alias("n_removed"), words(col("text")).alias("kept")
    ).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        _sha256(array_join("kept", " ")).alias("kept_sha256"),
    )


def _sha256(text: Column) -> Column:
    return sha2(text, 256)

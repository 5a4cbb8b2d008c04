"""Pipeline that turns raw documents into packed training sequences using five ``cartilha.llm`` operators.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. Each stage is materialized as Parquet, so executor loss never recomputes an earlier one.

When run as a script, it writes the stages to the given directory and resumes after the last completed stage.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from cartilha.llm.corpus import read_corpus_table
from cartilha.llm.line_dedup import drop_repeated_lines
from cartilha.llm.packing import tokenize_into_pieces, pack_pieces
from cartilha.llm.quality import keep_passing
from cartilha.llm.queries import WORD_TOKENIZER
from cartilha.llm.secret_scan import redact_secrets
from cartilha.llm.simhash import drop_near_duplicates
from cartilha.llm.tasks import freeing_shuffles
from cartilha.llm.tokenizing import tokenizer_path
from cartilha.scratch import new_scratch_path, scratch_scope
from cartilha.session import build_session
from cartilha.sinks.versioned import VersionedTable
from cartilha.storage import Location, join_path

# Marker file that records which source table an output directory was built from.
_SOURCE = "_source"


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty ones."""
    return keep_passing(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each line within edit distance 1 of an earlier line.

    No rows are dropped. Duplicates that lose every line become empty and form a single group in the next stage.
    """
    return _recompute_n_chars(drop_repeated_lines(docs, report=None))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each group of SimHash near-duplicates, including exact duplicate rows."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No rows are dropped, and null text stays null."""
    return _recompute_n_chars(redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its tokens, their checksum and its position in a 2,048-token sequence."""
    pieces = tokenize_into_pieces(docs, tokenizer_path(WORD_TOKENIZER))
    return pack_pieces(pieces).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("tokens").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "tokens",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("secret_scans", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` using scratch storage. Empty input gives empty output."""
    return run_into(spark, sf_dir, new_scratch_path(spark, "pipeline"))


def run_into(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run all stages, write each to the table ``<output>/<stage>``, and return the last one.

    Stages are committed atomically and skipped once committed, so an interrupted application loses at most one
    stage. A stage's scratch tables and shuffle files are cleaned up after it commits. The output directory is
    rejected if it holds unrelated data or was started from documents with a different location or size.
    """
    docs = read_corpus_table(spark, sf_dir)
    _bind_output_to_input(
        Location(spark, output), Location(spark, join_path(sf_dir, "documents.parquet"))
    )
    for name, stage in STAGES:
        table = VersionedTable(spark, join_path(output, name))
        if not table.exists():
            with scratch_scope(spark), freeing_shuffles(spark):
                table.replace(stage(spark, docs, sf_dir))
        docs = table.read()
    return docs


def main() -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = ArgumentParser(
        description="Clean and pack a corpus. Run it again to carry on after a stop."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a new folder, or that of an earlier run on the same documents"
    )
    args = parser.parse_args()
    spark = build_session()
    run_into(spark, args.data_dir, args.output)
    for name, _ in STAGES:
        print(
            f"{name:20}{VersionedTable(spark, join_path(args.output, name)).read().count():>16,} rows"
        )


def _bind_output_to_input(output: Location, documents: Location) -> None:
    """Write the source marker to a new output directory, or verify that an existing one matches these documents."""
    marker_file = output.child(_SOURCE)
    source_fingerprint = f"{documents.qualified()} ({documents.size()} bytes)"
    if next(output.names(), None) is None:
        marker_file.create_text(source_fingerprint)
    elif not marker_file.exists() or marker_file.read_text() != source_fingerprint:
        raise FileExistsError(
            f"{output.path} was not made from {source_fingerprint}; name a new folder"
        )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    main()

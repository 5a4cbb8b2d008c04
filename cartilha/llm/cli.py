"""The corpus operators as commands. Each reads a Parquet table and stores its whole result in a new folder."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartilha.cli import BAD_LOCATION
from cartilha.llm import (
    bpe,
    chat,
    line_dedup,
    packing,
    quality,
    secret_scan,
    simhash,
    substring_dedup,
    top_k,
)
from cartilha.llm.queries import EMBEDDING_SCALE, NUM_NEIGHBOURS
from cartilha.llm.token_files import write_token_files
from cartilha.session import build_session
from cartilha.sources.parquet import read_table
from cartilha.storage import Location

log = logging.getLogger(__name__)

_POLICIES = {
    policy.version: policy for policy in (quality.BASE_POLICY, quality.CURRENT_POLICY)
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = vars(_build_parser().parse_args(argv))
    try:
        _run_job(build_session(), **arguments)
    except (FileNotFoundError, FileExistsError) as error:
        log.error("%s", error)
        return BAD_LOCATION
    return 0


def _run_job(
    spark: SparkSession,
    job: Callable[..., None],
    table: str,
    output: str,
    **options: object,
) -> None:
    # Fail fast if the output path exists: most operators run eagerly, before the final write would detect it.
    if Location(spark, output).exists():
        raise FileExistsError(f"{output} already exists; name a new folder")
    if (tokenizer_file := options.get("tokenizer_file")) and not Location(
        spark, tokenizer_file
    ).exists():
        raise FileNotFoundError(f"There is no tokenizer file at {tokenizer_file}")
    job(read_table(spark, table), output, **options)


def _with_parquet_output(operator: Callable[..., DataFrame]) -> Callable[..., None]:
    return lambda rows, output, **options: operator(rows, **options).write.parquet(
        output
    )


def _filter_by_policy(docs: DataFrame, policy: int) -> DataFrame:
    return quality.keep_passing(docs, _POLICIES[policy])


def _build_transcripts(
    rows: DataFrame, finished: bool, trained_roles: Sequence[str]
) -> DataFrame:
    return chat.format_conversations(
        chat.messages_to_events(rows) if finished else rows, trained_roles
    )


def _build_sequences(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    pieces = packing.tokenize_into_pieces(docs, tokenizer_file, capacity, end_id)
    return packing.assemble_sequences(packing.pack_pieces(pieces, capacity))


def _find_neighbours(
    candidates: DataFrame, queries: str, k: int, scale: float
) -> DataFrame:
    def quantize_embeddings(rows: DataFrame) -> DataFrame:
        return rows.select(
            "vec_id", top_k.quantize(col("embedding"), scale).alias("vector")
        )

    return top_k.top_k_search(
        quantize_embeddings(read_table(candidates.sparkSession, queries)),
        quantize_embeddings(candidates),
        k,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m cartilha.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable[..., None], description: str, *parents: ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=description, description=description, parents=parents
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("table", help="the Parquet table to read")
        subparser.add_argument("output", help="a folder that does not exist yet")
        return subparser.add_argument

    tokenizer_parser = ArgumentParser(add_help=False)
    end_token_parser = ArgumentParser(add_help=False)
    tokenizer_parser.add_argument(
        "--tokenizer",
        dest="tokenizer_file",
        required=True,
        help="a tokenizer's JSON file",
    )
    end_token_parser.add_argument(
        "--end-id", type=int, default=0, help="the id that follows every document"
    )

    add_command(
        "measure",
        _with_parquet_output(quality.quality_ledger),
        "Store each document's measurements and failure bits.",
    )
    add_command(
        "ablate",
        _with_parquet_output(quality.rule_ablations),
        "Count from a stored ledger what each quality rule rejects.",
    )
    add_option = add_command(
        "filter",
        _with_parquet_output(_filter_by_policy),
        "Keep the documents that pass a quality policy.",
    )
    add_option(
        "--policy", type=int, choices=_POLICIES, default=quality.CURRENT_POLICY.version
    )

    add_option = add_command(
        "dedup-lines",
        _with_parquet_output(line_dedup.drop_repeated_lines),
        "Remove lines near an earlier one.",
    )
    add_option("--max-edits", type=int, default=line_dedup.MAX_EDITS)
    add_option = add_command(
        "dedup-documents",
        _with_parquet_output(simhash.drop_near_duplicates),
        "Keep one of each group of copies.",
    )
    add_option("--shingle-words", type=int, default=simhash.SHINGLE_WORDS)
    add_option("--max-distance", type=int, default=simhash.MAX_DISTANCE)
    add_option = add_command(
        "dedup-passages",
        _with_parquet_output(substring_dedup.drop_repeated_passages),
        "Remove repeated passages.",
    )
    add_option("--window-words", type=int, default=substring_dedup.WINDOW_WORDS)
    add_option(
        "--passes",
        type=int,
        default=substring_dedup.NUM_PASSES,
        help="more passes need less shuffle space at a time",
    )

    add_command(
        "scan",
        _with_parquet_output(secret_scan.scan_secrets),
        "List where each document holds secrets.",
    )
    add_option = add_command(
        "redact",
        _with_parquet_output(secret_scan.redact_secrets),
        "Replace every secret with a placeholder.",
    )
    add_option("--placeholder", default=secret_scan.REDACTION_PLACEHOLDER)

    add_command(
        "encode",
        _with_parquet_output(bpe.encode),
        "Turn texts into BPE token ids.",
        tokenizer_parser,
    )
    add_command(
        "decode",
        _with_parquet_output(bpe.decode),
        "Turn BPE token ids back into texts.",
        tokenizer_parser,
    )
    add_command(
        "token-files",
        write_token_files,
        "Write token ids as files with random access.",
        tokenizer_parser,
        end_token_parser,
    )
    add_option = add_command(
        "pack",
        _with_parquet_output(_build_sequences),
        "Pack documents into training sequences.",
        tokenizer_parser,
        end_token_parser,
    )
    add_option("--capacity", type=int, default=packing.SEQUENCE_CAPACITY)

    add_option = add_command(
        "chat",
        _with_parquet_output(_build_transcripts),
        "Render chat event logs as transcripts with a loss mask.",
    )
    add_option(
        "--finished",
        action="store_true",
        help="the rows are finished messages, not events",
    )
    add_option("--trained-roles", nargs="+", default=["assistant"], metavar="ROLE")

    add_option = add_command(
        "search",
        _with_parquet_output(_find_neighbours),
        "Find each query's nearest embeddings, other than its own id.",
    )
    add_option(
        "--queries",
        required=True,
        help="a Parquet table with vec_id and embedding, like the searched one",
    )
    add_option("-k", type=int, default=NUM_NEIGHBOURS)
    add_option(
        "--scale",
        type=float,
        default=EMBEDDING_SCALE,
        help="a component x counts as floor(scale * x)",
    )
    return parser

"""Small test corpora and shared helpers. All text is synthetic."""

from __future__ import annotations

import hashlib
import re
import struct
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from cartilha.llm.tokenizing import tokenizer_path

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = "key row id tag place line number staying intervals fingerprint first root measured failures a.b".split()


def random_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    syllables = "an er th in ou re on st ly é ção ba mi".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, random_text(1, 60)),
    (1, random_text(1, 60)),
    (1, random_text(2, 50)),
    (None, random_text(1, 60)),
    (None, random_text(3, 40)),
    (None, None),
    (2, None),
    (3, ""),
    (4, " \t\n\x0b\x0c\r\n"),
    (
        -5,
        "One  two\u00a0three\x1cfour\u2003ÀÉ İ ΟΔΟΣ e\u0301 😀\x00 it's 42 <|endoftext|> end \n",
    ),
    (6, "\n".join(random_text(100 + line, 50) for line in range(600))),
    (7, "x" * 30_000),
    (2**63 - 1, "last " * 50),
]


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], num_partitions: int = 2
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(num_partitions)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 2
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, adding a column for each of ``COLLIDING_COLUMN_NAMES``."""
    return table(spark, "doc_id long, text string", rows, num_partitions).withColumns(
        {n: lit(n) for n in COLLIDING_COLUMN_NAMES}
    )


def read_stored_rows(
    data_dir: str, name: str = "documents", columns: Sequence[str] = ("doc_id", "text")
) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_counts = Counter(map(_to_hashable, actual))
    expected_counts = Counter(map(_to_hashable, expected))
    rows_match = actual_counts == expected_counts
    assert (
        rows_match
    ), f"unexpected {list(actual_counts - expected_counts)!r:.600}, missing {list(expected_counts - actual_counts)!r:.600}"


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name).removeprefix("file:"))


@cache
def library_ids(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def _to_hashable(value: object) -> object:
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value

"""End-to-end tests for the corpus CLI commands. All texts, secrets and chats are synthetic."""

import pytest

from cartilha.cli import BAD_LOCATION
from cartilha.llm.cli import main
from cartilha.llm.queries import BYTE_TOKENIZER
from cartilha.llm.token_files import read_token_files
from cartilha.llm.tokenizing import tokenizer_path
from tests.llm.support import (
    assert_rows_equal,
    documents,
    library_ids,
    random_text,
    table,
    pack_token_ids,
    tokenizer,
)

TEXT = random_text(21, 60)
LEAK = "the password=hunter22 leaked"
ROWS = [(1, TEXT), (2, TEXT), (3, LEAK), (4, None)]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus") / "documents"
    documents(spark, ROWS).write.parquet(str(path))
    return path


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a command, writing to ``tmp_path / command``, and reads back the output."""

    def run_command(command, source, *options):
        assert main([command, str(source), str(tmp_path / command), *options]) == 0
        return spark.read.parquet(str(tmp_path / command))

    return run_command


@pytest.mark.parametrize(
    "line, expected",
    [
        ("filter --policy 1", ROWS[:2]),
        ("dedup-lines --max-edits 0", [ROWS[0], (2, ""), *ROWS[2:]]),
        ("dedup-documents", [ROWS[0], *ROWS[2:]]),
        ("dedup-passages --passes 1", [(1, ""), (2, ""), *ROWS[2:]]),
        ("redact --placeholder ***", [*ROWS[:2], (3, "the *** leaked"), ROWS[3]]),
    ],
)
def test_cleaning_commands_write_cleaned_text(run, docs, line, expected):
    command, *options = line.split()
    assert_rows_equal(run(command, docs, *options).select("doc_id", "text"), expected)


def test_scan_and_ablate_commands_write_results(run, docs, tmp_path):
    assert_rows_equal(
        run("scan", docs).selectExpr("doc_id", "inline(secrets)"),
        [(3, 4, 21, "assign")],
    )
    run("measure", docs)
    ablations = run("ablate", tmp_path / "measure").filter("rule = 'too_few_words'")
    assert_rows_equal(
        ablations.select("policy", "kept", "failing"), [(1, 2, 2), (2, 2, 2)]
    )


def test_token_commands_match_reference_tokenizer(spark, run, docs, tmp_path):
    tokenizer_args = "--tokenizer", tokenizer_path(BYTE_TOKENIZER)
    ids_by_doc = {doc_id: library_ids(BYTE_TOKENIZER, text) for doc_id, text in ROWS}
    assert_rows_equal(run("encode", docs, *tokenizer_args), ids_by_doc.items())
    decoded = [
        (doc_id, tokenizer(BYTE_TOKENIZER).decode(ids))
        for doc_id, ids in ids_by_doc.items()
    ]
    assert_rows_equal(run("decode", tmp_path / "encode", *tokenizer_args), decoded)

    tokens_with_eos = {
        doc_id: pack_token_ids([*ids, 7]) for doc_id, ids in ids_by_doc.items()
    }
    (sequence,) = run("pack", docs, *tokenizer_args, "--end-id", "7").collect()
    assert sorted(piece.doc_id for piece in sequence.pieces) == sorted(ids_by_doc)
    assert sequence.tokens == b"".join(
        tokens_with_eos[piece.doc_id] for piece in sequence.pieces
    )
    assert (
        main(
            [
                "token-files",
                str(docs),
                str(tmp_path / "files"),
                *tokenizer_args,
                "--end-id",
                "7",
            ]
        )
        == 0
    )
    assert_rows_equal(
        read_token_files(spark, str(tmp_path / "files")).select("doc_id", "tokens"),
        tokens_with_eos.items(),
    )


def test_chat_command_formats_finished_messages_as_transcript(spark, run, tmp_path):
    turns_df = table(
        spark,
        "conv_id long, turn int, role string, text string",
        [(1, 1, "bot", "b"), (1, 0, "user", "a")],
    )
    turns_df.write.parquet(str(tmp_path / "turns"))
    (row,) = run(
        "chat", tmp_path / "turns", "--finished", "--trained-roles", "bot"
    ).collect()
    assert row.text == "<|im_start|>user\na<|im_end|>\n<|im_start|>bot\nb<|im_end|>\n"
    assert [row.text[start:end] for start, end in row.loss_spans] == ["b"]


def test_search_scales_embeddings_and_excludes_self_matches(spark, run, tmp_path):
    path = str(tmp_path / "vectors")
    rows = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [0.0, 2.0])]
    table(spark, "vec_id long, embedding array<double>", rows).write.parquet(path)
    neighbours_df = run("search", path, "--queries", path, "-k", "1", "--scale", "2")
    assert_rows_equal(neighbours_df, [(1, 1, 2, 2), (2, 1, 3, 4), (3, 1, 2, 4)])


def test_rejects_invalid_paths_before_processing(spark, docs, tmp_path):
    output_path = str(tmp_path / "output")
    missing_path = str(tmp_path / "missing")
    assert main(["filter", str(docs), str(docs)]) == BAD_LOCATION
    assert main(["filter", missing_path, output_path]) == BAD_LOCATION
    assert (
        main(["token-files", str(docs), output_path, "--tokenizer", missing_path])
        == BAD_LOCATION
    )
    assert not list(tmp_path.iterdir())
    assert_rows_equal(spark.read.parquet(str(docs)).select("doc_id", "text"), ROWS)

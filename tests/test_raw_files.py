"""Tests for raw CSV and Excel ingestion, using Python's CSV and XML parsers as the reference."""

import gzip
import re
from collections import Counter

import pytest
from pyspark.sql.functions import input_file_name

from cartilha.errors import MissingTableError
from cartilha.plans.ingestion.bronze import (
    bronze_ingest,
    bronze_path,
    compute_column_coverage,
    ingest,
    storage_savings,
)
from cartilha.plans.ingestion.lake import inventory
from cartilha.plans.ingestion.scans import csv_scan, csv_type_inference, excel_scan
from cartilha.plans.medallion.gold import gold_computed
from cartilha.plans.medallion.runs import (
    SERVING,
    raw_to_serving_run,
    run_raw_to_serving,
)
from cartilha.rules import PUBLISHED_STATUS
from cartilha.sources import delimited, raw, xlsx
from cartilha.sources.inventory import MAX_EXTRA_FOLDERS, list_files
from cartilha.sources.raw import (
    MUNICIPAL_TARGET_FILES,
    MUNICIPALITY_FILES,
    STATE_TARGET_FILES,
    STUDENT_FILES,
)
from cartilha.streaming.raw_files import stream_csv_to_bronze
from tests.support.raw_files import (
    read_archived_files,
    build_csv_file,
    parse_double,
    parse_integer,
    read_valid_records,
    parse_valid_files,
    workbook,
    workbook_from_xml,
    write_files,
)
from tests.support.tables import assert_rows_approx_equal

LOAD_METADATA_COLUMNS = ("bronze_ts", "nu_carga")


def test_csv_scan_reads_all_records_from_valid_files(spark, data_dir):
    expected = [
        (
            file_name,
            parse_integer(student_id),
            parse_integer(year, 32),
            parse_integer(municipality_id),
            parse_integer(school_id),
            parse_integer(attendance_flag, 32),
            score,
            note,
        )
        for file_name, student_id, year, municipality_id, school_id, attendance_flag, score, note in read_valid_records(
            data_dir, STUDENT_FILES
        )
    ]
    assert_rows_approx_equal(csv_scan(spark, data_dir), expected)


def test_excel_scan_reads_first_sheet_and_preserves_text_in_numeric_columns(
    spark, data_dir
):
    def parse_integer_cell(cell, bits):
        if isinstance(cell, float):
            return parse_integer(str(int(cell)), bits) if cell.is_integer() else None
        return (
            parse_integer(cell, bits) if cell and re.fullmatch("[0-9]+", cell) else None
        )

    def split_number_and_text(cell):
        return (cell, None) if isinstance(cell, float) else (None, cell)

    expected = [
        (
            path,
            row_number,
            parse_integer_cell(municipality_id, 64),
            parse_integer_cell(year, 32),
            *split_number_and_text(target),
            name,
            state,
        )
        for path, rows in parse_valid_files(data_dir, MUNICIPAL_TARGET_FILES).items()
        for row_number, (municipality_id, year, target, name, state) in rows.items()
    ]
    assert_rows_approx_equal(excel_scan(spark, data_dir), expected)


def test_type_inference_uses_all_values(spark, data_dir):
    expected = []
    for source in raw.CSV_SOURCES:
        for column, values in zip(
            source.header, list(zip(*read_valid_records(data_dir, source)))[1:]
        ):
            null_count = values.count(None)
            integer_count = sum(parse_integer(value) is not None for value in values)
            decimal_count = (
                sum(parse_double(value) is not None for value in values) - integer_count
            )
            text_count = len(values) - null_count - integer_count - decimal_count
            inferred_type = (
                "string"
                if text_count
                else "bigint" if integer_count and not decimal_count else "double"
            )
            expected.append(
                (
                    source.name,
                    column,
                    null_count,
                    integer_count,
                    decimal_count,
                    text_count,
                    inferred_type,
                )
            )
    assert_rows_approx_equal(csv_type_inference(spark, data_dir), expected)


def test_ingest_marks_files_loaded_or_failed_and_skips_empty_sources(spark, data_dir):
    expected = []
    for source in raw.RAW_SOURCES:
        valid_files, all_files = parse_valid_files(
            data_dir, source
        ), read_archived_files(data_dir, source)
        outcomes = [
            (
                (name, "loaded", len(valid_files[name]))
                if name in valid_files
                else (name, "failed", 0)
            )
            for name in all_files
        ]
        expected += [
            (source.name, *outcome) for outcome in outcomes or [(None, "skipped", 0)]
        ]
    assert_rows_approx_equal(bronze_ingest(spark, data_dir), expected)


def test_storage_savings_counts_only_valid_files(spark, data_dir):
    expected = []
    for source in raw.CSV_SOURCES:
        if valid_files := parse_valid_files(data_dir, source):
            raw_bytes = sum(
                len(content)
                for name, content in read_archived_files(data_dir, source).items()
                if name in valid_files
            )
            expected.append(
                (
                    source.name,
                    len(valid_files),
                    raw_bytes,
                    sum(map(len, valid_files.values())),
                )
            )
    savings = storage_savings(spark, data_dir).collect()
    assert_rows_approx_equal([row[:4] for row in savings], expected)
    for row in savings:
        assert row.bronze_bytes > 0
        assert row.saving_pct == pytest.approx(
            100 * (1 - row.bronze_bytes / row.raw_bytes)
        )


def test_streaming_ingest_matches_batch_read(spark, data_dir):
    row_counts, present_counts = Counter(), Counter()
    for (
        file_name,
        _,
        _,
        municipality_id,
        _,
        attendance_flag,
        _,
        _,
    ) in read_valid_records(data_dir, STUDENT_FILES):
        row_counts[file_name, parse_integer(municipality_id)] += 1
        present_counts[file_name, parse_integer(municipality_id)] += (
            parse_integer(attendance_flag) == 1
        )
    assert_rows_approx_equal(
        stream_csv_to_bronze(spark, data_dir),
        [(*key, row_counts[key], present_counts[key]) for key in row_counts],
    )


def test_serving_pipeline_keeps_first_record_per_municipality(spark, data_dir):
    assessed_counts = Counter(
        parse_integer(municipality_id)
        for _, student_id, _, municipality_id, _, attendance_flag, _, _ in read_valid_records(
            data_dir, STUDENT_FILES
        )
        if parse_integer(attendance_flag) == 1
        and None not in (parse_integer(student_id), parse_integer(municipality_id))
    )
    documents = {}
    for _, raw_id, name, state, mean, rate in read_valid_records(
        data_dir, MUNICIPALITY_FILES
    ):
        municipality_id, status = parse_integer(raw_id), (
            PUBLISHED_STATUS.met
            if (parse_double(mean) or 0) >= 743
            else PUBLISHED_STATUS.below
        )
        documents.setdefault(
            municipality_id,
            (
                name,
                municipality_id,
                state,
                parse_double(rate),
                assessed_counts[municipality_id],
                status,
                "Não Informado",
            ),
        )
    assert_rows_approx_equal(raw_to_serving_run(spark, data_dir), documents.values())


def test_failed_stage_aborts_downstream_stages(spark, tmp_path):
    raw_dir = write_files(
        tmp_path / "raw",
        {"TS_MUNICIPIO.csv": build_csv_file(MUNICIPALITY_FILES, "1;Ipu;JA;750;50")},
    )
    with pytest.raises(MissingTableError, match="ts_aluno"):
        run_raw_to_serving(spark, raw_dir, str(tmp_path / "lake"))
    assert not (tmp_path / "lake" / SERVING).exists()


def test_mean_includes_scores_with_decimal_comma(spark, tmp_path):
    files = {
        "TS_ALUNO.csv": build_csv_file(
            STUDENT_FILES,
            "1;2026;7;1;1;740.5;",
            "2;2026;7;1;1;750,5;",
            "3;2026;7;1;1;ausente;",
        ),
        "TS_MUNICIPIO.csv": build_csv_file(MUNICIPALITY_FILES, "7;Ipu;JA;750;50"),
    }
    bronze_dir = str(tmp_path / "bronze")
    ingest(spark, write_files(tmp_path / "raw", files), bronze_dir)
    assert_rows_approx_equal(
        gold_computed(spark, bronze_dir).select(
            "qtd_alunos_avaliados", "proficiencia_media"
        ),
        [(3, 745.5)],
    )


def test_ingest_keeps_mixed_type_columns_as_strings_and_is_idempotent(spark, tmp_path):
    # The two malformed files are synthetic test cases.
    files = {
        "TS_MUNICIPIO/good.csv": build_csv_file(
            MUNICIPALITY_FILES, "1;São Bento;NA;743,5;50", "", "2;Ipu;JA;750.5;51.5"
        ),
        "TS_MUNICIPIO/late/wide.csv": build_csv_file(
            MUNICIPALITY_FILES, "x;Itu;JA;1;1;1"
        ),
        "TS_MUNICIPIO/empty.csv": b"",
        "TS_MUNICIPIO/_SUCCESS": b"",
        "metas_ufs.xlsx": workbook(
            {
                1: STATE_TARGET_FILES.header,
                2: ["JA", 2031, "> 80"],
                3: ["OR", 2031, 70.5],
            }
        ),
        "unrelated/notes.txt": b"ignored",
    }
    raw_dir = write_files(tmp_path / "raw área", files)
    bronze_dir = str(tmp_path / "bronze")
    sources = [STUDENT_FILES, MUNICIPALITY_FILES, STATE_TARGET_FILES]
    ingest(spark, raw_dir, bronze_dir, sources)
    first_run_rows = spark.read.parquet(
        bronze_path(bronze_dir, MUNICIPALITY_FILES)
    ).collect()
    assert_rows_approx_equal(
        ingest(spark, f"file://{raw_dir}/", bronze_dir, sources).drop(
            "size_bytes", *LOAD_METADATA_COLUMNS
        ),
        [
            ("TS_ALUNO", None, "skipped", 0, "no files"),
            ("TS_MUNICIPIO", "good.csv", "loaded", 2, None),
            ("TS_MUNICIPIO", "late/wide.csv", "failed", 0, raw.TOO_MANY_FIELDS),
            ("TS_MUNICIPIO", "empty.csv", "failed", 0, raw.EMPTY),
            ("metas_ufs", "metas_ufs.xlsx", "loaded", 2, None),
        ],
    )
    assert_rows_approx_equal(
        spark.read.parquet(bronze_path(bronze_dir, MUNICIPALITY_FILES)), first_run_rows
    )
    assert_rows_approx_equal(
        [row[: -len(LOAD_METADATA_COLUMNS)] for row in first_run_rows],
        [
            ("good.csv", 2, 1, "São Bento", None, "743,5", 50.0),
            ("good.csv", 4, 2, "Ipu", "JA", "750.5", 51.5),
        ],
    )
    assert_rows_approx_equal(
        spark.read.parquet(bronze_path(bronze_dir, STATE_TARGET_FILES)).drop(
            "caminho", *LOAD_METADATA_COLUMNS
        ),
        [(2, "JA", 2031, "> 80"), (3, "OR", 2031, "70.5")],
    )


def test_files_with_different_headers_are_validated_independently_and_keep_all_columns(
    spark, tmp_path
):
    # The error page and the malformed files are synthetic test cases.
    files = {
        "TS_ALUNO/a.csv": b'NU_ANO;"ID_ALUNO";LINHA;CEP\r\n2025;1;x;01\r\n2025;x;NA;02\r\n',
        "TS_ALUNO/b.csv": b"id_aluno;Nota.`Final`\n7;1.5\n",
        "TS_ALUNO/page.csv": b"<html>" + b"Service unavailable " * 1000,
        "TS_ALUNO/twice.csv": b"ID_ALUNO;x;X\n1;2;3\n",
        "TS_ALUNO/unnamed.csv": b"ID_ALUNO;\n1;2\n",
        "TS_ALUNO/wide.csv": b"ID_ALUNO;LOST\n1;2;\n",
        "metas_ufs.xlsx": workbook({1: ["Meta 2030 (%)", "SIGLA_UF"], 2: [80.5, "JA"]}),
    }
    bronze_dir = str(tmp_path / "bronze")
    sources = [
        STUDENT_FILES.requiring(["ID_ALUNO"]),
        STATE_TARGET_FILES.requiring(["sigla_uf"]),
    ]
    report_df = ingest(spark, write_files(tmp_path / "raw", files), bronze_dir, sources)
    expected_errors = {
        "page.csv": raw.MISSING_COLUMNS,
        "twice.csv": raw.INVALID_COLUMN_NAMES,
        "unnamed.csv": raw.INVALID_COLUMN_NAMES,
        "wide.csv": raw.TOO_MANY_FIELDS,
    }
    assert (
        dict(
            report_df.filter("status = 'failed'").select("caminho", "problem").collect()
        )
        == expected_errors
    )
    students_df, targets_df = (
        spark.read.parquet(bronze_path(bronze_dir, source)).drop(*LOAD_METADATA_COLUMNS)
        for source in sources
    )
    assert students_df.columns[2:] == [
        "id_aluno",
        "_linha",
        "cep",
        "nota.`final`",
        "nu_ano",
    ]
    assert_rows_approx_equal(
        students_df.drop("caminho"),
        [
            (2, "1", "x", "01", None, 2025),
            (3, "x", None, "02", None, 2025),
            (2, "7", None, None, 1.5, None),
        ],
    )
    assert targets_df.dtypes[2:] == [
        ("sigla_uf", "string"),
        ("meta 2030 (%)", "double"),
    ]
    coverage_df = compute_column_coverage(
        students_df, report_df.filter("fonte = 'TS_ALUNO'")
    )
    assert_rows_approx_equal(
        coverage_df.filter("column_name = 'LINHA' OR caminho = 'page.csv'"),
        [
            ("a.csv", "LINHA", "loaded", 2, 1),
            ("b.csv", "LINHA", "loaded", 1, 0),
            ("page.csv", None, "failed", 0, 0),
        ],
    )


def test_files_are_validated_by_content_not_name(spark, tmp_path):
    valid_content = build_csv_file(STUDENT_FILES, "1;2026;7;1;1;750;")
    names = ["b.csv.gz", "_late.csv", ".hidden/100%25.csv"]
    files = {f"TS_ALUNO/{name}": valid_content for name in names} | {
        "TS_ALUNO/packed.csv": gzip.compress(valid_content)
    }
    report_df = ingest(
        spark,
        write_files(tmp_path / "raw", files),
        str(tmp_path / "bronze"),
        [STUDENT_FILES],
    )
    expected = [*[(name, "loaded", 1) for name in names], ("packed.csv", "failed", 0)]
    assert_rows_approx_equal(
        report_df.select("caminho", "status", "row_count"), expected
    )


@pytest.mark.parametrize("block_bytes", [1, 37, 500])
def test_line_numbering_and_validation_span_file_splits(
    spark, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(delimited, "BLOCK_BYTES", block_bytes)
    line_numbers = range(2, 5 + block_bytes)
    lines = [f'{line_number};2026;1;1;1;700;"não;"""' for line_number in line_numbers]
    files = {
        "TS_ALUNO/sound.csv": build_csv_file(STUDENT_FILES, *lines, line_end="\r\n")[
            :-2
        ],
        "TS_ALUNO/bad_at_the_end.csv": build_csv_file(
            STUDENT_FILES, *lines, "1;2;3;4;5;6;7;8"
        ),
    }
    (source_files,) = raw.find_files(
        spark, write_files(tmp_path, files), [STUDENT_FILES]
    ).values()
    read_result = delimited.read_delimited(source_files, STUDENT_FILES, lossless=True)
    # Records are read lazily, so check that a file added after the listing is not picked up.
    write_files(tmp_path, {"TS_ALUNO/later.csv": files["TS_ALUNO/sound.csv"]})
    expected = [
        ("sound.csv", line_number, line_number, 'não;"') for line_number in line_numbers
    ]
    assert_rows_approx_equal(
        read_result.records.select("caminho", "linha", "id_aluno", "tx_observacao"),
        expected,
    )
    assert read_result.files.count() == 2


def test_partitioned_table_is_listed_in_parallel_with_exact_paths(spark, tmp_path):
    files = {f"gold/table/time=10%3A{i}/part-0.parquet": b"ab" for i in range(1000)} | {
        "notes": b""
    }
    root = write_files(tmp_path, files | {"gold/table/_SUCCESS": b""})
    counts_by_task = (
        list_files(spark, root).groupBy(input_file_name()).count().collect()
    )
    assert (
        max(count for _, count in counts_by_task)
        <= 1.5 * 1000 / spark.sparkContext.defaultParallelism + MAX_EXTRA_FOLDERS
    )
    expected = [
        (path, "gold/table", 2, 2 / 1024, 2000) for path in files if path != "notes"
    ]
    assert_rows_approx_equal(
        inventory(spark, root), [*expected, ("notes", "notes", 0, 0.0, 0)]
    )


def test_sheet_parsing_handles_rich_text_formulas_and_missing_cell_references():
    content = workbook_from_xml(
        '<row><c t="s"><v>0</v></c><c s="3"/><c t="b"><v>1</v></c></row>'
        '<row r="5"><c r="AB5"><f>1+1</f><v>2</v></c><c t="str"><v>7</v></c></row><row><c r="A6"/></row>',
        "<si><r><rPr/><t>São </t></r><r><t>Bento</t></r><rPh><t>hint</t></rPh></si>",
    )
    assert list(xlsx.read_first_sheet(content)) == [
        (1, {0: ("São Bento", False), 2: ("True", False)}),
        (5, {27: ("2", True), 28: ("7", False)}),
    ]

"""Tests for the serving document format and collection contents after reruns and failures."""

import json
import sys
from math import nan
from unittest.mock import MagicMock

import pytest

from cartilha.errors import MissingTableError
from cartilha.plans.serving.documents import export_gold, upsert_editions
from cartilha.sinks.mongodb import MongoCollection
from cartilha.sources.tables import GOLD_EDITIONS
from tests.support.stops import FileDocumentStore
from tests.support.tables import (
    assert_rows_approx_equal,
    snapshot_data_files,
    create_dataframe,
)

ROWS = [(1, " Ipê ", "JA", 2, 743.12, "≥ 743", 2021)] * 2 + [
    (None, None, "", None, nan, None, 2022)
]
EXPECTED_DOCUMENTS = [*ROWS[:2], (None, None, "", None, None, None, 2022)]


@pytest.fixture
def gold(spark, tmp_path):
    create_dataframe(spark, GOLD_EDITIONS.schema, ROWS).write.parquet(
        str(tmp_path / "gold")
    )
    return tmp_path / "gold"


def test_export_is_idempotent_and_writes_one_flat_utf8_document_per_row(
    spark, gold, tmp_path
):
    collection_path = tmp_path / "collection"
    assert [export_gold(spark, str(gold), str(collection_path)) for _ in range(2)] == [
        3,
        3,
    ]
    text = b"".join(snapshot_data_files(collection_path).values()).decode("utf-8")
    documents = [json.loads(line) for line in text.splitlines()]
    assert "≥" in text
    assert all(list(document) == list(GOLD_EDITIONS.types) for document in documents)
    assert_rows_approx_equal(
        [document.values() for document in documents], EXPECTED_DOCUMENTS
    )


def test_export_overwrites_document_store(spark, gold, tmp_path):
    store = FileDocumentStore(tmp_path)
    store.put([{"stale": {"id_municipio": 99}}])
    assert [export_gold(spark, str(gold), store) for _ in range(2)] == [3, 3]
    assert_rows_approx_equal(
        [document.values() for document in store.documents()], EXPECTED_DOCUMENTS
    )


def test_export_preserves_existing_collection_when_gold_is_unreadable(
    spark, gold, tmp_path
):
    collection_path = tmp_path / "collection"
    export_gold(spark, str(gold), str(collection_path))
    original_files = snapshot_data_files(collection_path)
    with pytest.raises(MissingTableError):
        export_gold(spark, str(tmp_path / "missing"), str(collection_path))
    # Deliberately write an invalid Parquet file. It sorts last, so the read fails only once rows are scanned.
    (gold / "part-99999.parquet").write_text("not Parquet")
    with pytest.raises(Exception, match="part-99999"):
        export_gold(spark, str(gold), str(collection_path))
    assert snapshot_data_files(collection_path) == original_files


def test_upsert_keeps_latest_document_when_editions_are_stale_or_replayed(
    spark, tmp_path
):
    older_rows = [
        (1, "Antigo", "JA", 5, 700.0, "a", 2020),
        (2, "Só Antes", "OR", 1, 750.0, "b", 2020),
    ]
    newer_rows = [
        (1, None, "JA", 1, 1.0, "c", 2021),
        (1, "Novo", None, None, None, None, 2021),
    ]
    for edition in (newer_rows, older_rows, newer_rows):
        upsert_editions(
            create_dataframe(spark, GOLD_EDITIONS.schema, edition), str(tmp_path)
        )
    lines = [
        line
        for file in tmp_path.rglob("*.json")
        for line in file.read_text(encoding="utf-8").splitlines()
    ]
    assert_rows_approx_equal(
        [json.loads(line).values() for line in lines], [newer_rows[1], older_rows[1]]
    )
    assert spark.read.json(str(tmp_path)).count() == 2


def test_mongodb_sink_upserts_by_id_with_one_connection_per_task(monkeypatch):
    # Mock the client library and use a dummy URI.
    pymongo = MagicMock()
    monkeypatch.setitem(sys.modules, "pymongo", pymongo)
    store = MongoCollection("mongodb://example.invalid", "analytics", "municipios")
    store.clear()
    store.put([{"a": {"ano": 2025}}, {"b": {"ano": 2026}}])
    collection = pymongo.MongoClient.return_value.__enter__.return_value["analytics"][
        "municipios"
    ]
    collection.delete_many.assert_called_once_with({})
    pymongo.ReplaceOne.assert_any_call({"_id": "a"}, {"ano": 2025}, upsert=True)
    collection.bulk_write.assert_called_with(
        [pymongo.ReplaceOne.return_value], ordered=False
    )
    assert (pymongo.MongoClient.call_count, collection.bulk_write.call_count) == (2, 2)

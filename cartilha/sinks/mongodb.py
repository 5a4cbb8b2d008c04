"""MongoDB implementation of ``DocumentStore``. Requires the optional ``pymongo`` package on every node."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from types import ModuleType


@dataclass(frozen=True)
class MongoCollection:
    """A MongoDB collection accessed through a connection URI."""

    uri: str = field(repr=False)
    database: str
    collection: str

    def clear(self) -> None:
        """Delete all documents."""
        with _import_pymongo().MongoClient(self.uri) as client:
            client[self.database][self.collection].delete_many({})

    def put(self, batches: Iterable[Mapping[str, dict]]) -> None:
        """Upsert documents by ID over a single connection, with one bulk write per batch."""
        pymongo = _import_pymongo()
        with pymongo.MongoClient(self.uri) as client:
            for batch in batches:
                writes = [
                    pymongo.ReplaceOne({"_id": key}, document, upsert=True)
                    for key, document in batch.items()
                ]
                client[self.database][self.collection].bulk_write(writes, ordered=False)


def _import_pymongo() -> ModuleType:
    try:
        import pymongo
    except ImportError as error:
        raise ImportError(
            "Serving to MongoDB needs pymongo: install cartilha[mongodb]."
        ) from error
    return pymongo

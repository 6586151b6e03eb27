"""Clients that keep their data in a folder, so that tasks in other processes can share it."""

import hashlib
import json
import sys
from pathlib import Path

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _FileBackedClient:
    def __init__(self, folder: Path):
        self.folder = folder

    def close(self) -> None:
        self.folder = None

    def _put(self, name: str, key: str, value: str) -> None:
        (self.folder / name).mkdir(exist_ok=True)
        file_name = hashlib.sha256(key.encode()).hexdigest()
        (self.folder / name / file_name).write_text(json.dumps([key, value]))

    def _entries(self, name: str) -> list[list[str]]:
        return [
            json.loads(file.read_text())
            for file in sorted(self.folder.glob(f"{name}/*"))
        ]


class FakeHashClient(_FileBackedClient):
    def hset(self, name: str, mapping: dict[str, str]) -> None:
        for field, value in mapping.items():
            self._put(name, field, value)

    def hscan_iter(self, name: str, count: int):
        return iter(self._entries(name))


class FakeSearchClient(_FileBackedClient):
    """While a file `full` exists, it stores the first document of a request and rejects others."""

    def bulk(self, index: str, operations: list) -> dict:
        items = []
        for action, document in zip(operations[::2], operations[1::2]):
            if items and (self.folder / "full").exists():
                items.append({"index": {"error": "disk full"}})
            else:
                self._put(index, action["index"]["_id"], document)
                items.append({"index": {}})
        return {"errors": any(item["index"] for item in items), "items": items}

    def search(self, index: str, scroll: str, size: int, slice: dict) -> dict:
        entries = self._entries(index)[slice["id"] :: slice["max"]]
        self._hits = [
            {"_id": key, "_source": json.loads(text)} for key, text in entries
        ]
        self._size = size
        return self.scroll("only", scroll)

    def scroll(self, scroll_id: str, scroll: str) -> dict:
        page, self._hits = self._hits[: self._size], self._hits[self._size :]
        return {"_scroll_id": scroll_id, "hits": {"hits": page}}

    def clear_scroll(self, scroll_id: str) -> None:
        del self._hits

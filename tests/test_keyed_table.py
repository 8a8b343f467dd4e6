"""Test the I/O of keyed table loads and lookups, and which row is retained for each key."""

from pathlib import Path

import pytest

from caseload.sources import notes
from tests.support.rows import table

_SCHEMA = "id long, seq long, name string"


def list_data_files(keyed_table):
    return set(Path(keyed_table.dataset.path).rglob("*.parquet"))


def test_interrupted_publish_keeps_pointer_to_previous_export(store, monkeypatch):
    def write_then_fail(*args):
        original_write_note(*args)
        raise RuntimeError("power cut")

    export = store.dataset("export")
    original_write_note = notes.write_note
    for _ in range(2):
        export.publish(lambda folder: Path(folder).mkdir(parents=True))
    monkeypatch.setattr(notes, "write_note", write_then_fail)
    with pytest.raises(RuntimeError, match="power cut"):
        export.publish(lambda folder: Path(folder).mkdir())
    assert Path(export.path, "_CURRENT").read_text() == "00000002-full"

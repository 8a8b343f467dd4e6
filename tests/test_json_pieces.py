"""Test byte-range JSON parsing against Python's whole-file parse. All inputs are synthetic and many are malformed."""

import json
import random

import pytest
from pyspark.sql import functions as F

from caseload.documents import downloads
from caseload.documents.downloads import (
    audit_files,
    process_readable_files,
    validate_documents,
)
from caseload.documents.json_pieces import split_into_chunks
from caseload.documents.mappings import Field
from caseload.session import RANGE_BYTES, session_setting
from caseload.sources.byte_ranges import split_into_byte_ranges, concat_range_data
from caseload.sources.landing import read_landing_ranges
from tests.support.rows import assert_rows, table

_ZONE_MAPPINGS = {"zones": [Field("labelFr", "text")]}
_TEXTS = ["", "\\", "\\" * 9, '"', '\\",', "],[", "},{", "é€😀", "\n", ",", '"' * 5]
_EDGE_CASE_CONTENTS = [
    b"",
    b" ",
    b"[]",
    b" [ ] ",
    b"[1,]",
    b"[,1]",
    b"[1,,2]",
    b"[1,2],3",
    b"[1,2][3,4]",
]
_EDGE_CASE_CONTENTS += [b"1,2", b'"a,b"', b"[1,2}"]
_EDGE_CASE_CONTENTS += [
    b'{"a":1,"b":[2,3]}',
    b'{"a":1,}',
    b'{"a":1,2}',
    b'[1,"a":2]',
    b'[1,"\xe9",3]',
    b"\xef\xbb\xbf[1,2]",
    b"}",
]


def value(rng, depth=0):
    kind = rng.randrange(4 if depth < 3 else 2)
    if kind < 2:
        return rng.choice([None, True, -1.5e30, 12, *_TEXTS])
    children = [value(rng, depth + 1) for _ in range(rng.randrange(4))]
    return children if kind == 2 else dict(zip(rng.sample(_TEXTS, 3), children))


def generate_file_contents(count):
    rng = random.Random(3)
    for i in range(count):
        payload = [value(rng) for _ in range(rng.randrange(7))] if i % 5 else value(rng)
        raw = json.dumps(
            payload, ensure_ascii=rng.random() < 0.3, indent=rng.choice([None, 1])
        ).encode()
        pos = rng.randrange(len(raw))
        extra_byte = bytes([rng.choice(b'",\\[]{}')])
        yield rng.choice(
            [
                raw,
                raw,
                raw,
                raw[:pos],
                raw[:pos] + raw[pos + 1 :],
                raw[:pos] + extra_byte + raw[pos:],
            ]
        )


def reference_parse(content):
    try:
        parsed = json.loads(content.decode())
    except ValueError:
        return "malformed", None
    return ("ok", parsed) if isinstance(parsed, list) else ("not_array", None)


def make_files_df(spark, contents):
    files_df = table(spark, "file_id long, content binary", *enumerate(contents, 1))
    return files_df.selectExpr(
        "file_id", "'zones.json' AS file_name", "string(content) AS file_content"
    )


def assert_matches_whole_file_parse(files_df, contents):
    expected = {
        file_id: reference_parse(content) for file_id, content in enumerate(contents, 1)
    }
    audit = audit_files(files_df, _ZONE_MAPPINGS)
    assert_rows(
        audit.verdicts.select("file_id", "status", "n_documents", "size_bytes"),
        [
            (n, status, None if docs is None else len(docs), len(contents[n - 1]))
            for n, (status, docs) in expected.items()
        ],
    )
    quarantined = audit.unreadable_files.selectExpr(
        "file_id", "binary(file_content)"
    ).collect()
    assert dict(quarantined) == {
        n: contents[n - 1] for n, (status, _) in expected.items() if status != "ok"
    }
    elements = process_readable_files(files_df, _ZONE_MAPPINGS, lambda df: df).collect()
    assert {
        (row.file_id, row.doc_position): json.loads(row.text) for row in elements
    } == {
        (n, position): element
        for n, (_, docs) in expected.items()
        for position, element in enumerate(docs or [], 1)
    }


@pytest.mark.parametrize("range_bytes", [1, 3, 16])
def test_handles_range_boundaries_inside_strings_escapes_and_multibyte_characters(
    spark, range_bytes
):
    contents = [
        *_EDGE_CASE_CONTENTS,
        *generate_file_contents(min(100 * range_bytes, 600)),
    ]
    with session_setting(spark, RANGE_BYTES, str(range_bytes)):
        assert_matches_whole_file_parse(make_files_df(spark, contents), contents)


def test_splitting_works_without_broadcast_joins(spark, as_if_large):
    contents = [*_EDGE_CASE_CONTENTS, *generate_file_contents(50)]
    with session_setting(spark, RANGE_BYTES, "7"):
        assert_matches_whole_file_parse(make_files_df(spark, contents), contents)


def test_landing_files_are_split_and_reassembled_losslessly(spark, tmp_path):
    contents = [
        *_EDGE_CASE_CONTENTS,
        b"\xef\xbb\xbf",
        b"\xef\xbb\xbf{}",
        b"}}}\r\n}" * 40,
        *generate_file_contents(8),
    ]
    folders = [tmp_path / f"{i:03d}" for i in range(len(contents))]
    for folder, content in zip(folders, contents):
        folder.mkdir()
        (folder / "zones.json").write_bytes(content)
    with session_setting(spark, RANGE_BYTES, "10"), session_setting(
        spark, "spark.sql.files.maxPartitionBytes", "50"
    ):
        ranges_df = read_landing_ranges(spark, *map(str, folders)).coalesce(4)
    assert dict(
        ranges_df.groupBy("file_id").agg(concat_range_data()).collect()
    ) == dict(enumerate(contents, 1))
    assert_matches_whole_file_parse(ranges_df, contents)


def test_large_single_line_file_is_read_and_validated_in_parallel(spark, tmp_path):
    (tmp_path / "zones.json").write_text(
        json.dumps([{"id": n, "labelFr": '"},{é' * 20} for n in range(20_000)])
    )
    (tmp_path / "notes.txt").write_text("{not read}")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1m"):
        ranges_df = read_landing_ranges(spark, str(tmp_path))
    assert (
        ranges_df.groupBy(F.spark_partition_id())
        .agg(F.sum(F.length("data")))
        .toPandas()
        .iloc[:, 1]
        .max()
        < 1.1 * 2**20
    )
    assert (
        split_into_chunks(ranges_df).agg(F.max(F.length("content"))).first()[0]
        < 1.1 * 2**19
    )
    assert_rows(
        audit_files(ranges_df, _ZONE_MAPPINGS).verdicts[["status", "n_documents"]],
        [("ignored", None), ("ok", 20_000)],
    )
    assert (
        validate_documents(ranges_df, _ZONE_MAPPINGS)
        .accepted.where("doc_position = doc_id + 1")
        .count()
        == 20_000
    )


def test_syntax_error_at_end_of_file_quarantines_whole_file_in_parts(
    spark, monkeypatch
):
    monkeypatch.setattr(downloads, "_QUARANTINE_PART_BYTES", 1000)
    valid_json = json.dumps([{"id": n or None} for n in range(200)]).encode()
    with session_setting(spark, RANGE_BYTES, "100"):
        accepted_df, rejected_df, unreadable_df = validate_documents(
            make_files_df(spark, [valid_json, valid_json[:-1]]), _ZONE_MAPPINGS
        )
    assert_rows(accepted_df.groupBy("file_id").count(), [(1, 199)])
    assert_rows(rejected_df.select("file_id", "doc_position"), [(1, 1)])
    parts = unreadable_df.orderBy("part_no").collect()
    assert (
        len(parts) == 3
        and "".join(part.file_content for part in parts).encode() == valid_json[:-1]
    )


def test_unbalanced_quote_does_not_create_oversized_chunk(spark):
    content = b'["' + json.dumps([{"id": n} for n in range(200)]).encode()
    with session_setting(spark, RANGE_BYTES, "100"):
        chunks_df = split_into_chunks(
            split_into_byte_ranges(make_files_df(spark, [content]))
        )
    assert chunks_df.agg(F.max(F.length("content"))).first()[0] <= 100

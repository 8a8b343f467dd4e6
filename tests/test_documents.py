"""Tests for document ingestion and storage. All test documents are synthetic."""

import json
from datetime import date

import pytest

from caseload.documents.downloads import (
    PARSER_LIMIT_MARKER,
    audit_files,
    validate_documents,
)
from caseload.documents.mappings import Field, mappings_from_files
from caseload.documents.organisations import (
    merge_download,
    get_organisation_table,
    overwrite_download,
)
from caseload.documents.rebuild import rebuild_from_folders
from caseload.sources.datasets import Dataset
from caseload.sources.landing import read_landing_folders
from caseload.sources.tables import read_table
from tests.support.rows import assert_rows

MAPPINGS = {
    "organisations": [
        Field("address.location", "geo_point"),
        Field("address.zipCode", "short"),
        Field("categoryIds", "short"),
        Field("emailFr", "text", 3),
        Field("isInterpreting", "boolean"),
        Field("language", "text", 3),
        Field("nameFr", "text"),
        Field("opened", "date"),
    ],
    "zones": [Field("labelFr", "text")],
}

ORGANISATION = {
    "id": 1,
    "lastUpdate": "8/11/18",
    "nameOfficialFr": " Abri ",
    "langStatus": "bilingue",
    "isInterpreting": "true",
    "address": {
        "id": 5,
        "lat": 50.8,
        "lon": 4.3,
        "x": 1,
        "zipCode": "1030",
        "floor": 2,
    },
    "categoriesObject": [{"id": 7, "order": 1}, {"id": None}, {"id": "7"}],
    "pmRp": ["0123.456.789"],
    "telFr": ["02/123.45.67", None, "néant"],
    "emailFr": ["a@b", "too long"],
    "websiteUnofficialFr": None,
    "websiteInfoFr": ["w"],
    "opened": "some day",
    "type": "superseded",
    "hasLift": {"since": None},
}


def landing(folder, **files):
    folder.mkdir()
    for entity, content in files.items():
        (folder / f"{entity}.json").write_bytes(
            content if isinstance(content, bytes) else json.dumps(content).encode()
        )
    return str(folder)


def test_documents_are_cast_and_reshaped_without_data_loss(store, tmp_path):
    minimal_doc = {"id": 2, "lastUpdate": "1/1/69", "address": None, "emailFr": "one"}
    folder = landing(tmp_path / "in", organisations=[ORGANISATION, minimal_doc])
    stored_df = rebuild_from_folders(store, MAPPINGS, folder)["organisations"]
    full_row, minimal_row = (
        row.asDict(recursive=True) for row in stored_df.orderBy("doc_id").collect()
    )
    expected = {
        "nameFr": " Abri ",
        "lastUpdate": date(2018, 11, 8),
        "language": "bilingue",
        "language_keyword": None,
        "isInterpreting": True,
        "address": {
            "zipCode": 1030,
            "location": {"lat": 50.8, "lon": 4.3},
            "other_fields": {"floor": "2"},
        },
        "categoryIds": [7, None, 7],
        "companyNumber": ["0123456789"],
        "telFr": ["021234567", None, ""],
        "emailFr_keyword": ["a@b"],
        "otherWebsiteFr": ["w"],
        "other_fields": {"hasLift": '{"since":null}', "opened": '"some day"'},
    }
    assert {name: full_row[name] for name in expected} == expected
    assert not {
        "id",
        "type",
        "pmRp",
        "nameOfficialFr",
        "categoriesObject",
        "websiteInfoFr",
    } & set(stored_df.columns)
    assert (
        minimal_row["address"],
        minimal_row["emailFr"],
        minimal_row["telFr"],
        minimal_row["otherWebsiteFr"],
    ) == (None, ["one"], None, [])
    assert dict(stored_df.dtypes)["categoryIds"] == "array<smallint>"


def test_rebuild_overwrites_existing_data(store, tmp_path):
    zone_mappings = {"zones": MAPPINGS["zones"]}
    assert (
        rebuild_from_folders(
            store, zone_mappings, landing(tmp_path / "1", zones=[{"id": 1}])
        )["zones"].count()
        == 1
    )
    invalid_utf8 = b'[{"id": 2, "labelFr": "\xe9"}]'
    assert (
        rebuild_from_folders(
            store, zone_mappings, landing(tmp_path / "2", zones=invalid_utf8)
        )["zones"].count()
        == 0
    )
    quarantined_df = store.section("quarantine").load("files")
    assert_rows(
        quarantined_df.selectExpr("status", "binary(file_content)"),
        [("malformed", invalid_utf8)],
    )


def test_file_exceeding_single_value_limit_is_validated_in_multiple_tasks(
    spark, tmp_path
):
    documents = ",".join(
        f'{{"id": {n}, "labelFr": "{"x" * 1000}"}}' for n in range(137_000)
    )
    files = read_landing_folders(
        spark, landing(tmp_path / "in", zones=f"[{documents}]".encode())
    )
    assert_rows(
        audit_files(files, MAPPINGS).verdicts.select("status", "n_documents"),
        [("ok", 137_000)],
    )
    accepted_df = validate_documents(files, MAPPINGS).accepted
    assert (
        accepted_df.filter("doc_position = doc_id + 1").count() == 137_000
        and len(accepted_df.inputFiles()) > 1
    )


def test_oversized_elements_are_quarantined_individually_and_arrays_keep_column_type(
    store, tmp_path
):
    oversized_values = [f'"{"x" * 21_000_000}"', "1" * 1001, "[" * 2000 + "]" * 2000]
    elements = [
        *(f'{{"id": 1, "labelFr": {value}}}' for value in oversized_values),
        oversized_values[1],
        '{"id": 2, "labelFr": ["a"]}',
    ]
    folder = landing(tmp_path / "in", zones=f"[{','.join(elements)}]".encode())
    stored_df = rebuild_from_folders(store, {"zones": MAPPINGS["zones"]}, folder)[
        "zones"
    ]
    assert_rows(
        stored_df.select("doc_id", "labelFr", "list_fields"),
        [(2, '["a"]', ["labelFr"])],
    )
    rejected_df = (
        store.section("quarantine")
        .load("documents")
        .selectExpr("failing_fields", "length(document)")
    )
    assert_rows(
        rejected_df, zip([[PARSER_LIMIT_MARKER]] * 3 + [["id"]], map(len, elements))
    )


def test_mappings_from_files_flattens_nested_properties(spark, tmp_path):
    name_mapping = {
        "type": "text",
        "fields": {"keyword": {"type": "keyword", "ignore_above": 256}},
    }
    mapping_doc = {
        "mappings": {
            "properties": {
                "name": name_mapping,
                "address": {"properties": {"zip": {"type": "short"}}},
            }
        }
    }
    folder = landing(
        tmp_path / "m", **{"legal-status-mappings": mapping_doc, "notes": []}
    )
    expected_fields = [Field("address.zip", "short"), Field("name", "text", 256)]
    assert mappings_from_files(spark, folder) == {"legal-status": expected_fields}


@pytest.fixture(scope="module")
def versions(spark, odd_tables):
    return read_table(spark, odd_tables, "organisations")


def test_interrupted_merge_leaves_table_unchanged(versions, store, monkeypatch):
    original_append = Dataset.append

    def fail_after_partial_write(dataset, df, *args):
        if dataset.path != get_organisation_table(store).dataset.path:
            return original_append(dataset, df, *args)
        df.limit(1).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(f"{dataset.path}/00000002-part")
        raise RuntimeError("power cut")

    initial_rows = (
        overwrite_download(versions.filter("doc_seq % 3 = 0"), store)
        .select("org_id", "doc_seq")
        .collect()
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(Dataset, "append", fail_after_partial_write)
        merge_download(versions.filter("doc_seq % 3 > 0"), store)
    assert_rows(
        get_organisation_table(store).read().select("org_id", "doc_seq"), initial_rows
    )
    merged_df = merge_download(versions.filter("doc_seq % 3 > 0"), store)
    assert (
        merged_df.filter("outcome != 'inserted'").count()
        == len(initial_rows)
        < merged_df.count()
    )

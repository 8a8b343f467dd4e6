"""Validate and load organisations delivered as typed rows (one per version) rather than as JSON files."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from caseload.documents.cleanups import ORGANISATIONS, get_cleanup_spec
from caseload.documents.validation import COORDINATE_LIMITS, fits_short
from caseload.functions import sql
from caseload.functions.dates import parse_short_date
from caseload.operators.columns import rename_columns
from caseload.operators.joins import lookup_join
from caseload.operators.keyed import last_per_key, upsert_outcomes
from caseload.operators.staging import checkpoint_table
from caseload.session import run_concurrently
from caseload.sources.datasets import DatasetStore
from caseload.sources.keyed_table import KeyedTable

KEY = ["org_id"]
ARRIVAL_ORDER = ["doc_seq"]
IS_REJECTED_COLUMN = "_is_rejected"

# Exceptions to the default snake_case to camelCase column mapping. The first three are download metadata.
_DOCUMENT_FIELD_NAMES = {
    "doc_seq": "doc_seq",
    "fetched_at": "fetched_at",
    "org_id": "org_id",
    "org_type": "type",
    "house_number": "number",
    "sort_order": "order",
    "website_journal_fr": "websiteBelgianOfficialJournalFr",
    "website_journal_nl": "websiteBelgianOfficialJournalNl",
}


class ValidatedRows(NamedTuple):
    """Validation result: valid rows reshaped as documents, and unmodified rejected rows with ``failing_fields``."""

    documents: DataFrame
    rejected: DataFrame


def with_failing_fields(df: DataFrame) -> DataFrame:
    """Add ``failing_fields``, flagging null ids, invalid update dates, smallint overflows and invalid coordinates."""
    failure_conditions = {
        "id": "org_id IS NULL",
        "address.location": " OR ".join(
            f"abs({path}) > {limit}" for path, limit in COORDINATE_LIMITS.items()
        ),
        "address.zipCode": f"NOT {fits_short('address.zip_code')}",
        "categoryIds": f"exists(categories_object.id, id -> NOT {fits_short('id')})",
        "lastUpdate": "_updated IS NULL",
        "legalStatusId": f"NOT {fits_short('legal_status_id')}",
    }
    parsed_df = df.withColumn("_updated", parse_short_date(F.col("last_update")))
    return parsed_df.withColumn(
        "failing_fields", F.expr(sql.names_where(failure_conditions))
    ).drop("_updated")


def with_rejection_flag(df: DataFrame) -> DataFrame:
    """Add ``IS_REJECTED_COLUMN``, derived from ``failing_fields``. The flag is never written to a dataset."""
    return df.withColumn(IS_REJECTED_COLUMN, F.size("failing_fields") > 0)


def validate_and_reshape(df: DataFrame) -> ValidatedRows:
    """Split the input into reshaped valid documents and rejected rows.

    Input that has already passed through ``with_rejection_flag`` is not revalidated.
    """
    flagged_df = (
        df
        if IS_REJECTED_COLUMN in df.columns
        else with_rejection_flag(with_failing_fields(df))
    )
    documents_df = reshape(
        flagged_df.filter(~F.col(IS_REJECTED_COLUMN)).drop(
            "failing_fields", IS_REJECTED_COLUMN
        )
    ).withColumns(
        {
            "legalStatusId": F.expr("smallint(legalStatusId)"),
            "address": F.col("address").withField(
                "zipCode", F.expr("smallint(address.zipCode)")
            ),
        }
    )
    return ValidatedRows(
        documents_df, flagged_df.filter(IS_REJECTED_COLUMN).drop(IS_REJECTED_COLUMN)
    )


def reshape(df: DataFrame) -> DataFrame:
    """Rename and restructure columns to match the stored document schema."""
    nested_fields = [
        field
        for field in df.schema
        if _rename_schema_fields(field.dataType) != field.dataType
    ]
    renamed_df = df.withColumns(
        {
            f.name: F.col(f.name).cast(_rename_schema_fields(f.dataType))
            for f in nested_fields
        }
    )
    return get_cleanup_spec(ORGANISATIONS).apply(
        rename_columns(renamed_df, _to_document_field_name)
    )


def get_organisation_table(store: DatasetStore) -> KeyedTable:
    """Return the document table, which holds one row per organisation."""
    return KeyedTable.last_version_wins(
        store.dataset(ORGANISATIONS), KEY, ARRIVAL_ORDER
    )


def get_organisation_quarantine(store: DatasetStore) -> KeyedTable:
    """Return the quarantine table of rejected rows, deduplicated across redeliveries."""
    return KeyedTable.last_version_wins(
        store.section("quarantine").dataset(ORGANISATIONS), ARRIVAL_ORDER, KEY
    )


def overwrite_download(df: DataFrame, store: DatasetStore) -> DataFrame:
    """Overwrite the stored table with the latest valid version of each organisation in a download."""
    documents_df, rejected_df = validate_and_reshape(df)
    get_organisation_quarantine(store).upsert(rejected_df)
    get_organisation_table(store).reset(documents_df)
    return get_organisation_table(store).read()


def merge_download(df: DataFrame, store: DatasetStore) -> DataFrame:
    """Merge a later download into the stored table, fully replacing matching documents regardless of version.

    Only the download is written, and the lookup of existing keys reads only the buckets for its ids. Returns the
    merged table with each document's ``outcome``. Readers see the old table until the load completes, and rejected
    rows are quarantined before that point.
    """
    documents_df, rejected_df = validate_and_reshape(df)
    table = get_organisation_table(store)
    updates_df = checkpoint_table(last_per_key(documents_df, KEY, ARRIVAL_ORDER))
    outcomes_df = upsert_outcomes(table.lookup(updates_df), updates_df, KEY)
    get_organisation_quarantine(store).upsert(rejected_df)
    table.overwrite(updates_df)
    return lookup_join(table.read(), outcomes_df, KEY).fillna("kept", "outcome")


def upsert_organisations(
    df: DataFrame,
    store: DatasetStore,
    tag: str | None = None,
    unique_keys: bool = False,
) -> None:
    """Upsert rows that may arrive out of order. A document is replaced only by one with a greater ``doc_seq``.

    Set ``unique_keys`` only if ``org_id`` is unique among valid rows and ``doc_seq`` is unique among rejected rows.
    """
    documents_df, rejected_df = validate_and_reshape(df)
    run_concurrently(
        store.spark,
        [
            lambda: get_organisation_table(store).upsert(
                documents_df, tag, unique_keys
            ),
            lambda: get_organisation_quarantine(store).upsert(
                rejected_df, tag, unique_keys
            ),
        ],
    )


def _rename_schema_fields(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_rename_schema_fields(data_type.elementType))
    if isinstance(data_type, StructType):
        fields = [
            StructField(
                _to_document_field_name(f.name), _rename_schema_fields(f.dataType)
            )
            for f in data_type
        ]
        return StructType(fields)
    return data_type


def _to_document_field_name(column: str) -> str:
    first, *rest = column.split("_")
    return _DOCUMENT_FIELD_NAMES.get(
        column, first + "".join(word.capitalize() for word in rest)
    )

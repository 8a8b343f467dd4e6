"""Parse downloaded files into validated documents.

All functions take a DataFrame of ``file_id``, ``file_name`` and ``file_content``, or one of byte ranges. Files are
split into chunks at element boundaries, so large files are processed in parallel and only a top-level element has to
fit in one Spark value (2 GB). Elements are parsed individually, so one that exceeds Spark's parser limits doesn't
affect the others. A file with an error in any chunk yields no documents.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from threading import Lock
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from caseload.documents.json_pieces import split_into_chunks, parse_chunk
from caseload.documents.mappings import Mappings
from caseload.documents.validation import with_failing_fields
from caseload.operators.joins import lookup_join
from caseload.operators.staging import (
    MaterializedTable,
    checkpoint,
    checkpoint_table,
    stage,
)
from caseload.session import session_setting
from caseload.sources.byte_ranges import split_into_byte_ranges, concat_range_data

# Placeholder in ``failing_fields`` for an object that is too large, too deeply nested, or has an overlong number.
PARSER_LIMIT_MARKER = "(beyond the parser's limits)"

_PARSER_CONFIG_LOCK = Lock()
_BATCH_BYTES = 2**23
_QUARANTINE_PART_BYTES = 2**26
_FILE_STATUS_TYPE = pa.struct({"status": pa.string(), "n_documents": pa.int64()})
_ELEMENT_SCHEMA = pa.schema(
    dict(
        file_id=pa.int64(),
        entity=pa.string(),
        status=pa.string(),
        doc_position=pa.int32(),
        raw=pa.binary(),
    )
)
# Relies on the statuses sorting alphabetically from worst to best: malformed < not_array < ok.
_WORST_STATUS_SQL = "min(status) AS status"


class FileAudit(NamedTuple):
    """The status of every file, plus the unreadable files with their original ``file_content``.

    An unreadable file larger than 64 MiB spans multiple rows, ordered by ``part_no``.
    """

    verdicts: DataFrame
    unreadable_files: DataFrame


class ValidatedDocuments(NamedTuple):
    """Valid documents, rejected documents with their ``failing_fields``, and unreadable files."""

    accepted: DataFrame
    rejected: DataFrame
    unreadable_files: DataFrame


def audit_files(files: DataFrame, entities: Iterable[str]) -> FileAudit:
    """Report each file's ``entity``, ``n_documents``, ``size_bytes`` and first matching ``status``.

    ``ignored``: not a top-level ``.json`` file. ``unmapped``: the name matches no known entity.
    ``malformed``: not exactly one JSON value. ``not_array``: the value is not an array. Otherwise ``ok``.
    """
    ranges = split_into_byte_ranges(files)
    is_mapped = _is_entity_file(entities)
    chunk_result = F.arrow_udf(_validate_chunks, from_arrow_type(_FILE_STATUS_TYPE))(
        "content", "is_part"
    )
    chunks = split_into_chunks(ranges.where(is_mapped)).withColumn(
        "verdict", chunk_result
    )
    file_columns = ("file_id", "file_name", "size_bytes")
    skipped = ranges.where(~is_mapped).select(
        *file_columns,
        F.when(_entity_from_file_name().isNull(), "ignored").otherwise("unmapped"),
        F.lit(None),
    )
    audited = stage(
        chunks.select(*file_columns, "verdict.*")
        .union(skipped)
        .groupBy("file_id", _entity_from_file_name().alias("entity"), "size_bytes")
        .agg(
            F.expr(_WORST_STATUS_SQL),
            F.expr("IF(every(status = 'ok'), sum(n_documents), NULL) AS n_documents"),
        )
        .select("file_id", "entity", "status", "n_documents", "size_bytes")
    )
    unreadable = audited.narrowed(
        lambda df: df.where("status IN ('malformed', 'not_array')")[
            ["file_id", "status"]
        ]
    )
    return FileAudit(audited.frame, _with_file_content(unreadable, ranges))


def find_mapping_violations(files: DataFrame, mappings: Mappings) -> DataFrame:
    """Return one row per document and ``field_path`` that violates the entity's mapping."""

    def extract_violations(elements: DataFrame) -> DataFrame:
        field_path = F.explode_outer("failing_fields").alias("field_path")
        validated = _validate_elements(elements, mappings).select(
            "file_id", "doc_position", field_path, "entity", "status"
        )
        return validated.where("field_path IS NOT NULL OR status != 'ok'")

    with _allow_duplicate_json_keys(files):
        return process_readable_files(files, mappings, extract_violations)


def validate_documents(files: DataFrame, mappings: Mappings) -> ValidatedDocuments:
    """Split the files of the mapped entities into documents and classify each as accepted or rejected.

    The results are written once, partitioned by outcome. Rejected documents keep their raw text.
    """
    document_outcome = F.when(F.size("failing_fields") > 0, "rejected").otherwise(
        "sound"
    )
    outcome = F.when(F.col("status") == "ok", document_outcome).otherwise("unreadable")
    is_valid = F.col("outcome") == "sound"
    payload_columns = {
        "document": F.when(is_valid, F.col("document")),
        "text": F.when(~is_valid, F.col("text")),
    }
    with _allow_duplicate_json_keys(files):
        classified = _validate_elements(
            _elements(files, mappings), mappings
        ).withColumn("outcome", outcome)
        checkpointed = checkpoint_table(
            classified.withColumns(payload_columns), "outcome"
        )
    unreadable = _stage_unreadable_files(checkpointed.where("outcome = 'unreadable'"))
    readable = lookup_join(checkpointed, unreadable, ["file_id"], "left_anti")
    lineage_columns = ("entity", "doc_id", "file_id", "doc_position")
    return ValidatedDocuments(
        readable.where(is_valid).select(*lineage_columns, "document"),
        readable.where("outcome = 'rejected'").selectExpr(
            *lineage_columns, "failing_fields", "text AS document"
        ),
        _with_file_content(unreadable, split_into_byte_ranges(files)),
    )


def process_readable_files(
    files: DataFrame,
    entities: Iterable[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to the entities' elements, checkpoint the result and drop rows from unreadable files.

    Each element has ``file_id``, ``entity``, ``doc_position``, ``text`` and ``status`` ok. An invalid chunk is a
    single row with an error status and null text. ``transform`` must preserve those rows, as well as the
    ``file_id`` and ``status`` columns.
    """
    transformed = checkpoint(transform(_elements(files, entities)))
    return lookup_join(
        transformed,
        _stage_unreadable_files(transformed.where("status != 'ok'")),
        ["file_id"],
        "left_anti",
    ).drop("status")


@contextmanager
def _allow_duplicate_json_keys(files: DataFrame) -> Iterator[None]:
    """Temporarily allow duplicate object keys, which are well-formed JSON but rejected by Spark by default.

    The setting is session-wide, so a lock keeps one thread from resetting it while another depends on it.
    """
    with _PARSER_CONFIG_LOCK, session_setting(
        files.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"
    ):
        yield


def _entity_from_file_name() -> Column:
    return F.when(
        F.col("file_name").rlike(r"\A[^/]*\.json\z"),
        F.regexp_replace("file_name", r"\.json\z", ""),
    )


def _is_entity_file(entities: Iterable[str]) -> Column:
    return F.col("file_name").isNotNull() & F.col("file_name").isin(
        [f"{entity}.json" for entity in entities]
    )


def _elements(files: DataFrame, entities: Iterable[str]) -> DataFrame:
    chunks = split_into_chunks(
        split_into_byte_ranges(files.where(_is_entity_file(entities)))
    )
    chunks = chunks.select(
        "file_id",
        _entity_from_file_name().alias("entity"),
        "first_position",
        "content",
        "is_part",
    )
    elements = chunks.mapInArrow(
        _parse_element_batches, from_arrow_schema(_ELEMENT_SCHEMA)
    )
    return elements.selectExpr("* EXCEPT (raw)", "string(raw) AS text")


def _validate_elements(elements: DataFrame, mappings: Mappings) -> DataFrame:
    """Add each element's parsed ``document`` and its ``failing_fields``."""
    parsed = elements.withColumn("document", F.try_parse_json("text"))
    exceeds_parser_limits = (F.col("status") == "ok") & F.col("document").isNull()
    reason = F.array(
        F.when(F.col("text").startswith("{"), PARSER_LIMIT_MARKER).otherwise("id")
    )
    failing_fields = F.when(exceeds_parser_limits, reason).otherwise(
        F.col("failing_fields")
    )
    return with_failing_fields(parsed, mappings).withColumn(
        "failing_fields", failing_fields
    )


def _stage_unreadable_files(errors: DataFrame) -> MaterializedTable:
    return stage(errors.groupBy("file_id").agg(F.expr(_WORST_STATUS_SQL)))


def _with_file_content(unreadable: MaterializedTable, ranges: DataFrame) -> DataFrame:
    part_no = F.expr(f"int(offset DIV {_QUARANTINE_PART_BYTES}) + 1 AS part_no")
    parts = lookup_join(ranges, unreadable, ["file_id"], "inner").groupBy(
        "file_id",
        "file_name",
        _entity_from_file_name().alias("entity"),
        "status",
        part_no,
    )
    return parts.agg(concat_range_data().cast("string").alias("file_content"))


def _validate_chunks(contents: pa.Array, are_parts: pa.Array) -> pa.Array:
    chunks = (
        parse_chunk(content.as_py(), is_part.as_py())
        for content, is_part in zip(contents, are_parts)
    )
    return pa.array(
        [(status, len(bounds or ()) // 2) for status, _, bounds in chunks],
        _FILE_STATUS_TYPE,
    )


def _parse_element_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for chunk in (chunk for batch in batches for chunk in zip(*batch.columns)):
        for row in _iter_chunk_elements(*(value.as_py() for value in chunk)):
            rows.append(dict(zip(_ELEMENT_SCHEMA.names, row)))
            n_bytes += len(row[-1] or b"") + 100
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _ELEMENT_SCHEMA)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ELEMENT_SCHEMA)


def _iter_chunk_elements(
    file_id: int, entity: str, first: int, content: bytes, is_part: bool
) -> Iterator[tuple]:
    status, text, bounds = parse_chunk(content, is_part)
    if bounds is None:
        yield file_id, entity, status, None, None
        return
    for position, (start, end) in enumerate(zip(bounds[::2], bounds[1::2]), first):
        yield file_id, entity, status, position, text[start:end].encode()

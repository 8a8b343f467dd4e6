"""Sample tables with injected nulls, edge-case values and skew. All injected values are synthetic."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NON_NULLABLE_COLUMNS = {
    "treatments": {"treatment_id", "entered_at"},
    "patient_profiles": {"patient_id"},
    "organisations": {"doc_seq", "fetched_at"},
    "actor_rows": {"read_seq"},
    "categories": {"category_id"},
    "legal_statuses": {"legal_status_id"},
    "source_files": {"file_id", "fetched_at", "file_name", "file_content"},
    "field_mappings": {"entity", "field_path", "field_type"},
    "label_dictionary": {"code", "label_fr"},
}

EDGE_VALUES = {
    "num_age": [math.inf, -math.inf, math.nan, -0.5, 4.0, 4.5, 22.5, 27.5, 99.5, 250.0],
    "num_age_first_use": [math.inf, -math.inf, 14.0, 14.5, 64.0, 64.5],
    "dt_birth": [
        "2000-02-29",
        "1900-02-29",
        "0000-01-01",
        "0001-01-01",
        "1990-1-1",
        "1990-01-01\n",
        " 1990-01-01",
    ],
    "num_children": [
        "+3",
        ".5",
        "5.",
        ".",
        "1e",
        "1d",
        "inf",
        "2\n",
        "\t2",
        "٢",
        "1_0",
    ],
    "program_code": ["", "S", "😀😀-😀😀😀", "\uffff", "SA-0000077-01 "],
    "cat_sex": ["a.b`c", "(x)", " Féminin", "Fe\u0301minin"],
    "cat_referral": ["a / / b", "\u2003a/  b\u00a0", "Oui"],
    "remark": ['say "hi",\r\nthen\\', "\r", " ", "", "#", '\\"', "a\u2028b"],
    "actor_id": [
        "007",
        "-0",
        "+7",
        "7\n",
        "\t7",
        "7.0",
        "9223372036854775807",
        "9223372036854775808",
    ],
    "datetime_text": [
        "2019-03-31T02:30:00",
        "2019-01-01T00:00:00.123456-11:30",
        "2019-01-01T00:00:00.1234567Z",
        "2019-01-01 00:00:00Z",
        "2019-02-29",
        "2019-01-01T24:00:00",
        "0000-01-01",
    ],
    "last_update": ["29/2/00", "29/2/01", "1/1/69", "31/12/68", "1/1/19\n", "0/1/19"],
    "name_official_fr": [
        "a (b (c) d)",
        "Œuvre d’été (abc)",
        "_-/",
        "Йод ß ÿ",
        "\u00a0x\u2003",
    ],
    "categories_object": [
        [],
        [None],
        [{"id": None, "sort_order": 1}],
        [{"id": 40000, "sort_order": 1}],
    ],
    "tel_fr": [[], [None], ["٠٢ 12"]],
}

# To create skew, about a third of the rows copy these columns from the first row with no nulls in them.
SKEWED_COLUMN_FILTERS = {
    "treatments": lambda name: name
    in ("patient_id", "center_id", "program_code", "yr_treatment"),
    "patient_profiles": lambda name: name not in ("patient_id", "yr_treatment"),
    "organisations": lambda name: name == "org_id",
    "actor_rows": lambda name: name == "actor_id",
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    for table_name, required_columns in NON_NULLABLE_COLUMNS.items():
        source_table = pq.read_table(source_dir / f"{table_name}.parquet")
        rows = source_table.to_pylist()
        skewed_columns = list(
            filter(
                SKEWED_COLUMN_FILTERS.get(table_name, lambda _: False),
                source_table.column_names,
            )
        )
        template_row = dict(
            next(
                row
                for row in rows
                if all(row[column] is not None for column in skewed_columns)
            )
        )
        for row in rows:
            # Seed with the row id so that duplicate rows get identical changes.
            rng = random.Random(row[source_table.column_names[0]])
            for column in sorted(row.keys() - required_columns):
                if rng.random() < 0.01:
                    row[column] = None
                elif column in EDGE_VALUES and rng.random() < 0.2:
                    row[column] = rng.choice(EDGE_VALUES[column])
            if rng.random() < 1 / 3:
                row.update({column: template_row[column] for column in skewed_columns})
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            target_dir / f"{table_name}.parquet",
        )

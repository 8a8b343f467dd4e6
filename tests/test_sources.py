"""Test datasets, the column catalog, JDBC sources, exports and landing folders."""

import csv
import math
from datetime import date, datetime
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from caseload.sources import exports
from caseload.sources.catalog import ColumnCatalog
from caseload.sources.landing import read_landing_folders
from tests.support.rows import assert_rows, table


def test_failed_write_preserves_previous_version(spark, store):
    store.save("numbers", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        store.save(
            "numbers",
            spark.range(9, numPartitions=3).filter(
                F.assert_true(F.col("id") < 8, "stopped").isNull()
            ),
        )
    assert_rows(store.load("numbers"), [(0,), (1,)])

    snapshot_df = store.load("numbers")
    store.save("numbers", snapshot_df.filter("id > 5"))
    assert_rows(store.load("numbers"), [])
    assert snapshot_df.count() == 2
    assert (
        Path(store.dataset("numbers").superseded_folders()[0]).name == "00000001-full"
    )


def test_dataset_names_cannot_escape_store_root(spark, store):
    name = "../a b*é"
    assert store.save(name, spark.range(3)).count() == store.load(name).count() == 3
    assert len(list(Path(store.root).iterdir())) == 1
    with pytest.raises(ValueError, match="name"):
        store.dataset("..")
    with pytest.raises(FileNotFoundError):
        store.load("unknown")


def test_small_appends_are_compacted_without_rewriting_large_table(spark, store):
    dataset = store.dataset("numbers")
    dataset.replace(spark.range(100_000))
    for load_id in range(1, 6):
        dataset.append(spark.range(-load_id, 1 - load_id), f"load{load_id}")
        dataset.tidy(lambda base_df, parts_df: base_df.union(parts_df), max_parts=3)
    assert [Path(folder).name for folder in dataset.current_folders()] == [
        "00000001-full",
        "00000008-merged",
    ]
    assert_rows(dataset.read().filter("id < 1"), zip(range(-5, 1)))


def test_catalog_tracks_source_dataset_of_each_column(spark, store):
    catalog = ColumnCatalog(store)
    catalog.save("first", table(spark, "a int, b int", (1, 2)))
    for _ in range(2):
        ColumnCatalog(store).save("second", table(spark, "b int, c int"))
    catalog.save("nothing_new", table(spark, "a int", 1, 2))
    expected = [
        ("a", "first", 1),
        ("b", "first", 1),
        ("c", "second", 0),
        ("CURRENT_DATA", "nothing_new", 2),
    ]
    assert_rows(catalog.entries(), expected)
    assert catalog.load().count() == 2
    catalog.reset()
    assert_rows(catalog.entries(), [("CURRENT_DATA", None, None)])
    assert catalog.load("first").columns == ["a", "b"]


def test_csv_round_trips_special_characters_with_spark_and_python_readers(
    spark, tmp_path
):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('"\\,\n\r \t#é\0', repeat=length)
    ]
    df = table(
        spark, "id int, a string, b string", *zip(range(len(texts)), texts, texts)
    )
    folder = tmp_path / "csv"
    exports.write_csv(df, str(folder))
    expected = [(str(i), text, text) for i, text in enumerate(texts)]
    assert_rows(exports.read_csv(spark, str(folder), df.columns), expected)
    csv_rows = set()
    for path in folder.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            csv_rows.update(map(tuple, csv.reader(file)))
    assert csv_rows == {("id", "a", "b"), *expected}


def test_csv_writes_decimal_commas_and_missing_values_as_empty_fields(spark, tmp_path):
    df = table(
        spark,
        "id int, x double, t string",
        (1, 36.0, "a.b"),
        (2, math.nan, ""),
        (3, None, None),
    )
    exports.write_csv(df.coalesce(1), str(tmp_path / "csv"))
    assert (
        next((tmp_path / "csv").glob("*.csv")).read_text()
        == 'id,x,t\n1,"36,0",a.b\n2,,\n3,,\n'
    )


def test_large_partition_is_split_into_csv_files_with_headers(spark, tmp_path):
    df = spark.range(250_000, numPartitions=1).withColumn("text", F.lit("two\nlines"))
    folder = str(tmp_path / "csv")
    exports.write_csv(df, folder)
    actual_df = exports.read_csv(spark, folder, df.columns)
    assert_rows(
        actual_df.groupBy(F.input_file_name()).count().select("count"),
        [(100_000,), (100_000,), (50_000,)],
    )
    assert df.exceptAll(actual_df.withColumn("id", F.col("id").cast("long"))).isEmpty()


def test_json_lines_distinguish_null_from_empty(spark, tmp_path):
    rows = [
        (
            datetime(2019, 1, 2, 3, 4, 5, 678901),
            ' "\r\n\u2028😀\0',
            ["", None],
            {"x": math.inf},
        ),
        (datetime(1, 1, 1), "", [], {"x": None}),
        (None, None, None, None),
    ]
    df = table(
        spark, "at timestamp_ntz, t string, l array<string>, s struct<x: double>", *rows
    )
    exports.write_json_lines(df, str(tmp_path / "json"))
    assert_rows(exports.read_json_lines(spark, str(tmp_path / "json"), df.schema), rows)


def test_read_landing_folders_includes_empty_files_and_skips_subfolders(
    spark, tmp_path
):
    for name, content in {
        "01/a b+%é.json": "é",
        "01/empty.json": "",
        "01/old/x.json": "[]",
        "02/a.json": "[]",
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(content, encoding="utf-8")
    files_df = read_landing_folders(spark, str(tmp_path / "02"), str(tmp_path / "01"))
    assert_rows(
        files_df, [(1, "a b+%é.json", "é"), (2, "empty.json", ""), (3, "a.json", "[]")]
    )


@pytest.fixture(scope="module")
def database_url(spark, tmp_path_factory):
    """Return the JDBC URL of an in-memory Derby database embedded in the Spark JVM (no server or open port)."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "log")
    )
    # All person records are synthetic.
    rows = [(i, f"00{i % 3}", f"First{i}", "Last", "2019-01-02") for i in range(20)] + [
        (None, "x", None, None, None)
    ]
    schema = "read_seq long, actor_id string, first_name string, last_name string, datetime_text string"
    table(spark, schema, *rows).coalesce(1).write.jdbc(
        "jdbc:derby:memory:people;create=true", "APP.people"
    )
    return "jdbc:derby:memory:people"


@pytest.fixture(scope="module")
def skewed_table(spark, database_url):
    """Return a query over a skewed table: a third of the keys are identical, a fifth are null, and the rest skew low."""
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 > 2 THEN id * id * id END AS n"
    )
    code_expr = (
        "concat_ws('', get(array('a', 'B', 'é', chr(39), 'b'), int(n % 5)), n) AS code"
    )
    df = df.selectExpr(
        "*", code_expr, "date_add(DATE'2019-01-01', int(cbrt(n))) AS day"
    )
    df.coalesce(1).write.option("createTableColumnTypes", "code VARCHAR(20)").jdbc(
        database_url, "APP.skewed"
    )
    return """SELECT "id", "n", NULLIF("code", '') AS "code", "day" FROM APP.skewed"""

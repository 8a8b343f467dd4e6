"""Tests for the command-line interface and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest

from caseload.__main__ import main
from caseload.plans.index import discover_jobs
from caseload.session import new_run_dir, get_checkpoint_dir
from caseload.sources.tables import read_table
from caseload.streaming.counts import create_intake_counts


def test_list_prints_every_job(capsys):
    main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_jobs())


def test_run_writes_result_alongside_job_datasets(spark, odd_tables, store):
    main(["run", "registry_model_matrix", "--data", odd_tables, "--out", store.root])
    matrix = store.section("results").load("registry_model_matrix")
    feature_names = [
        row.feature
        for row in store.load("feature_names").orderBy("feature_no").collect()
    ]
    assert len(matrix.first().features) == len(feature_names) and feature_names[
        3:5
    ] == ["ord_age_group", "num_age_&_ord_education"]
    assert (
        store.load("removed_targets").filter("row_kind = 'remaining'").first().n_rows
        == matrix.count()
    )
    assert store.load("missing_values").count() == 43


def test_rebuild_loads_entities_from_landing_and_mapping_folders(
    spark, store, tmp_path, capsys
):
    files = {
        "mappings/zones-mappings.json": '{"mappings": {"properties": {"order": {"type": "short"}}}}',
        "landing/zones.json": '[{"id": 1}, {"id": 1, "order": "2"}, {"id": 2, "order": 70000}]',
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(content)
    main(
        [
            "rebuild",
            "--landing",
            f"{tmp_path}/landing",
            "--mappings",
            f"{tmp_path}/mappings",
            "--out",
            store.root,
        ]
    )
    assert capsys.readouterr().out == "zones: 1 documents\n"
    assert store.section("entities").load("zones").first().order == 2


def test_restarted_stream_does_not_reprocess_files(spark, odd_tables, store, tmp_path):
    treatments_df = read_table(spark, odd_tables, "treatments")
    treatments_df.write.parquet(f"{tmp_path}/landing")
    for _ in range(2):
        main(
            [
                "stream",
                "treatments",
                "--data",
                odd_tables,
                "--landing",
                f"{tmp_path}/landing",
                "--out",
                store.root,
            ]
        )
    assert (
        create_intake_counts(store).read().groupBy().sum("n_rows").first()[0]
        == treatments_df.count()
    )


def test_run_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = new_run_dir(spark)
    second = new_run_dir(spark)
    assert first != second and first.startswith(get_checkpoint_dir(spark))


def test_checkpoint_dir_is_required_on_a_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)

"""Test the side outputs that jobs persist, and the pushdown of filters and columns to their scans."""

from pathlib import Path

import pytest

from caseload.plans.directory import publishing
from caseload.plans.profiles import features as profile_features
from caseload.plans.profiles import studies
from caseload.plans.registry import activity, cleaning, features, profiling, storage
from caseload.sources.exports import read_csv, read_json_lines
from caseload.sources.tables import read_table
from tests.support.rows import assert_rows, get_executed_plan


@pytest.fixture(scope="module")
def data_dir(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="module")
def treatments(spark, data_dir):
    return read_table(spark, data_dir, "treatments")


def test_stored_registry_excludes_constant_flag_columns(
    spark, data_dir, treatments, store
):
    dropped_df = profiling.constant_flag_columns_drop(
        spark, data_dir, store.root
    ).filter("verdict <> 'kept'")
    constant_columns = {row.column_name for row in dropped_df.collect()}
    assert constant_columns >= {"bin_is_registered", "bin_prod_fentanyl"}
    assert store.load("treatments_varying_flags").columns == [
        c for c in treatments.columns if c not in constant_columns
    ]


def test_cohort_and_one_hot_outputs_keep_all_input_columns(
    spark, data_dir, treatments, store
):
    activity.registry_cohort_datasets(spark, data_dir, store.root)
    assert all(
        store.load(name).columns == treatments.columns
        for name in ["no_id", *activity.FIRST_VISIT_DATASETS]
    )
    n_indicators = (
        features.one_hot_encode(spark, data_dir, store.root).first().n_indicators
    )
    assert (
        store.load("treatments_one_hot").columns[:-n_indicators] == treatments.columns
    )


def test_polynomial_terms_replace_input_columns(spark, data_dir, store):
    terms = {
        row.term
        for row in profile_features.named_polynomial_terms(
            spark, data_dir, store.root
        ).collect()
    }
    stored_columns = set(store.load("profiles_polynomial").columns)
    assert (
        terms | {"main_prod"} < stored_columns
        and not {"age_num", "INCOME_WAGE_INCOME_NONE"} & stored_columns
    )


def test_removed_and_remaining_row_counts_reconcile(spark, data_dir, treatments, store):
    n_remaining = cleaning.tukey_outliers_remove(spark, data_dir, store.root).count()
    n_removed = treatments.count() - n_remaining
    totals_df = store.load("removed_ages").groupBy("row_kind").sum("n_rows")
    assert_rows(
        totals_df,
        [("value", n_removed), ("removed", n_removed), ("remaining", n_remaining)],
    )


def test_stored_report_has_one_column_per_cluster(spark, data_dir, store):
    report_df = studies.cluster_profile_report(spark, data_dir, store.root)
    cluster_2_df = report_df.filter("cluster_no = 2").select(
        "line_no", "section", "label", "figure"
    )
    assert_rows(
        store.load("product_report").select("line_no", "section", "label", "cluster_2"),
        cluster_2_df.collect(),
    )


def test_rerunning_csv_export_replaces_previous_output(
    spark, data_dir, treatments, store
):
    for _ in range(2):
        storage.registry_csv_export(spark, data_dir, store.root)
    (folder,) = store.dataset("registry_csv").current_folders()
    assert Path(store.root, "registry_csv/_CURRENT").read_text() == Path(folder).name
    assert read_csv(spark, folder, treatments.columns).count() == treatments.count()


def test_json_export_round_trips_all_columns(spark, odd_tables, store):
    publishing.directory_json_export(spark, odd_tables, store.root)
    source_df = read_table(spark, odd_tables, "organisations")
    exported_df = read_json_lines(
        spark, *store.dataset("organisations_json").current_folders(), source_df.schema
    )
    assert (
        exported_df.orderBy("doc_seq").collect()
        == source_df.orderBy("doc_seq").collect()
    )


def test_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_executed_plan(activity.center_year_age_stats(spark, data_dir))
    assert "PushedFilters: [IsNotNull(center_id), IsNotNull(yr_treatment)]" in plan
    assert (
        "ReadSchema: struct<center_id:bigint,yr_treatment:int,num_age:double>" in plan
    )
    assert "Exchange" not in get_executed_plan(
        cleaning.rows_without_products(spark, data_dir)
    )

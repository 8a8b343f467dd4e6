"""Test jobs on small synthetic inputs against hand-computed results."""

import math
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from caseload.plans.directory import publishing
from caseload.plans.profiles import features as profile_features
from caseload.plans.profiles import studies
from caseload.plans.profiles.definitions import SOCIAL_FLAGS
from caseload.plans.registry import (
    activity,
    charts,
    cleaning,
    features,
    layout,
    profiling,
    typology,
)
from tests.support.rows import assert_rows

RED, BLACK = "color: red", "color: black"


@pytest.fixture
def given(samples, tmp_path):
    """Return a function that writes an input table, with nulls in unlisted columns, and returns the data directory."""

    def write_table(name, columns, *rows):
        schema = pq.read_schema(samples / f"sf0.001/{name}.parquet")
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), tmp_path / f"{name}.parquet"
        )
        return str(tmp_path)

    return write_table


@pytest.fixture
def visits(given):
    return given(
        "treatments",
        "treatment_id patient_id dt_start_treat yr_treatment center_id program_code",
        (1, 7, date(2015, 1, 11), 2015, 1, "a"),
        (2, 7, date(2015, 1, 1), 2015, 1, "A"),
        (3, 7, date(2015, 1, 11), 2016, None, "A"),
        (4, 7, None, 2014, 2, "b"),
        (5, None, None, None, None, None),
    )


@pytest.fixture
def profiles(given):
    return given(
        "patient_profiles",
        "patient_id main_prod age_num sex_bin count_prods_num freq_use_ord",
        (1, "b", 20, 1, 1, 2),
        (2, "b", 40, 0, 3, None),
        (3, "a", 50, 1, 6, 2),
        (4, "c", None, None, 3, None),
        (5, None, 100_000, 1, 0, 1),
    )


def test_cohorts(spark, visits):
    cohorts = {
        "no_id": [5],
        "first_visit": [2],
        "year_first_visit": [2, 3],
        "center_new": [2],
        "program_new": [1, 2],
    }
    result = activity.registry_cohort_datasets(spark, visits).select(
        "dataset_name", "treatment_id"
    )
    assert_rows(
        result,
        [(name, treatment_id) for name, ids in cohorts.items() for treatment_id in ids],
    )


def test_cohorts_with_nulls_and_duplicate_ids(spark, given, store):
    early, late = date(2015, 1, 1), date(2016, 1, 1)
    data_dir = given(
        "treatments",
        "treatment_id patient_id dt_start_treat yr_treatment center_id program_code",
        (1, 7, early, None, None, None),
        (2, 7, late, 2016, 1, ""),
        (3, 8, early, 2017, 1, None),
        (3, 8, early, 2017, 1, None),
        (4, 8, late, 2011, 1, None),
        (5, 8, late, None, 1, None),
        (None, 9, early, 2015, 2, "a"),
        (6, 9, early, 2016, 3, "a"),
    )
    cohorts = {
        "no_id": [],
        "first_visit": [1, 3, 3, 6],
        "year_first_visit": [2, 3, 3, 4, 6],
        "center_new": [2, 3, 3, 6],
        "program_new": [2, 6],
    }
    result = activity.registry_cohort_datasets(spark, data_dir, store.root).select(
        "dataset_name", "treatment_id"
    )
    assert_rows(
        result,
        [(name, treatment_id) for name, ids in cohorts.items() for treatment_id in ids],
    )
    for name, ids in cohorts.items():
        assert_rows(
            store.load(name).select("treatment_id"),
            [(treatment_id,) for treatment_id in ids],
        )


def test_cohorts_with_empty_input(spark, given, store):
    assert_rows(
        activity.registry_cohort_datasets(
            spark, given("treatments", "treatment_id"), store.root
        ),
        [],
    )
    assert all(
        store.load(name).isEmpty() for name in ["no_id", *activity.FIRST_VISIT_DATASETS]
    )


def test_treatment_history(spark, visits):
    expected = [
        (2, 7, 3, 1, 0, None, None, None, None),
        (1, 7, 3, 0, 0, date(2015, 1, 1), 10, 10, None),
        (3, 7, 3, 0, 1, date(2015, 1, 11), 0, None, 10),
    ]
    assert_rows(activity.patient_treatment_history(spark, visits), expected)


def test_yearly_trend(spark, given):
    data_dir = given(
        "treatments",
        "center_id yr_treatment",
        *[(1, 2011)] * 32,
        *[(1, 2012)] * 31,
        *[(1, 2014)] * 40,
    )
    expected = [
        (1, 2011, 32, "100.00%", None, 1.0, BLACK, BLACK),
        (1, 2012, 31, "96.88%", "-3.13%", 0.97, RED, RED),
        (1, 2014, 40, "125.00%", None, 1.3, BLACK, BLACK),
    ]
    assert_rows(activity.yearly_trend_formatted(spark, data_dir), expected)


def test_share_report(spark, given, store):
    given(
        "label_dictionary",
        "code label_fr",
        ("BIN_PROD_HASH", "Résine (x)"),
        ("BIN_PROD_CRACK", "Résine (x)"),
    )
    rows = [
        (1, 2011, 1, None),
        *[(1, 2011, 0, None)] * 31,
        (1, 2011, None, None),
        (None, 2011, 1, 1),
    ]
    data_dir = given(
        "treatments", "center_id yr_treatment bin_prod_hash bin_prod_crack", *rows
    )
    result = activity.center_share_report(spark, data_dir, store.root)
    expected = [
        (1, 2011, "bin_prod_hash", "Résine (x)", "RESINE", "3.13%"),
        (1, 2011, "bin_prod_crack", "Résine (x)", "RESINE", None),
    ]
    assert_rows(result.filter("header_fr != upper(column_name)"), expected)
    assert result.count() == 15
    assert_rows(
        store.load("center_shares_fr").select("`Résine (x)`", "`Résine (x)_2`"),
        [("3.13%", None)],
    )
    assert_rows(
        store.load("center_shares").select("CENTER_ID", "RESINE", "RESINE_2"),
        [(1, "3.13%", None)],
    )


def test_new_rows_are_encoded_with_saved_feature_indices(spark, given, store):
    columns = "treatment_id yr_treatment num_age ord_education ord_freq_use cat_sex cat_main_prod program_code"
    rows = [
        (1, 2014, 24.5, -1, 2, "m", None, "x"),
        (2, 2016, math.nan, 1, 3, "M", None, "x"),
    ]
    data_dir = given(
        "treatments", columns, *rows, (3, None, -1.0, None, 0, "m", "new", "y")
    )
    expected = [
        (1, True, [24.5, -1.0, 2.0, 6.0, -24.5, 49.0, -2.0], [9, 10], [], 10),
        (2, True, [None, 1.0, 3.0, None, None, None, 3.0], [8, 10], [], 10),
        (
            3,
            False,
            [-1.0, None, 0.0, None, None, 0.0, None],
            [9],
            ["cat_main_prod", "program_code"],
            10,
        ),
    ]
    assert_rows(
        features.registry_new_rows_encode(spark, data_dir, store.root), expected
    )
    feature_names = (
        store.load("feature_slots")
        .filter("feature_no > 7")
        .select("feature_no", "feature")
    )
    assert_rows(
        feature_names, [(8, "cat_sex=M"), (9, "cat_sex=m"), (10, "program_code=x")]
    )


def test_model_matrix_handles_high_cardinality_categoricals(spark, given):
    data_dir = given(
        "treatments",
        "cat_sex cat_prev_treat",
        ("", "Oui"),
        *[(str(n), "Refus") for n in range(10_001)],
    )
    (row,) = features.registry_model_matrix(spark, data_dir).collect()
    assert row.features[7:] == [1.0] + [0.0] * 10_001


def test_typology(spark, given, store):
    early, late = date(2015, 1, 1), date(2016, 1, 1)
    data_dir = given(
        "treatments",
        "treatment_id patient_id dt_start_treat num_age ord_education ord_freq_use"
        " cat_sex bin_prod_hash cat_income_stat",
        (1, 1, late, 99.0, 0, 0, None, 0, "later"),
        (2, 1, early, 30.0, 1, -1, "Masculin", 1, "Salaire "),
        (3, 2, early, 30.0, 1, -1, "Masculin", 1, "salaire"),
        (4, 3, early, 32.0, -1, -1, "masculin", None, "Aide"),
        (5, 4, early, 31.0, 4, -1, None, 0, None),
        (6, 5, early, 90.0, 4, 1, None, 0, "outlier"),
        (7, 6, early, math.nan, 1, 1, None, 0, None),
        (8, 7, None, 30.0, 1, 1, None, 0, None),
        (9, None, early, 30.0, 1, 1, None, 0, None),
    )
    shared_features = [30.0, 1.0, 1.0, 0.0, 1.0, 0.0, 1.0]
    expected = [
        (1, 2, shared_features, 1),
        (2, 3, shared_features, 1),
        (3, 4, [32.0, 0.0, 1.0, 0.0, 0.0, 1.0, 0.0], 2),
        (4, 5, [31.0, 0.0, 4.0, 0.0, 0.0, 0.0, 0.0], 3),
    ]
    assert_rows(
        typology.registry_patient_typology(spark, data_dir, store.root), expected
    )
    typology_store = store.section("typology")
    assert_rows(
        typology_store.load("cleaning_steps").drop("reason"),
        [(1, 1, 6), (2, 1, 5), (3, 1, 4)],
    )
    mean_ages = (
        typology_store.load("feature_means")
        .filter("feature = 'num_age'")
        .select("cluster_no", "mean")
    )
    assert_rows(mean_ages, [(1, 30.0), (2, 32.0), (3, 31.0)])


def test_removed_referrals(spark, given, store):
    data_dir = given(
        "treatments",
        "cat_referral",
        ("Inconnu",),
        ("Inconnu",),
        ("N/A",),
        ("INCONNU",),
        (None,),
    )
    cleaning.unwanted_values_remove(spark, data_dir, store.root)
    per_value = [("value", "Inconnu", 2, 0.4), ("value", "N/A", 1, 0.2)]
    assert_rows(
        store.load("removed_referrals"),
        [*per_value, ("removed", None, 3, 0.6), ("remaining", None, 2, 0.4)],
    )


def test_strong_correlations(spark, given, store):
    data_dir = given(
        "treatments", "num_age ord_education", (1.0, 1), (2.0, 3), (3.0, 2), (None, 9)
    )
    charts.strong_correlations(spark, data_dir, store.root)
    (pair,) = store.load("strong_correlations").collect()
    assert pair[:2] == ("num_age", "ord_education") and pytest.approx(0.5) in tuple(
        pair
    )


def test_extracts_are_unioned_by_name(spark, given, profiles):
    given(
        "treatments",
        "treatment_id num_age cat_main_prod cat_sex",
        (3, math.nan, "x", "F"),
    )
    expected = [
        ("treatments", 3, None, None, math.nan, None, "x", "F", None),
        ("patient_profiles", 3, 3, None, 50.0, 2, "a", None, 1),
    ]
    assert_rows(
        layout.extracts_append_by_name(spark, profiles).filter("row_id = 3"), expected
    )


def test_polynomial_terms(spark, profiles):
    expected = [
        (2, "b", 1.0, 40.0, 3.0, None, 1600.0, 120.0, None, 9.0, None, None),
        (5, None, 1.0, 1e5, 0.0, 1.0, 1e10, 0.0, 1e5, 0.0, 0.0, 1.0),
    ]
    assert_rows(
        profile_features.polynomial_terms(spark, profiles).filter(
            "patient_id IN (2, 5)"
        ),
        expected,
    )


def test_rescaled_means(spark, profiles):
    means = {
        ("count_prods_num", 16): [1.0, 0.0, 0.25],
        ("freq_use_ord", 17): [0.0, 0.0, None],
    }
    means["age_num", 19] = [50.0, 30.0, None]
    expected = [
        (group, *column, mean)
        for column, values in means.items()
        for group, mean in zip("abc", values)
    ]
    assert_rows(
        profile_features.socio_columns_rescale(spark, profiles).filter(
            "column_no IN (16, 17, 19)"
        ),
        expected,
    )


def test_profile_report(spark, profiles):
    report = studies.cluster_profile_report(spark, profiles).filter(
        "line_no <= 10 AND cluster_no <= 2"
    )
    cluster_stats = {
        (1, "b"): [2.0, 0.5, 0.5, 40.0, 35.0, 30.0, 25.0, 20.0, 30.0, math.sqrt(200)],
        (2, "a"): [1.0, 0.25, 1.0, 50.0, 50.0, 50.0, 50.0, 50.0, 50.0, None],
    }
    expected = [
        (*cluster, *line)
        for cluster, values in cluster_stats.items()
        for line in enumerate(values, 1)
    ]
    assert_rows(report.select("cluster_no", "main_prod", "line_no", "figure"), expected)


def test_flag_pairs(spark, given, store):
    zeros = [0] * (len(SOCIAL_FLAGS) - 2)
    rows = [(1, 1, 1, *zeros), (2, 1, 0, *zeros), (3, 0, 0, *zeros)]
    data_dir = given("patient_profiles", " ".join(["patient_id", *SOCIAL_FLAGS]), *rows)
    profile_features.flag_pair_interactions(spark, data_dir, store.root)
    assert_rows(store.load("flag_pairs"), [(1, 1, 1, 1), (2, 1, 0, 0), (3, 0, 0, 0)])


def test_categories_keywords_and_phones(spark, given, store):
    given(
        "categories",
        "category_id title_fr keywords_fr",
        (1, "used", [None, "x" * 257, " K"]),
        (2, "unused", None),
    )
    category_1, category_2 = {"id": 1}, {"id": 2}
    data_dir = given(
        "organisations",
        "doc_seq org_id categories_object is_interpreting address access_fr tel_fr tel_nl",
        (1, 5, [category_2], True, None, "😀" * 256, ["1"], ["2"]),
        (
            2,
            5,
            [category_1, category_1, {"id": 9}],
            True,
            {"zip_code": 1000},
            "x" * 257,
            ["1", "2"],
            ["3"],
        ),
        (3, 6, [category_1, None], None, {"zip_code": 1000}, "", None, []),
        (4, None, [category_2], True, None, None, None, ["3"]),
    )
    assert_rows(
        publishing.organisations_per_category(spark, data_dir),
        [(1, "used", 2, 1, 1), (2, "unused", 0, 0, 0)],
    )
    keywords = [
        ("organisations", row_id, "access_fr", 1, text)
        for row_id, text in ((1, "😀" * 256), (3, ""))
    ]
    assert_rows(
        publishing.keyword_subfields(spark, data_dir),
        [*keywords, ("categories", 1, "keywords_fr", 3, " K")],
    )
    publishing.phone_lists_explode(spark, data_dir, store.root)
    assert_rows(
        store.load("uneven_phone_lists").select("doc_seq", "tel_fr"),
        [(2, ["1", "2"]), (4, None)],
    )


def test_running_counts(spark, visits):
    expected = [
        (1, 2, 2, 2),
        (2, 1, 1, 1),
        (3, 3, 1, None),
        (4, 4, 1, 1),
        (5, None, None, None),
    ]
    assert_rows(activity.treatment_running_counts(spark, visits), expected)


def test_lookups_are_resolved_for_latest_version(spark, given):
    given("legal_statuses", "legal_status_id label_fr label_nl", (1, " asbl ", None))
    given("categories", "category_id title_fr", (5, "Logement"), (6, None))
    categories = [{"id": category_id} for category_id in (5, 9, None, 6, 5)]
    versions = [
        (1, 10, 2, []),
        (4, 10, 1, categories),
        (2, 11, 2, None),
        (3, 12, None, []),
        (5, None, 1, categories),
    ]
    data_dir = given(
        "organisations", "doc_seq org_id legal_status_id categories_object", *versions
    )
    assert_rows(
        publishing.organisation_lookup_resolve(spark, data_dir),
        [
            (10, 4, " asbl ", None, ["Logement", None, None, None, "Logement"], 2),
            (11, 2, None, None, None, 0),
            (12, 3, None, None, [], 0),
        ],
    )


def test_frequency_tables(spark, given):
    rows = [
        ("F", 2015),
        *[("M", 2015)] * 4,
        *[("M", 2016)] * 2,
        ("M", None),
        (None, 2016),
        (None, None),
    ]
    data_dir = given(
        "treatments",
        "treatment_id cat_sex yr_treatment",
        *[(n, *row) for n, row in enumerate(rows)],
    )
    column_filter = "column_name IN ('cat_sex', 'cat_reg')"
    overall = [
        ("cat_sex", "F", 1, 8, 0.12),
        ("cat_sex", "M", 7, 8, 0.88),
        ("cat_sex", None, 2, 8, 0.25),
    ]
    by_year = [
        ("cat_sex", "F", 2015, 1),
        ("cat_sex", "M", 2015, 4),
        ("cat_sex", "M", 2016, 2),
    ]
    overall.append(("cat_reg", None, 10, 0, None))
    by_year += [("cat_sex", None, None, 3), ("cat_reg", None, None, 10)]
    assert_rows(
        profiling.frequency_tables_all_columns(spark, data_dir).filter(column_filter),
        overall,
    )
    assert_rows(
        profiling.frequency_tables_by_year(spark, data_dir).filter(column_filter),
        by_year,
    )


def test_tukey_outliers_by_center(spark, given):
    ages = [
        *[(1, age) for age in (-1, 10, 16, 17, 18, 19, 20, 26, 99, math.nan)],
        (2, 99),
        (None, 500),
    ]
    data_dir = given(
        "treatments",
        "treatment_id center_id num_age_first_use",
        *[(n, *x) for n, x in enumerate(ages)],
    )
    outliers = [(0, 1, -1.0, 10.0, 26.0), (8, 1, 99.0, 10.0, 26.0)]
    assert_rows(cleaning.tukey_outliers_by_center(spark, data_dir), outliers)


def test_columns_are_selected_and_renamed(spark, given):
    columns = """treatment_id num_age num_age_first_use cat_income_stat cat_labour_stat ord_education ord_freq_use
        cat_lvn_stat_where cat_lvn_stat_with_whom cat_sex num_children cat_lvn_children"""
    values = (1, 30.0, 15.0, "wage", "employed", 2, 3, "home", "alone", "F")
    result = layout.registry_columns_rearrange(
        spark, given("treatments", columns, (*values, "2", "Oui"))
    )
    expected_columns = """treatment_id age_num age_first_use_num cat_income_fr cat_labour_fr education_ord freq_use_ord
        socio_cat_lvn_where_fr socio_cat_lvn_with_whom_fr sex"""
    assert result.columns == expected_columns.split() and result.collect() == [values]


def test_latest_treatment_is_outer_joined_with_profile(spark, given):
    given(
        "treatments",
        "treatment_id patient_id center_id",
        (1, 7, 1),
        (2, 7, None),
        (3, 8, 5),
        (4, None, 5),
    )
    data_dir = given(
        "patient_profiles",
        "patient_id main_prod age_num",
        (7, None, None),
        (9, "b", 40),
    )
    assert_rows(
        layout.profiles_side_by_side_join(spark, data_dir),
        [
            (7, "both", 2, None, None, None, None, None),
            (8, "left", 3, 5, None, None, None, None),
            (9, "right", None, None, None, "b", 40, None),
        ],
    )


def test_care_flows(spark, given):
    # Tuples are (patient, day of January, center, region). The row with a null center does not break a transition.
    records = [
        (7, 1, 1, "N"),
        (7, 3, 1, "N"),
        (7, 4, None, "X"),
        (7, 8, 2, None),
        (7, 8, 1, "N"),
        (7, 10, 2, None),
    ]
    records += [(8, 1, 1, "N"), (8, 2, 3, "N"), (None, 1, 1, "N"), (None, 2, 2, "S")]
    rows = [
        (n, patient, date(2015, 1, day), *location)
        for n, (patient, day, *location) in enumerate(records)
    ]
    data_dir = given(
        "treatments", "treatment_id patient_id dt_start_treat center_id cat_reg", *rows
    )
    assert_rows(
        activity.patient_care_flows(spark, data_dir).drop("from_type", "to_type"),
        [
            ("N", None, 2, 1, 3.5, 2 / 3),
            ("N", "N", 1, 1, 1.0, 1 / 3),
            (None, "N", 1, 1, 0.0, 1.0),
        ],
    )


def test_outcome_factors(spark, given, store):
    rows = [
        (1, "Féminin", 1, 1),
        (1, " feminin", 0, 1),
        (0, "M", 1, 1),
        (0, None, 2, 1),
    ]
    rows += [(None, "X", 1, 0), (2, "M", 1, 0)]
    columns = "treatment_id bin_prod_crack cat_sex bin_prod_hash bin_is_registered"
    data_dir = given("treatments", columns, *[(n, *row) for n, row in enumerate(rows)])
    ranking = features.registry_outcome_factors(
        spark, data_dir, store.root, outcome="bin_prod_crack"
    )
    constant = "BIN_IS_REGISTERED"
    hashish = "BIN_PROD_HASH"
    female = "DUM_CAT_SEX_FEMININ"
    male = "DUM_CAT_SEX_M"
    main_effects = {
        female: (2, 2, 1.0, 0),
        male: (1, 0, -(3**-0.5), 2),
        hashish: (2, 1, 0.0, 6),
    }
    interactions = [
        (hashish, female, 1, 1, 3**-0.5, 2),
        (hashish, male, 1, 0, -(3**-0.5), 2),
    ]
    assert_rows(
        ranking,
        interactions
        + [(a, b, *stats) for b, stats in main_effects.items() for a in (b, constant)],
    )
    assert (
        store.load("removed_outcomes").filter("row_kind = 'removed'").first().n_rows
        == 2
    )
    assert store.load("missing_values").count() == 43


def test_care_flows_and_outcome_factors_with_empty_input(spark, given):
    data_dir = given("treatments", "treatment_id")
    assert activity.patient_care_flows(spark, data_dir).collect() == []
    assert features.registry_outcome_factors(spark, data_dir).collect() == []

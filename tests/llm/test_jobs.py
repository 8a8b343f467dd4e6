"""Test the built-in jobs on the sample tables, and the corpus pipeline on rows with known expected outcomes."""

import hashlib
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from caseload.llm import jobs
from caseload.llm.mixing import ShardLayout
from caseload.llm.token_shards import TokenShards
from caseload.operators.staging import checkpoint_table
from caseload.plans.index import load_job_sql
from caseload.sources.tables import read_table
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    tokenize_words,
)
from tests.support.rows import assert_matches_sql, assert_rows, table

_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n < 100)) for n in (*range(40), *range(100, 115))] + [(1001, 1)]
    table(spark, "doc_id bigint, quality int", *labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    table(
        spark, "item_id bigint, text string", (1, generate_text(7, 15))
    ).write.parquet(f"{folder}/benchmark.parquet")
    documents(spark, [], _SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_each_pipeline_stage_produces_expected_output(spark, data_dir):
    high_quality = [(n, generate_text(n, 200 + n)) for n in range(60)]
    low_quality = [
        (n, generate_text(n, 80).replace(" ", "$$$ ")) for n in range(100, 120)
    ]
    duplicates = [
        (200, high_quality[3][1]),
        (201, high_quality[4][1].replace(" ", "  ")),
    ]
    rows = [
        (n, text, None, n and "abc"[n % 3] or None, None)
        for n, text in high_quality + low_quality + duplicates + make_edge_case_rows()
    ]
    docs_df = documents(spark, rows, _SCHEMA)
    outputs = []
    for _, apply_stage in corpus_pipeline.STAGES:
        assert docs_df.columns == documents(spark, [], _SCHEMA).columns
        docs_df = checkpoint_table(apply_stage(spark, docs_df, data_dir))
        outputs.append(docs_df.collect())

    filtered_ids, deduplicated_ids, decontaminated_ids = (
        {row.doc_id for row in output} & set(range(300)) for output in outputs[:3]
    )
    assert (filtered_ids, deduplicated_ids, decontaminated_ids) == (
        {*range(60), 200, 201},
        {*range(60)},
        {*range(60)} - {7},
    )
    n_words_before, n_words_after = (
        sum(len(tokenize_words(row.text)) for row in output) for output in outputs[2:4]
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, rel=0.001) and all(
        row.n_chars == len(row.text) for row in outputs[3]
    )
    assert Counter(row.doc_id for row in outputs[4]) == Counter(
        row.doc_id for row in outputs[3]
    )


def test_written_shards_follow_source_quotas_and_separate_duplicates(
    spark, data_dir, tmp_path
):
    unique_rows = [(n, generate_text(n, 16), None, "a", None) for n in range(200)]
    repeated_rows = [
        (n, generate_text(n, 16), None, "b", None) for n in range(200, 500)
    ]
    mixture_df = documents(spark, unique_rows + repeated_rows + repeated_rows, _SCHEMA)
    corpus_pipeline.write_token_shards(
        spark, mixture_df, data_dir, str(tmp_path), ShardLayout(shard_blocks=100)
    )
    written_rows = (
        TokenShards(spark, str(tmp_path)).documents().orderBy("start").collect()
    )
    assert [row.mix_shard for row in written_rows] == [
        position // 100 for position in range(800)
    ]
    assert Counter(
        row.mix_shard for row in written_rows if row.doc_id < 200
    ) == dict.fromkeys(range(8), 25)
    assert len({(row.mix_shard, row.doc_id) for row in written_rows}) == 800
    assert 0 < sum(row.doc_id < 200 for row in written_rows[:25]) < 25


def test_pipeline_handles_empty_table(spark, data_dir, tmp_path):
    assert corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect() == []
    assert TokenShards(spark, str(tmp_path)).documents().collect() == []


def test_quality_classifier_accuracy_on_held_out_labels(spark, samples):
    data_dir = str(samples / "sf0.01")
    rows = (
        jobs.quality_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [row.predicted == row.quality for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.97


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, samples):
    rows = jobs.language_model_scores(spark, str(samples / "sf0.01")).collect()
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_only_documents_without_matches_have_empty_digest(spark, samples):
    data_dir = str(samples / "sf0.001")
    empty_digest = hashlib.sha256().hexdigest()
    contamination_rows = jobs.benchmark_contamination(spark, data_dir).collect()
    assert {
        (row.contaminated, row.items_sha256 != empty_digest)
        for row in contamination_rows
    } == {(True, True), (False, False)}
    pii_rows = jobs.personal_data_spans(spark, data_dir).collect()
    assert {
        (sum(row[1:5]) > 0, row.base_sha256 != empty_digest) for row in pii_rows
    } == {(True, True), (False, False)}


def test_boilerplate_removal_matches_reference_sql(spark, samples):
    result_df = jobs.boilerplate_lines_remove(spark, str(samples / "sf0.1"))
    assert_matches_sql(
        result_df, load_job_sql(jobs.boilerplate_lines_remove), samples / "sf0.1"
    )
    assert 0 < result_df.filter("n_dropped > 0").count() < result_df.count()


def test_site_rules_take_precedence_over_url_patterns(spark, samples):
    rows = jobs.url_verdicts(spark, str(samples / "sf0.01")).collect()
    assert {(row.rule, row.verdict) for row in rows if row.pattern} == {(None, "block")}
    assert {row.verdict for row in rows if row.rule == "example.net/en/"} == {"allow"}


def test_mixture_weights_cycle_in_source_name_order(spark):
    docs_df = table(spark, "source string", "b", None, "é", "B", "a", "b")
    assert_rows(
        jobs.build_mixture(docs_df).weights,
        [("B", 3), ("a", 1), ("b", 2), ("é", 3), (None, 1)],
    )

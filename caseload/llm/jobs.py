"""Predefined jobs over the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables of a data directory."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm.decontamination import Benchmark
from caseload.llm.katz import KatzModel
from caseload.llm.line_dedup import LineDedup
from caseload.llm.mixing import Mixture
from caseload.llm.personal_data import find_personal_data
from caseload.llm.personal_kinds import PII_KINDS
from caseload.llm.quality import QualityClassifier
from caseload.llm.sentence_spans import SentenceSpans
from caseload.llm.simhash import SimHash
from caseload.llm.token_shards import TokenShards
from caseload.llm.tokenizing import TokenizerConfig
from caseload.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    glob_rule,
    classify_urls,
    site_rules,
)
from caseload.operators.ordered import nulls_last, number_rows
from caseload.operators.staging import spread, stage
from caseload.session import new_results_dir
from caseload.sources.tables import read_table

QUALITY_THRESHOLD = 0.3
NEAR_DUPLICATE_SIMHASH = SimHash(shingle_words=4, max_distance=4)
BOILERPLATE_DEDUP = LineDedup(min_documents=10, keep_first=False)

SITE_RULES = site_rules(
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
# Block adult, gambling, pharmacy, spam and advertising hosts, and paths that serve no useful text.
_BLOCKED_HOST_GLOBS = (
    "*porn*",
    "*adult-*",
    "*casino*",
    "*-bets.*",
    "*-pills.*",
    "*spam-*",
    "ads-*",
    "*.ads-*",
    "ads.*",
)
_BLOCKED_PATH_GLOBS = ("**/wp-login.php", "**/cgi-bin/**", "*/**.exe")
BLOCKED_URL_GLOBS = (
    *(f"{host}/**" for host in _BLOCKED_HOST_GLOBS),
    *_BLOCKED_PATH_GLOBS,
)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's high-confidence PII span counts by kind, a digest of those spans, and all spans as text."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    spans_df = find_personal_data(read_table(spark, data_dir, "documents")).spans
    count_exprs = [
        f"bigint(size(filter(spans, span -> span.certain AND span.kind = '{kind.name}'))) AS n_{kind.name}"
        for kind in PII_KINDS
        if kind.certain
    ]
    digest_expr = f"sha2({format_spans_sql('filter(spans, span -> span.certain)')}, 256) AS base_sha256"
    return spans_df.selectExpr(
        "doc_id", *count_exprs, digest_expr, f"{format_spans_sql('spans')} AS spans"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted class, and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scores = train_quality_classifier(docs, data_dir).score(spread(docs))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _is_in_fold(0).alias("held_out"), "score", predicted)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words, the words covered by a benchmark n-gram, and the matching benchmark items."""
    contamination = Benchmark(read_table(spark, data_dir, "benchmark")).contamination(
        _read_documents(spark, data_dir)
    )
    return contamination.selectExpr(
        *("doc_id", "n_words", "n_hit"),
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def token_shard_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents as token shards, then read back each document's offset, length and checksum."""
    return write_tokens(read_table(spark, data_dir, "documents"), out_dir)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the data mixture."""
    docs = read_table(spark, data_dir, "documents")
    return build_mixture(docs).report(spread(docs))


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    domain_rules: Sequence[UrlRule] = SITE_RULES,
    blocked_globs: Sequence[str] = BLOCKED_URL_GLOBS,
) -> DataFrame:
    """Allow or block each page by the longest matching site ``rule``, else by a blocklist ``pattern`` on its canonical URL."""
    rules = [*domain_rules, *(glob_rule(BLOCK, glob) for glob in blocked_globs)]
    is_site_rule = F.col("rule").isin([rule.name for rule in domain_rules])
    classified = classify_urls(read_table(spark, data_dir, "pages"), rules)
    return classified.withColumns(
        {
            "rule": F.when(is_site_rule, F.col("rule")),
            "pattern": F.when(~is_site_rule, F.col("rule")),
        }
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum document id in its near-duplicate cluster."""
    clusters = NEAR_DUPLICATE_SIMHASH.classes(_read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document, and report the removed spans."""
    return SentenceSpans().deduplicate(_read_documents(spark, data_dir))


def boilerplate_lines_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents; return line counts and a digest of the remaining text per document."""
    cleaned = BOILERPLATE_DEDUP.deduplicate(_read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on four of five folds."""
    docs = _read_documents(spark, data_dir)
    scores = KatzModel.fit(
        docs.filter(~_is_in_fold(1)), out_dir or new_results_dir(spark)
    ).score(docs)
    return scores.select(
        "doc_id", _is_in_fold(1).alias("held_out"), *scores.columns[1:]
    )


def train_quality_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Train a classifier on ``labels.quality``, holding out one of five folds."""
    labels = read_table(docs.sparkSession, data_dir, "labels").filter(~_is_in_fold(0))
    return QualityClassifier.fit(docs, labels.selectExpr("doc_id", "quality AS label"))


def build_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture of 1.5x the corpus size, capped at two epochs. Source weights cycle 3, 1, 2 in name order."""
    sources = number_rows(
        stage(docs.select("source").distinct()), [], nulls_last("source"), "place"
    )
    weights = sources.selectExpr(
        "source", "array(3, 1, 2)[int((place - 1) % 3)] AS weight"
    )
    return Mixture(weights, total_share=1.5, max_epochs=2)


def write_tokens(
    docs: DataFrame,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
    as_mixed: bool = False,
) -> DataFrame:
    """Write token shards, by default under the session's results directory, and read back per-document checksums."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    shard_dir = out_dir or new_results_dir(docs.sparkSession)
    manifest = TokenShards.write(
        docs,
        shard_dir,
        TokenizerConfig(tokenizer_path, 2, by_word=True),
        as_mixed=as_mixed,
    ).documents()
    checksum = F.crc32("ids").alias("ids_crc32")
    return manifest.select(
        "doc_id", "start", "n_tokens", checksum, *(["mix_shard"] if as_mixed else [])
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def _is_in_fold(fold: int) -> Column:
    """Return whether a document hashes to the given fold out of five. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)

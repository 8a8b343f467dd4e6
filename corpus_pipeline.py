"""Build token shards from raw documents: filter by quality, deduplicate, decontaminate, mix sources and tokenize.

Each stage takes the Spark session, the previous stage's output, and the directory containing the ``labels``
and ``benchmark`` tables. All stages but the last preserve their input columns, regardless of their names.
Null text is treated as empty, long text is never truncated, a null source is treated as a separate source,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm import jobs
from caseload.llm.decontamination import Benchmark
from caseload.llm.mixing import ShardLayout
from caseload.operators.staging import checkpoint_table, spread
from caseload.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier, treating duplicates alike. Keep all rows if there are no labels."""
    return jobs.train_quality_classifier(docs, sf_dir).keep(
        spread(docs), jobs.QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each SimHash near-duplicate cluster. Identical rows collapse to one."""
    return jobs.NEAR_DUPLICATE_SIMHASH.deduplicate(spread(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark n-gram. Duplicate rows are kept or dropped together."""
    return Benchmark(read_table(spark, sf_dir, "benchmark")).clean_documents(
        spread(docs)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target. Copies keep their ID, and documents with no words are dropped."""
    return (
        jobs.build_mixture(docs)
        .documents(spread(docs))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def write_token_shards(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    out_dir: str | None = None,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Write all rows to token shards and return each row's location, length, checksum and ``mix_shard``.

    Rows are written in training order: each mix shard gets its quota of every source, and copies are spaced apart.
    """
    return jobs.write_tokens(layout.deal(docs), out_dir, as_mixed=True)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_shards", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to shared storage.

    Token shards are written to ``out_dir``, which defaults to a new directory under the session's results directory.
    """
    docs, (*transform_stages, (_, write_stage)) = (
        read_table(spark, sf_dir, "documents"),
        STAGES,
    )
    for _, apply_stage in transform_stages:
        docs = checkpoint_table(apply_stage(spark, docs, sf_dir))
    return checkpoint_table(write_stage(spark, docs, sf_dir, out_dir))

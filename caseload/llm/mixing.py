"""Mix data sources to target weights using Sainte-Laguë apportionment.

The mix consists of fixed-size blocks. Blocks are allocated to the sources with the highest quotients and fill the
shards in order, so every shard has integer quotas close to the weights. Each source meets its quotas by cycling through
its documents in a seeded order (its ring): no document repeats until all have been sampled once, and only the last
sampled document is truncated. A document is assigned to the shard of its first block.

Only ids and sizes are persisted and shuffled for this. Blocks are never materialized as rows, so a small block size
adds no cost.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions import sql
from caseload.llm.apportionment import allocate_shard_quotas, assign_shards
from caseload.llm.tasks import row_as_struct
from caseload.llm.words import WORD_PATTERN
from caseload.operators.joins import lookup_join
from caseload.operators.ordered import WindowScan, scan_groups
from caseload.operators.staging import checkpoint_table, stage
from caseload.session import get_shuffle_partitions

_WORD_WITH_SPACE_PATTERN = sql.text(WORD_PATTERN + r"[\x20\x09-\x0D]*")
_FIRST_WORDS_SQL = f"array_join(slice(regexp_extract_all(doc.text, {_WORD_WITH_SPACE_PATTERN}, 0), 1, int(n_words)), '')"


@dataclass(frozen=True)
class ShardLayout:
    """Shard sizing: ``shard_blocks`` blocks of ``block_words`` words each. Sampling is deterministic for a given seed."""

    block_words: int = 16
    shard_blocks: int = 2**16
    seed: int = 1

    def deal(self, docs: DataFrame) -> DataFrame:
        """Assign each row of an already mixed dataset to a shard.

        Returns ``doc_id``, ``source``, ``text``, ``shard`` and ``lot``, a seeded sort key within the shard.

        Each shard has the same source proportions as the whole dataset. Duplicate rows are placed one epoch of their
        source apart. Null and empty texts take up no space, and a very long text is never split across shards.
        """
        doc_stats = _compute_doc_stats(docs, self.seed)
        votes = doc_stats.groupBy("key").agg(
            F.expr(f"sum(n_copies * size) DIV {self.block_words} + 1 AS votes")
        )
        copies = doc_stats.selectExpr("*", "explode(sequence(0, n_copies - 1)) AS lap")
        assignments = self.placed(
            _add_ring_offsets(copies, F.col("size")), votes
        ).select("name", "shard", "lot")
        distinct_docs = docs.select(
            _doc_key(), "doc_id", "source", "text"
        ).dropDuplicates(["name"])
        return lookup_join(distinct_docs, assignments, ["name"], "inner").drop("name")

    def placed(self, samples: DataFrame, votes: DataFrame) -> DataFrame:
        """Keep the samples whose ``start`` lies in a block allocated by ``votes``, and add ``shard`` and ``lot``."""
        new_cols = {
            "place": F.expr(f"start DIV {self.block_words}"),
            "lot": F.xxhash64("draw", "lap"),
        }
        return assign_shards(
            samples.withColumns(new_cols),
            allocate_shard_quotas(votes, self.shard_blocks),
        )


@dataclass(frozen=True)
class Mixture:
    """Weighted sampling of documents by ``source``. ``weights`` has the columns ``source`` and ``weight``.

    Sizes are counts of words delimited by ASCII whitespace, 0 for a null text. The total budget, ``total_share`` times
    the corpus size, is split among the sources by weight. Each source is capped at ``max_epochs`` times its own size,
    and the excess is redistributed to the others. Each source ends up within half a block of its target. Null is
    treated as a regular source, sources without a positive weight are not sampled, and multiple weights for a source
    are summed. Ties between quotients are broken by source in code-point order, nulls first.

    Duplicate rows (same id, source and text) are all counted and sampled identically. Texts may be of any length.
    Empty input produces empty output.
    """

    weights: DataFrame
    total_share: float = 1.0
    max_epochs: int = 1
    layout: ShardLayout = ShardLayout()

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (sampled words) and ``shards`` per row."""
        doc_stats = _compute_doc_stats(docs, self.layout.seed)
        targets = stage(self._targets(doc_stats))
        agg_exprs = (
            F.sum("n_words").alias("taken"),
            F.sort_array(F.collect_list("shard")).alias("shards"),
        )
        sample_totals = (
            self._uses(doc_stats, targets.frame).groupBy("name").agg(*agg_exprs)
        )
        joined = lookup_join(
            lookup_join(doc_stats, sample_totals, ["name"]), targets, ["key"]
        )
        return joined.selectExpr("*", "explode(sequence(1, n_copies))").selectExpr(
            *("name.doc_id", "size", "source_size", "target"),
            *("zeroifnull(taken) AS taken", "coalesce(shards, array()) AS shards"),
        )

    def quotas(self, docs: DataFrame) -> DataFrame:
        """Return the block ``quota`` for each ``shard`` and ``source`` pair that is allocated at least one block."""
        votes = self._votes(self._targets(_compute_doc_stats(docs, self.layout.seed)))
        return allocate_shard_quotas(votes, self.layout.shard_blocks).select(
            "shard", "key.source", "quota"
        )

    def documents(self, docs: DataFrame, with_places: bool = False) -> DataFrame:
        """Return the mix with the columns of ``docs``: one row per sample, truncated to the sampled words.

        ``with_places`` also sets the ``shard`` and ``lot`` columns, which define the training order.
        """
        doc_stats = _compute_doc_stats(docs, self.layout.seed)
        samples = self._uses(doc_stats, self._targets(doc_stats))
        samples = samples.selectExpr(
            "name", "nullif(n_words, size) AS n_words", "shard", "lot"
        )
        doc = F.col("doc").withField(
            "text", F.expr(f"IF(n_words IS NULL, doc.text, {_FIRST_WORDS_SQL})")
        )
        doc = (
            doc.withField("shard", F.col("shard")).withField("lot", F.col("lot"))
            if with_places
            else doc
        )
        sampled_docs = lookup_join(
            docs.select(_doc_key(), row_as_struct(docs)), samples, ["name"], "inner"
        )
        return sampled_docs.select(doc.alias("doc")).select("doc.*")

    def _votes(self, targets: DataFrame) -> DataFrame:
        return targets.selectExpr("key", f"target / {self.layout.block_words} AS votes")

    def _uses(self, doc_stats: DataFrame, targets: DataFrame) -> DataFrame:
        """Return one row per document and epoch (``lap``) in which it is sampled, with ``n_words`` taken per copy."""
        ring = (
            _add_ring_offsets(
                doc_stats.withColumn("lap", F.lit(0)), F.expr("n_copies * size")
            )
            .filter("size > 0")
            .drop("lap")
        )
        epochs = ring.selectExpr(
            "*", f"explode(sequence(0L, {self.max_epochs - 1})) AS lap"
        )
        assigned = self.layout.placed(
            epochs.withColumn("start", F.expr("lap * ring_size + start")),
            self._votes(targets),
        )
        n_words_sql = f"least(size, (n_places * {self.layout.block_words} - start) DIV n_copies) AS n_words"
        return assigned.selectExpr("*", n_words_sql).filter("n_words > 0")

    def _targets(self, doc_stats: DataFrame) -> DataFrame:
        """Compute each source's target size by water-filling.

        Sources saturate in order of capacity (``room``) per unit of weight. Assuming that the first k are saturated
        gives a candidate level, in words per unit of weight, for the rest. No candidate exceeds the true level and one
        equals it, so the true level is their maximum.
        """
        weights = self.weights.filter("weight > 0").groupBy(
            F.struct("source").alias("key")
        )
        source_sizes = doc_stats.groupBy("key").agg(
            F.expr("sum(n_copies * size) AS source_size")
        )
        sources = lookup_join(
            source_sizes,
            weights.agg(F.sum("weight").cast("double").alias("weight")),
            ["key"],
        )
        sources = stage(
            sources.withColumn("room", F.col("source_size") * self.max_epochs),
            size="sum(source_size)",
        )
        budget = self.total_share * (sources.observed["size"] or 0)

        capacity, weight = F.col("room"), F.col("weight")
        scan = WindowScan(
            [],
            [capacity / weight, "key"],
            {"rooms": capacity, "weights": weight},
            {"all_weights": weight},
        )
        running_totals = scan_groups(
            sources.narrowed(lambda df: df.filter(weight.isNotNull())), scan
        )
        candidate_level = (budget - F.col("rooms") + capacity) / (
            F.col("all_weights") - F.col("weights") + weight
        )
        level = running_totals.agg(F.max(candidate_level)).first()[0] or 0.0
        return sources.frame.select(
            "key",
            "source_size",
            F.least(level * F.zeroifnull(weight), capacity).alias("target"),
        )


def _doc_key() -> Column:
    """Build the join key that identifies a document. Wrapping it in a struct makes joins null-safe."""
    return F.struct(
        "doc_id", F.xxhash64(F.isnull("source"), "source", "text").alias("content")
    ).alias("name")


def _compute_doc_stats(docs: DataFrame, seed: int) -> DataFrame:
    """Return ``name`` (join key), ``key`` (source), ``size``, ``n_copies`` and ``draw`` (seeded hash) per document."""
    size = (
        F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN)))
        .cast("long")
        .alias("size")
    )
    doc_counts = docs.groupBy(_doc_key(), F.struct("source").alias("key"), size).agg(
        F.count("*").alias("n_copies")
    )
    return checkpoint_table(
        doc_counts.withColumn("draw", F.xxhash64(F.lit(seed), "name"))
    )


def _add_ring_offsets(df: DataFrame, n_words: Column) -> DataFrame:
    """Add each row's ``start`` word offset in its source, ordered by ``lap`` and ``draw``, and the total ``ring_size``.

    ``draw`` is uniformly distributed, so range-bucketing it (``arc``) spreads even the largest source across all tasks.
    """
    bucket_cols = ["key", "lap", "arc"]
    df = df.withColumn(
        "arc",
        F.floor(F.col("draw") / 2.0**64 * get_shuffle_partitions(df.sparkSession)),
    )
    source_window = Window.partitionBy("key")
    length = F.col("length")
    buckets = df.groupBy(*bucket_cols).agg(F.sum(n_words).alias("length"))
    bucket_start = (
        F.sum(length).over(source_window.orderBy("lap", "arc")) - length
    ).alias("arc_start")
    buckets = buckets.select(
        *bucket_cols, bucket_start, F.sum(length).over(source_window).alias("ring_size")
    )
    local_offset = (
        F.sum(n_words).over(Window.partitionBy(*bucket_cols).orderBy("draw", "name"))
        - n_words
    )
    return (
        lookup_join(df, buckets, bucket_cols)
        .withColumn("start", F.col("arc_start") + local_offset)
        .drop("arc", "arc_start")
    )

"""Near-duplicate detection with SimHash (Charikar, 2002). No match within the Hamming distance is missed at any scale.

Fingerprints are deduplicated first, then partitioned into cells so that any two within the distance share at least
one cell. Each cell is searched with a Gray-order index and emits one edge from each fingerprint to its cluster's
representative instead of all pairs. The edges are then merged into connected components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm.gray_index import GrayForest
from caseload.llm.tasks import select_id_and_text, make_text_udf, row_as_struct
from caseload.llm.words import Words, overlapping_stretches, run_offsets
from caseload.llm.xxh64 import xxh64
from caseload.operators.components import connected_components
from caseload.operators.joins import lookup_join
from caseload.operators.staging import MaterializedTable, checkpoint, stage

_BOTH_HALVES = np.uint64(1 << 32 | 1)


@dataclass(frozen=True)
class SimHash:
    """Clusters texts whose fingerprints differ in at most ``max_distance`` bits.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words is a
    single shingle. Null texts and texts with no words have fingerprint zero, which is matched like any other. Very
    long texts are hashed in chunks, which does not affect the result.

    The other two settings only affect performance: ``bucket_rows`` is the target maximum number of fingerprints in
    a typical bucket, and a skewed bucket with more than ``cell_rows`` is split across several tasks.
    """

    shingle_words: int = 4
    max_distance: int = 4
    bucket_rows: float = 256
    cell_rows: int = 50_000

    def fingerprint(self, text: Column | str) -> Column:
        """Return a bigint column in which a bit is set if it is set in more than half of the XXH64 shingle hashes."""
        return make_text_udf(
            partial(_compute_fingerprints, self.shingle_words), "bigint"
        )(text)

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in the cluster, for every row.

        Rows with a null id are clustered normally; ``component_id`` is null only if every id in the cluster is null.
        """
        df = checkpoint(
            select_id_and_text(docs).select(
                "doc_id", self.fingerprint("text").alias("fingerprint")
            )
        )
        return self.with_class_minimum(df, "doc_id").withColumnRenamed(
            "class_minimum", "component_id"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one unchanged row per cluster, the one with the minimum id, even with duplicate rows or ids."""
        row_key = F.expr(
            "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS content) AS name"
        )
        df = checkpoint(
            docs.select(row_key, self.fingerprint("text").alias("fingerprint"))
        )
        key_counts = (
            self.with_class_minimum(df, "name")
            .groupBy("name", F.expr("name = class_minimum AS leads"))
            .count()
        )
        duplicates = stage(
            key_counts.filter("count > 1 OR NOT leads"), n_repeated="count_if(leads)"
        )
        keyed_docs = docs.select(row_key, row_as_struct(docs))
        deduplicated = lookup_join(keyed_docs, duplicates, ["name"], "left_anti")
        if duplicates.observed["n_repeated"]:
            tied_docs = lookup_join(
                keyed_docs,
                duplicates.narrowed(lambda keys: keys.filter("leads")),
                ["name"],
                "left_semi",
            )
            deduplicated = deduplicated.unionByName(tied_docs.dropDuplicates(["name"]))
        return deduplicated.select("doc.*")

    def with_class_minimum(self, df: DataFrame, value: str) -> DataFrame:
        """Add ``class_minimum``, the cluster's minimum ``value``, to a materialized table with a ``fingerprint``."""
        distinct = stage(
            df.groupBy("fingerprint").agg(
                F.min(value).alias("least"), F.count("*").alias("n_rows")
            )
        )
        roots = connected_components(self._links(distinct)).narrowed(
            lambda frame: frame.toDF("fingerprint", "root")
        )
        with_roots = lookup_join(distinct.frame, roots, ["fingerprint"]).withColumn(
            "root", F.nvl("root", "fingerprint")
        )
        clusters = with_roots.groupBy("root").agg(
            F.min("least").alias("class_minimum"), F.sum("n_rows").alias("n_rows")
        )
        minima = lookup_join(
            with_roots, clusters.filter("n_rows > 1").drop("n_rows"), ["root"], "inner"
        )
        joined = lookup_join(
            df, minima.select("fingerprint", "class_minimum"), ["fingerprint"]
        )
        return joined.withColumn("class_minimum", F.coalesce("class_minimum", value))

    def _links(self, fingerprints: MaterializedTable) -> DataFrame:
        """Return edges connecting near duplicates. Skewed buckets are split into parts, with one cell per part pair."""
        keys = [
            f"xxhash64({mask}L, fingerprint & {mask}L)"
            for mask in self._bucket_masks(fingerprints.n_rows)
        ]
        bucketed = fingerprints.frame.selectExpr(
            "fingerprint", f"explode(array({', '.join(keys)})) AS bucket"
        )
        part_counts = bucketed.groupBy("bucket").agg(
            F.ceil(F.count("*") / self.cell_rows).alias("n_parts")
        )
        cells = (
            lookup_join(bucketed, part_counts.filter("n_parts > 1"), ["bucket"])
            .fillna({"n_parts": 1})
            .selectExpr(
                "*",
                "pmod(hash(fingerprint), n_parts) AS own",
                "explode(sequence(0, n_parts - 1)) AS other",
            )
            .selectExpr(
                "xxhash64(bucket, least(own, other), greatest(own, other)) AS cell",
                "fingerprint",
            )
        )
        sorted_cells = cells.repartition("cell").sortWithinPartitions("cell")
        return sorted_cells.mapInArrow(
            partial(_search, self.max_distance), "one bigint, other bigint"
        )

    def _bucket_masks(self, n_fingerprints: int) -> list[int]:
        """Return a bit mask for each choice of k out of ``max_distance + k`` bit blocks.

        Fingerprints within the distance match on at least k blocks. Larger tables use a larger k.
        """
        n_matching = 1
        while n_fingerprints > self.bucket_rows * 2 ** (
            64 * n_matching / (self.max_distance + n_matching)
        ):
            n_matching += 1
        bits = np.left_shift(1, np.arange(64, dtype=np.int64))
        block_masks = [
            int(block.sum())
            for block in np.array_split(bits, self.max_distance + n_matching)
        ]
        return [sum(masks) for masks in combinations(block_masks, n_matching)]


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    votes = np.zeros((len(texts), 64), np.int64)
    for text_idx, chunks in overlapping_stretches(texts, shingle_words):
        run_starts = run_offsets(text_idx)[:-1]
        votes[text_idx[run_starts]] += np.add.reduceat(
            _compute_bit_votes(shingle_words, chunks), run_starts
        )
    return pa.array(np.packbits(votes > 0, bitorder="little").view("<i8"))


def _compute_bit_votes(shingle_words: int, texts: pa.Array) -> np.ndarray:
    """Return, per text and bit, the number of shingle hashes with the bit set minus the number with it unset."""
    words = Words.of(texts).single_spaced()
    first_word, n_words, offsets = words.shingles(shingle_words)
    hashes = xxh64(
        words.data, words.starts[first_word], words.ends[first_word + n_words - 1]
    )
    has_words = words.counts > 0
    votes = np.zeros((len(texts), 64), np.int64)
    starts = offsets[:-1][has_words]
    # Each 64-bit sum packs two counters: one for a bit in the lower half of the hash and one for the upper half.
    for bit in range(32):
        votes[has_words, bit::32] = (
            np.add.reduceat(hashes >> bit & _BOTH_HALVES, starts)
            .view("<u4")
            .reshape(-1, 2)
        )
    return 2 * votes - np.diff(offsets)[:, None]


def _search(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells, fingerprints in _rebatch_by_cell(batches):
        forest = GrayForest(cells, fingerprints.view(np.uint64))
        members = forest.fingerprints.view(np.int64)
        roots = forest.representatives(max_distance).view(np.int64)
        yield pa.record_batch(
            {"one": members[members != roots], "other": roots[members != roots]}
        )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the columns of batches sorted by cell, regrouped so that no cell spans two batches."""
    remainder = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([remainder, [column.to_numpy() for column in batch.columns]])
        complete_cells, remainder = np.hsplit(buffer, [run_offsets(buffer[0])[-2]])
        yield complete_cells
    yield remainder

"""Line-level deduplication in pure Spark SQL, for boilerplate such as menus, cookie notices and licence lines.

Lines are shuffled as 128-bit hashes, range-partitioned and sorted by hash, document and position, so one streaming
pass finds each line's first occurrence in the corpus and in each document. The result is one compressed bitmap per
document, and only ``LineDedup.deduplicate`` reads the texts again.

Hot keys (lines that would fill a large part of a partition) are counted up front by partial aggregation. Their rows
can then be split across partitions at any document boundary, which avoids skew however frequent a line is.
"""

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions import sql
from caseload.llm.tasks import select_id_and_text
from caseload.operators.joins import lookup_join
from caseload.operators.staging import checkpoint_table
from caseload.session import get_shuffle_partitions

_SAMPLES_PER_PARTITION = 100
_HOT_KEY_MIN_SAMPLES = 20
_SAMPLE_SEED = 12

_SPLIT_LINES_SQL = r"split(coalesce(text, ''), '\n') AS lines"
_STRIP_LINE_SQL = f"btrim(line, {sql.text(string.whitespace)})"
# ASCII fast path: lower() gives the same result as translate() and is many times faster.
_LOWERCASE_KEY_SQL = f"""IF(octet_length(key) = length(key), lower(key),
    translate(key, '{string.ascii_uppercase}', '{string.ascii_lowercase}'))"""

_KEPT_LINES_SQL = """flatten(transform(keep, word -> concat(
        slice(lines, 64 * (word.number - word.full_before) + 1, 64 * word.full_before),
        filter(slice(lines, 64 * word.number + 1, 64), (line, bit) -> getbit(word.bits, bit) = 1))))
    || slice(lines, 64 * element_at(keep, -1).number + 65, size(lines))"""


@dataclass(frozen=True)
class LineDedup:
    """Drop lines whose key occurs in at least ``min_documents`` documents, except the first occurrence if ``keep_first``.

    Texts are split on line feeds, and a null or empty text counts as one empty line. A line's key is the line trimmed
    of ASCII whitespace, with A-Z lowercased. Lines with an empty key are always kept. The defaults keep one copy of
    every line; with ``keep_first=False``, every occurrence of a common line is removed.

    The first occurrence is the earliest matching line in the document with the lowest id (nulls first). Rows with the
    same id and text count as one document and get the same result; other ties on id are broken by a hash of the text.
    Processing time for a text is linear in its number of lines. Empty input produces empty output.
    """

    min_documents: int = 1
    keep_first: bool = True

    def keep_bitmaps(self, docs: DataFrame) -> DataFrame:
        """Return a ``keep`` bitmap for each ``doc`` (a struct of ``doc_id`` and ``content`` hash) with dropped lines.

        The bitmap stores only the 64-bit words that contain a zero bit. Bit ``b`` of a word's ``bits`` is set if line
        ``64 * number + b`` is kept, and ``full_before`` counts the omitted all-ones words immediately before it.
        """
        lines = _compute_sorted_line_stats(_hash_lines(docs))
        is_exempt = F.col("is_first") if self.keep_first else F.lit(False)
        dropped = lines.filter(
            (F.col("n_documents") >= self.min_documents) & ~is_exempt
        )
        bitmap_words = (
            dropped.repartition("doc")
            .groupBy("doc", F.expr("int(position DIV 64) AS number"))
            .agg(F.expr("~bit_or(shiftleft(1L, position % 64)) AS bits"))
        )
        word_gap = F.col("number") - F.lag("number", default=-1).over(
            Window.partitionBy("doc").orderBy("number")
        )
        entries = bitmap_words.select(
            "doc",
            F.struct("number", (word_gap - 1).alias("full_before"), "bits").alias(
                "word"
            ),
        )
        return entries.groupBy("doc").agg(
            F.sort_array(F.collect_list("word")).alias("keep")
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the deduplicated ``text`` (never null) for each row."""
        with_bitmaps = lookup_join(
            _with_doc_key(docs), self.keep_bitmaps(docs), ["doc"]
        )
        return with_bitmaps.selectExpr("*", _SPLIT_LINES_SQL).selectExpr(
            "doc.doc_id",
            "bigint(size(lines)) AS n_lines",
            "zeroifnull(aggregate(keep, 0L, (n, word) -> n + bit_count(~word.bits))) AS n_dropped",
            rf"IF(keep IS NULL, coalesce(text, ''), array_join({_KEPT_LINES_SQL}, '\n')) AS text",
        )


def _with_doc_key(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).selectExpr(
        "struct(doc_id, xxhash64(text) AS content) AS doc", "text"
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Hash non-empty line keys. Checkpointed, as hot-key sampling and the range partitioner both scan before the shuffle."""
    lines = (
        _with_doc_key(docs)
        .selectExpr("doc", _SPLIT_LINES_SQL)
        .selectExpr("doc", "posexplode(lines) AS (position, line)")
    )
    keys = lines.selectExpr("doc", "position", f"{_STRIP_LINE_SQL} AS key").filter(
        "key != ''"
    )
    return checkpoint_table(
        keys.selectExpr(f"unhex(md5({_LOWERCASE_KEY_SQL})) AS hash", "doc", "position")
    )


def _compute_hot_line_stats(lines: DataFrame) -> DataFrame:
    """Compute exact statistics for the hot line hashes found by sampling, at most about five per partition."""
    fraction = min(
        1.0,
        _SAMPLES_PER_PARTITION
        * get_shuffle_partitions(lines.sparkSession)
        / max(lines.count(), 1),
    )
    sample_counts = lines.sample(fraction, _SAMPLE_SEED).groupBy("hash").count()
    hot_lines = lookup_join(
        lines,
        sample_counts.filter(F.col("count") >= _HOT_KEY_MIN_SAMPLES),
        ["hash"],
        "left_semi",
    )
    stats = F.struct(F.count("*").alias("n_documents"), F.min("doc").alias("first_doc"))
    return (
        hot_lines.select("hash", "doc")
        .distinct()
        .groupBy("hash")
        .agg(stats.alias("crowd"))
    )


def _compute_sorted_line_stats(lines: DataFrame) -> DataFrame:
    """Return each line's ``doc``, ``position``, document frequency (``n_documents``) and ``is_first`` flag."""
    with_hot_stats = lookup_join(lines, _compute_hot_line_stats(lines), ["hash"])
    partitioned = with_hot_stats.selectExpr(
        "*", "IF(crowd IS NULL, NULL, doc) AS share"
    ).repartitionByRange("hash", "share")
    window = Window.partitionBy("hash", "share").orderBy("doc", "position")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_doc_starts = partitioned.withColumn(
        "opens_doc", ~F.col("doc").eqNullSafe(F.lag("doc").over(window))
    )
    in_first_doc = F.col("doc") == F.coalesce(
        "crowd.first_doc", F.first("doc").over(running_window)
    )
    return with_doc_starts.select(
        "doc",
        "position",
        F.coalesce(
            "crowd.n_documents", F.count_if("opens_doc").over(full_window)
        ).alias("n_documents"),
        (
            in_first_doc
            & (F.col("position") == F.first("position").over(running_window))
        ).alias("is_first"),
    )

"""Group rare spelling variants under a more frequent word at edit distance 1.

Candidate pairs come from asymmetric q-chunk signatures (Qin et al., 2011). The shorter of two words contributes two
disjoint chunks of half its length, and the other its positional q-grams of that length. One edit changes at most one
chunk and shifts the other by at most one position, so joining on the signature and the chunk's start misses no pair.
Candidates are then verified by edit distance.

Buckets in which many words share a signature are not joined directly. Matching words are still one edit apart once
that signature is removed, so the same filter is applied recursively to the remainder. This keeps the number of
candidates linear rather than quadratic in the number of words.
"""

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm.tasks import select_id_and_text
from caseload.operators.joins import lookup_join
from caseload.operators.reshape import union_all
from caseload.operators.staging import MaterializedTable, checkpoint_table, stage

# ASCII letters and the Latin-1 block of accented letters.
LETTERS = r"A-Za-zÀ-ÿ"


@dataclass(frozen=True)
class SpellingVariants:
    """Finds spelling variants among words with at least ``min_length`` code points and ``min_count`` occurrences.

    A word is a variant of its most frequent neighbour (a word one edit away) if that neighbour is at least
    ``dominance`` times as frequent. ``dominance`` must be greater than 1. ``bucket_words`` only affects performance:
    it limits how many words can share a signature and still be compared pairwise.
    """

    min_length: int = 6
    min_count: int = 5
    dominance: float = 5
    bucket_words: int = 64

    def __post_init__(self):
        if self.dominance <= 1:
            raise ValueError(
                "A form must be more common than its variants, or forms could run in circles."
            )

    def occurrences(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``word`` for every run of at least ``min_length`` ``LETTERS``, with A-Z lowercased.

        Null and empty texts produce no rows, very long texts are read whole, and duplicate rows are counted again.
        """
        matches = F.explode(
            F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{self.min_length},}}"), 0)
        )
        # For pure ASCII, lower is equivalent to translate and many times faster.
        lowered = F.when(F.octet_length("run") == F.length("run"), F.lower("run"))
        lowered = lowered.otherwise(
            F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
        )
        return (
            select_id_and_text(docs)
            .select("doc_id", matches.alias("run"))
            .select("doc_id", lowered.alias("word"))
        )

    def group(self, occurrences: DataFrame) -> DataFrame:
        """Aggregate occurrences into one row per ``word``, with ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

        Neighbours differ by one inserted, deleted or substituted code point. ``form`` is the word this one is a variant
        of, or null; frequency ties are broken by code-point order. ``root`` is the last word in the chain of forms.
        Null words are skipped, there is no maximum word length, and empty input gives empty output.
        """
        long_words = occurrences.select("word").filter(
            F.length("word") >= self.min_length
        )
        words = stage(
            long_words.groupBy("word")
            .agg(F.count("*").alias("n"))
            .filter(F.col("n") >= self.min_count)
        )
        symmetric_pairs = find_one_edit_pairs(
            words.frame, self.bucket_words
        ).selectExpr(
            "inline(array(struct(one.word, other AS near), struct(other.word, one AS near)))"
        )
        neighbour_stats = symmetric_pairs.groupBy("word").agg(
            F.count("*").alias("n_near"),
            F.expr("min(struct(-near.n AS rarity, near.word, near.n)) AS best"),
        )
        is_variant = F.col("best.n") >= self.dominance * F.col("n")
        forms = words.frame.join(neighbour_stats.hint("merge"), "word", "left").select(
            "word",
            F.when(is_variant, F.col("best.word")).alias("form"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            F.when(is_variant, F.col("best.n")).alias("form_n"),
        )
        forms = stage(forms)
        with_roots = lookup_join(forms.frame, _resolve_roots(forms), ["word"])
        return with_roots.selectExpr(
            "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
        )


def find_one_edit_pairs(words: DataFrame, bucket_words: int) -> DataFrame:
    """Return each pair of rows whose unique ``word`` is one edit apart, once, as structs ``one`` and ``other``."""
    # A word's chunks are matched against words at least as long, and its q-grams against words of the same length
    # or, with a slack of 1, one code point shorter.
    roles = "inline(array((true, 0), (false, 0), (false, 1))) AS (gives_chunks, slack)"
    pending = words.selectExpr("struct(*) AS entry", "word AS rest", roles)
    pending = pending.withColumn("bucket", F.expr("bigint(length(rest) - slack)"))
    candidates = []
    while True:
        signatures = checkpoint_table(_pieces(pending))
        oversized = stage(
            _find_oversized_buckets(signatures, bucket_words),
            n_open="count_if(has_both_sides)",
        )
        candidates.append(
            _paired(lookup_join(signatures, oversized, ["bucket"], "left_anti"))
        )
        if not oversized.observed["n_open"]:
            return (
                union_all(candidates)
                .filter(F.levenshtein("one.word", "other.word", 1) == 1)
                .distinct()
            )
        buckets_to_split = oversized.narrowed(
            lambda buckets: buckets.filter("has_both_sides")
        )
        pending = lookup_join(signatures, buckets_to_split, ["bucket"], "left_semi")


def _pieces(words: DataFrame) -> DataFrame:
    """Return one row per signature: a chunk, or a q-gram starting within ``slack`` positions after a chunk's start.

    Each row gets a finer ``bucket`` and has the signature removed from ``rest``.
    """
    qgrams = (
        words.selectExpr("*", "int((length(rest) - slack) DIV 2) AS q")
        .selectExpr("*", "explode(sequence(0, length(rest) - q)) AS position")
        .selectExpr("*", "explode(array(0, q)) AS chunk_start")
    )
    return qgrams.filter("position - chunk_start BETWEEN 0 AND slack").selectExpr(
        *("entry", "gives_chunks", "slack"),
        "xxhash64(bucket, chunk_start, substr(rest, position + 1, q)) AS bucket",
        "overlay(rest, '', position + 1, q) AS rest",
    )


def _find_oversized_buckets(pieces: DataFrame, bucket_words: int) -> DataFrame:
    """Return the splittable buckets with more than ``bucket_words`` rows.

    A ``rest`` of one code point can't be split, and doesn't need to be: the alphabet bounds the size of its bucket.
    """
    splittable = pieces.filter("length(rest) - slack > 1").groupBy("bucket")
    sizes = splittable.agg(
        F.count("*").alias("size"), F.count_if("gives_chunks").alias("n_chunks")
    )
    has_both_sides = F.col("n_chunks").between(1, F.col("size") - 1)
    return sizes.filter(F.col("size") > bucket_words).select(
        "bucket", has_both_sides.alias("has_both_sides")
    )


def _paired(pieces: DataFrame) -> DataFrame:
    chunks = pieces.filter("gives_chunks").selectExpr("bucket", "entry AS one")
    qgrams = pieces.filter("NOT gives_chunks").selectExpr(
        "bucket", "entry AS other", "slack"
    )
    return (
        chunks.join(qgrams.hint("merge"), "bucket")
        .filter("slack = 1 OR one.word < other.word")
        .select("one", "other")
    )


def _resolve_roots(forms: MaterializedTable) -> MaterializedTable:
    """Resolve each variant's ``root`` by pointer jumping. Counts multiply along a chain, so few rounds are needed."""
    roots = forms.narrowed(
        lambda words: words.filter("form IS NOT NULL").selectExpr(
            "word", "form AS root"
        )
    )
    while True:
        next_hops = roots.narrowed(lambda words: words.toDF("root", "further"))
        joined = lookup_join(roots.frame, next_hops, ["root"])
        joined = stage(joined, n_moved="count(further)")
        roots = joined.narrowed(
            lambda words: words.selectExpr("word", "coalesce(further, root) AS root")
        )
        if not joined.observed["n_moved"]:
            return roots

"""Random mini-batches without full scans: rows are assigned to blocks once and written partitioned by block."""

from dataclasses import dataclass
from typing import Self

from caseload.clustering.points import Points
from caseload.operators.expressions import aggregate_by
from caseload.operators.joins import lookup_join
from caseload.operators.staging import checkpoint_table


@dataclass(frozen=True)
class RandomBlocks:
    """Materialized points with their ``block`` number and their group's ``n_blocks``."""

    stored: Points

    @classmethod
    def deal(cls, points: Points, block_rows: int, n_batches: int, seed: int) -> Self:
        """Split each group into a power-of-two number of blocks, each holding roughly 50-100% of ``block_rows`` rows.

        A point's weight is distributed round-robin from a random starting block, so a high-weight point is represented
        proportionally in every block. At most ``n_batches`` blocks are written per group.
        """
        block_count_sql = (
            f"shiftleft(1L, int(ceil(log2(ceil(sum(weight) / {block_rows})))))"
        )
        block_counts = aggregate_by(
            points.frame, points.keys, {"n_dealt": block_count_sql}
        )
        forward_range = "struct(first AS low, first + weight AS high)"
        wraparound_range = (
            "struct(0L AS low, least(first + weight - n_dealt, first) AS high)"
        )
        blocks = (
            lookup_join(points.frame, block_counts, points.keys)
            .selectExpr("*", f"least(n_dealt, {n_batches}) AS n_blocks")
            .selectExpr(
                "*", f"pmod(xxhash64({seed}, 'block', point_id), n_dealt) AS first"
            )
            .selectExpr("*", f"inline(array({forward_range}, {wraparound_range}))")
            .filter("low < least(high, n_blocks)")
            .selectExpr(
                "*", "explode(sequence(low, least(high, n_blocks) - 1)) AS block"
            )
            .selectExpr(
                *(*points.keys, "point_id", "point", "n_blocks", "block"),
                "(weight - pmod(block - first, n_dealt) + n_dealt - 1) DIV n_dealt AS weight",
            )
        )
        return cls(
            points.with_frame(
                checkpoint_table(blocks.hint("rebalance", "block"), "n_blocks", "block")
            )
        )

    def batch(self, step: int) -> Points:
        """Return one block per group, cycling through its blocks. Partition pruning skips the other blocks' files."""
        return self.stored.with_frame(
            self.stored.frame.filter(f"block = {step} % n_blocks").drop(
                "n_blocks", "block"
            )
        )

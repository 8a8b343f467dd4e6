"""Sainte-Laguë apportionment of seats (row slots) across consecutive shards.

The method awards each seat to the party with the highest quotient, votes / (2 * seats so far + 1). This module avoids
that sequential loop. After any number of seats, the last winning quotient lies between two divisors derived from the
party count. Quotients above the upper bound are guaranteed a seat, so only the few per party in between are ranked.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.operators.joins import lookup_join
from caseload.operators.staging import stage

_SHARDS_PER_ROW = 2**12


def allocate_shard_quotas(parties: DataFrame, shard_size: int) -> DataFrame:
    """Compute the ``quota`` of each ``key`` per ``shard`` from its ``votes``, omitting zero quotas.

    A party's total seat count, ``n_places``, is its rounded vote count. Its seats are numbered from 0, and
    ``first_place`` is its first seat in a shard. Ties between quotients are broken by ascending key.
    """
    seat_counts_df = parties.selectExpr("key", "double(votes) AS votes").selectExpr(
        "*", "floor(votes + 0.5) AS n_places"
    )
    parties = stage(
        seat_counts_df.filter("n_places > 0"),
        votes="sum(votes)",
        n_places="sum(n_places)",
    )
    total_votes = parties.observed["votes"] or 1
    total_seats = parties.observed["n_places"] or 1
    n_shards = math.ceil(total_seats / shard_size)
    margin = parties.n_rows // 2 + 1

    def build_seat_bound_sql(offset: int) -> str:
        return f"greatest(floor(votes * (filled + {offset}) / {float(total_votes)!r}D + 0.5), 0)"

    party_columns = ("key", "n_places")
    order_by_quotient = "ORDER BY votes / (2 * place + 1) DESC, key"
    cumulative_seats_df = (
        parties.frame.selectExpr(
            "*", f"explode(sequence(0L, {n_shards - 1}L, {_SHARDS_PER_ROW})) AS first"
        )
        .repartition("first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {_SHARDS_PER_ROW}, {n_shards}) - 1)) AS shard",
        )
        .selectExpr("*", f"least((shard + 1) * {shard_size}, {total_seats}) AS filled")
        .selectExpr("*", f"{build_seat_bound_sql(-margin)} AS sure")
        .selectExpr(
            "*", f"explode(sequence(sure, {build_seat_bound_sql(margin)})) AS place"
        )
        .selectExpr(
            "*",
            "filled - sum(IF(place = sure, sure, 0)) OVER (PARTITION BY first, shard) AS contested",
            f"row_number() OVER (PARTITION BY first, shard {order_by_quotient}) AS turn",
        )
        .groupBy(*party_columns, "first", "shard")
        .agg(F.expr("min(sure) + count_if(turn <= contested) AS held"))
    )
    # A party's cumulative seat count at the end of one shard is its start offset in the next.
    boundaries_sql = "inline(array((shard, 0L AS start, held AS end), (shard + 1 AS shard, held AS start, 0L AS end)))"
    quotas = cumulative_seats_df.selectExpr(*party_columns, boundaries_sql).groupBy(
        *party_columns, "shard"
    )
    quotas = quotas.agg(
        F.max("start").alias("first_place"),
        (F.max("end") - F.max("start")).alias("quota"),
    )
    return quotas.filter("quota > 0")


def assign_shards(df: DataFrame, quotas: DataFrame) -> DataFrame:
    """Add ``shard`` and ``n_places`` to each row, dropping rows whose ``place`` is outside the quotas of their ``key``.

    This is a binned range join. Each key's bin width is its mean quota, so a row joins to about two candidate quotas.
    """
    quotas = stage(quotas)
    bin_widths = stage(
        quotas.frame.groupBy("key").agg(F.ceil(F.avg("quota")).alias("width"))
    )
    bins_sql = "explode(sequence(first_place DIV width, (first_place + quota - 1) DIV width)) AS bin"
    binned_df = (
        lookup_join(df, bin_widths, ["key"], "inner")
        .withColumn("bin", F.expr("place DIV width"))
        .drop("width")
    )
    candidates_df = lookup_join(
        binned_df,
        lookup_join(quotas.frame, bin_widths, ["key"]).selectExpr("*", bins_sql),
        ["key", "bin"],
        "inner",
    )
    return candidates_df.filter(
        "place BETWEEN first_place AND first_place + quota - 1"
    ).select(*df.columns, "shard", "n_places")

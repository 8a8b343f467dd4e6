"""Origin-destination flows derived from subjects' dated visits."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.basics import all_not_null, named
from caseload.operators.joins import lookup_join
from caseload.operators.ordered import WindowScan, scan_groups
from caseload.operators.quantiles import compute_quantiles
from caseload.operators.staging import checkpoint


def build_transitions(
    visits_df: DataFrame,
    subject: str,
    location: str,
    date: str,
    tiebreaker: str,
    attributes: Mapping[str, str],
) -> DataFrame:
    """Return one row per pair of a subject's consecutive visits at different locations, with their ``gap_days``.

    ``attributes`` maps output names to source columns. The ``origin`` and ``destination`` structs hold them as
    ``from_NAME`` and ``to_NAME``. Visits with a null subject, location or date are skipped. There is no limit on
    the number of visits per subject.
    """
    valid_df = visits_df.filter(all_not_null([subject, location, date])).select(
        named(subject).alias("subject"),
        named(tiebreaker).alias("tie_break"),
        F.struct(
            named(location).alias("place"),
            named(date).alias("day"),
            F.struct(
                *[named(column).alias(name) for name, column in attributes.items()]
            ).alias("traits"),
        ).alias("visit"),
    )
    lag_scan = WindowScan(
        ["subject"],
        [F.col("visit.day"), "tie_break"],
        previous={"before": F.col("visit")},
    )
    endpoints = [
        F.struct(
            *[
                F.col(f"{visit}.traits")[name].alias(f"{prefix}_{name}")
                for name in attributes
            ]
        ).alias(endpoint)
        for endpoint, visit, prefix in (
            ("origin", "before", "from"),
            ("destination", "visit", "to"),
        )
    ]
    gap_days = F.datediff("visit.day", "before.day").alias("gap_days")
    return (
        scan_groups(valid_df, lag_scan)
        .filter("visit.place != before.place")
        .select("subject", *endpoints, gap_days)
    )


def aggregate_flows(transitions_df: DataFrame) -> DataFrame:
    """Compute ``n_moves``, ``n_subjects``, ``median_gap_days`` and ``share_of_origin`` per origin and destination.

    The median is exact. Null attributes are grouped like any other value.
    """
    transitions_df = checkpoint(transitions_df)
    keys = ["origin", "destination"]
    gaps_df = checkpoint(
        compute_quantiles(transitions_df, "gap_days", {"median_gap_days": 0.5}, keys)
    )
    subject_counts_df = transitions_df.groupBy(*keys).agg(
        F.count_distinct("subject").alias("n_subjects")
    )
    origin_totals_df = gaps_df.groupBy("origin").agg(
        F.sum("n_values").alias("n_leaving")
    )
    return lookup_join(
        lookup_join(gaps_df, subject_counts_df, keys), origin_totals_df, ["origin"]
    ).selectExpr(
        *(
            "origin.*",
            "destination.*",
            "n_values AS n_moves",
            "n_subjects",
            "median_gap_days",
        ),
        "n_values / n_leaving AS share_of_origin",
    )

"""Build per-cluster summary reports from caller-supplied line definitions and labels."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions import sql
from caseload.functions.basics import all_not_null
from caseload.operators.expressions import aggregate_by
from caseload.operators.ordered import WindowScan, scan_groups
from caseload.operators.quantiles import QUARTILES, compute_quantiles
from caseload.operators.reshape import pivot
from caseload.operators.staging import stage

_AGGREGATES = {"mean": "avg", "min": "min", "max": "max", "deviation": "stddev_samp"}


class ReportLine(NamedTuple):
    """Definition of a single report line.

    ``statistic`` is either the cluster's ``size`` or ``share``, or one of ``mean``, ``min``, ``max``,
    ``deviation``, ``q1``, ``q2`` and ``q3`` computed over ``column``.
    """

    section: str
    label: str
    statistic: str
    column: str | None = None

    @property
    def figure(self) -> str:
        """Name of the intermediate column that holds this line's value."""
        return f"{self.statistic}_{self.column}" if self.column else self.statistic


def build_cluster_report(
    df: DataFrame, cluster_col: str, lines: Sequence[ReportLine], by: Sequence[str] = ()
) -> DataFrame:
    """Compute one ``figure`` per cluster and report line. The optional ``by`` columns identify separate clusterings.

    ``cluster_no`` starts at 1 and follows descending cluster size, with ties broken by ``cluster_col``.
    """
    keys = [*by, cluster_col]
    clustered_df = df.filter(all_not_null(keys))
    aggregates = {
        line.figure: f"{_AGGREGATES[line.statistic]}({sql.quoted(line.column)})"
        for line in lines
        if line.statistic in _AGGREGATES
    }
    stats_df = aggregate_by(clustered_df, keys, {"size": "count(1)", **aggregates})
    for column in dict.fromkeys(
        line.column for line in lines if line.statistic in QUARTILES
    ):
        probabilities = {
            f"{name}_{column}": probability for name, probability in QUARTILES.items()
        }
        quartiles_df = compute_quantiles(
            clustered_df, column, probabilities, keys
        ).select(*keys, *probabilities)
        stats_df = stats_df.join(quartiles_df.hint("merge"), keys, "left")

    size = F.col("size")
    size_scan = WindowScan(
        by, [-size, cluster_col], running={"_no": F.lit(1)}, totals={"_all": size}
    )
    ranked_df = scan_groups(stage(stats_df).unsplit, size_scan)
    ranked_df = ranked_df.withColumns(
        {"cluster_no": F.col("_no").cast("int"), "share": size / F.col("_all")}
    )
    line_structs = [
        f"struct({line_no}, {sql.text(line.section)}, {sql.text(line.label)}, double({sql.quoted(line.figure)}))"
        for line_no, line in enumerate(lines, 1)
    ]
    id_columns = map(sql.quoted, dict.fromkeys([*keys, "cluster_no"]))
    return ranked_df.selectExpr(
        *id_columns,
        f"inline(array({', '.join(line_structs)})) AS (line_no, section, label, figure)",
    )


def pivot_cluster_report(
    report_df: DataFrame, by: Sequence[str] = (), per_page: int = 1000
) -> DataFrame:
    """Pivot the report to wide format: one row per line and one ``cluster_N`` column per cluster.

    Clusters are paginated by ``per_page``. Each page repeats the lines, and N is relative to ``clusters_before``.
    """
    page_offset = F.expr(f"int((cluster_no - 1) DIV {per_page} * {per_page})")
    paged_df = report_df.withColumns(
        {
            "clusters_before": page_offset,
            "cluster_no": F.col("cluster_no") - page_offset,
        }
    )
    line_keys = [*by, "clusters_before", "line_no", "section", "label"]
    wide_df = pivot(paged_df, line_keys, "cluster_no", F.first("figure"))
    return wide_df.toDF(
        *line_keys,
        *[f"cluster_{number}" for number in wide_df.columns[len(line_keys) :]],
    ).orderBy(*line_keys)

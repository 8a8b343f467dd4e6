"""Test that the approximate jobs stay within tolerance of the exact results."""

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq

from caseload.plans.registry.cleaning import tukey_fences_approx
from caseload.plans.registry.profiling import distinct_counts_approx


def test_distinct_counts_are_within_five_percent(spark, samples):
    treatments = pq.read_table(samples / "sf0.01/treatments.parquet")
    years = treatments["yr_treatment"].drop_null().unique().to_pylist()
    periods = {"all": treatments} | {
        str(year): treatments.filter(pc.field("yr_treatment") == year) for year in years
    }
    estimates = distinct_counts_approx(spark, str(samples / "sf0.01")).collect()
    assert (
        len({row[:2] for row in estimates})
        == len(estimates)
        == len(periods) * treatments.num_columns
    )
    for column, period, n_rows, n_distinct in estimates:
        exact_count = len(periods[period][column].unique())
        assert n_rows == periods[period].num_rows
        assert abs(n_distinct - exact_count) <= max(2, 0.05 * exact_count)


def test_approximate_quartiles_are_within_one_percent_rank_error(spark, odd_tables):
    ages = pd.read_parquet(f"{odd_tables}/treatments.parquet").melt(
        "yr_treatment", ["num_age", "num_age_first_use"]
    )
    groups = (
        ages[np.isfinite(ages.value)]
        .dropna()
        .groupby(["yr_treatment", "variable"])
        .value
    )
    fences = tukey_fences_approx(spark, odd_tables).collect()
    assert len(fences) == groups.ngroups
    for row in fences:
        values = groups.get_group((row.yr_treatment, row.column_name))
        assert row.n_values == len(values)
        assert (
            max((values < row.q1).sum(), (values > row.q3).sum())
            <= 0.26 * len(values) + 1
        )
        assert (
            max((values > row.q1).sum(), (values < row.q3).sum())
            <= 0.76 * len(values) + 1
        )
        assert (row.fence_low, row.fence_high) == (
            2.5 * row.q1 - 1.5 * row.q3,
            2.5 * row.q3 - 1.5 * row.q1,
        )
        assert row.n_outliers == (~values.between(row.fence_low, row.fence_high)).sum()

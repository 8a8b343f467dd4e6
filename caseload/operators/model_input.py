"""Build model input from a prepared table: one feature vector per row, with or without a target."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions import sql
from caseload.functions.basics import named
from caseload.operators.columns import keep_columns
from caseload.operators.filters import remove_values
from caseload.operators.joins import lookup_join
from caseload.operators.ordered import number_rows
from caseload.operators.profile import profile_completeness, non_null_counts
from caseload.operators.reshape import union_all
from caseload.operators.staging import (
    MaterializedTable,
    checkpoint,
    create_small_df,
    stage,
)


@dataclass(frozen=True)
class FeatureLayout:
    """Feature vector layout: the numeric features in ``numbers``, then the one-hot encoded ``categorical`` columns.

    ``names`` has one row per feature: a 1-based ``feature_no``, ``feature``, and for one-hot features
    ``column_name`` and ``col_value``. Storing it as a table allows any number of features and lets it be
    saved to encode new data.
    """

    numbers: Mapping[str, Column]
    categorical: Sequence[str]
    names: MaterializedTable

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numbers: Mapping[str, Column],
        categorical: Sequence[str] = (),
    ) -> Self:
        """Assign a feature index to each non-null category in ``df``, ordered by column and then by code point."""
        values_sql = sql.array(
            (f"string({sql.quoted(name)})" for name in categorical), "string"
        )
        categories = (
            df.selectExpr(f"posexplode({values_sql}) AS (place, col_value)")
            .dropna()
            .distinct()
        )
        one_hot_features = number_rows(
            stage(categories), [], ["place", "col_value"], "nth"
        ).selectExpr(
            f"nth + {len(numbers)} AS feature_no",
            f"{sql.string_array(categorical)}[place] AS column_name",
            "col_value",
            "concat(column_name, '=', col_value) AS feature",
        )
        numeric_features = create_small_df(
            df.sparkSession, enumerate(numbers, 1), "feature_no bigint, feature string"
        )
        return cls(
            numbers, categorical, stage(union_all([numeric_features, one_hot_features]))
        )

    @classmethod
    def load(
        cls,
        names: DataFrame,
        numbers: Mapping[str, Column],
        categorical: Sequence[str] = (),
    ) -> Self:
        """Restore a layout from a saved ``names`` table. ``numbers`` must match the features it was fitted with."""
        layout = cls(numbers, categorical, stage(names))
        saved_names = [
            row.feature
            for row in layout.names.frame.filter("column_name IS NULL")
            .orderBy("feature_no")
            .collect()
        ]
        if set(saved_names) != set(numbers):
            raise ValueError(f"The slots were saved for the numbers {saved_names}.")
        return replace(layout, numbers={name: numbers[name] for name in saved_names})

    def sparse(self, df: DataFrame) -> DataFrame:
        """Add the sparse encoding: ``numbers``, ``active_slots`` and ``unseen_columns``.

        ``active_slots`` holds the active one-hot indices in ascending order. ``unseen_columns`` lists the
        columns whose value was not seen during fitting.
        """
        indexed_df = df
        for i, name in enumerate(self.categorical):
            indexed_df = self._with_slot(indexed_df, name, f"_slot_{i}")
        index_cols = {name: f"_slot_{i}" for i, name in enumerate(self.categorical)}
        unseen_conditions = {
            name: f"{index_col} IS NULL AND {sql.quoted(name)} IS NOT NULL"
            for name, index_col in index_cols.items()
        }
        new_columns = {
            "numbers": F.array(
                *[feature.cast("double") for feature in self.numbers.values()]
            ).cast("array<double>"),
            "active_slots": F.array_compact(
                F.expr(sql.array(index_cols.values(), "bigint"))
            ),
            "unseen_columns": F.expr(sql.names_where(unseen_conditions)),
        }
        return keep_columns(
            indexed_df.withColumns(new_columns), [*df.columns, *new_columns]
        )

    def dense(self, df: DataFrame) -> DataFrame:
        """Add ``features``, the dense feature array. Null and unseen categories are encoded as all zeros."""
        one_hot_sql = f"""transform(array_repeat(0, {self.names.n_rows - len(self.numbers)}),
            (zero, place) -> double(array_contains(active_slots, place + {len(self.numbers) + 1}L)))"""
        encoded_df = self.sparse(df).withColumn(
            "features", F.concat("numbers", F.expr(one_hot_sql))
        )
        return keep_columns(encoded_df, [*df.columns, "features"])

    def _with_slot(
        self, input_df: DataFrame, column: str, output_col: str
    ) -> DataFrame:
        lookup_exprs = ("col_value AS _text", f"feature_no AS {output_col}")
        index_lookup = self.names.narrowed(
            lambda df: df.filter(F.col("column_name") == column).selectExpr(
                *lookup_exprs
            )
        )
        return lookup_join(
            input_df.withColumn("_text", named(column).cast("string")),
            index_lookup,
            ["_text"],
        )


class ModelInput(NamedTuple):
    """The model matrix (ID, target ``y``, ``features``), the feature names, and two reports on the source table."""

    model_matrix: DataFrame
    feature_names: DataFrame
    missing_values: DataFrame
    removed_targets: DataFrame


def build_model_input(
    df: DataFrame,
    id_column: str,
    target: str,
    numbers: Mapping[str, Column],
    categorical: Sequence[str] = (),
    unwanted_targets: Sequence = (),
) -> ModelInput:
    """Split the target from the features, dropping rows whose target is in ``unwanted_targets``.

    The one-hot encoding is fitted on the full table, so the layout doesn't depend on which rows are dropped.
    The table is scanned twice: once for a summary that provides the layout and both reports, and once for the matrix.
    """
    removal_rule = remove_values(df, target, unwanted_targets)
    unwanted_target = F.when(removal_rule.condition, named(target)).alias("_unwanted")
    categorical_cols = [
        named(name).cast("string").alias(name) for name in dict.fromkeys(categorical)
    ]
    summary = checkpoint(non_null_counts(df, unwanted_target, *categorical_cols))
    layout = FeatureLayout.fit(summary, numbers, categorical)
    removal_report = remove_values(summary, "_unwanted", unwanted_targets).report(
        weight="_n_rows"
    )
    matrix = layout.dense(removal_rule.kept).select(
        named(id_column), named(target).alias("y"), "features"
    )
    return ModelInput(
        matrix, layout.names.frame, profile_completeness(df, summary), removal_report
    )

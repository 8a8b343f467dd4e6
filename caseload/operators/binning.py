"""Equal-width binning with labels, such as five-year age groups."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions.basics import named
from caseload.functions.numbers import integer_divide


@dataclass(frozen=True)
class Bins:
    """Bins ``a - b`` of ``width`` integers from ``start`` up to ``stop``, with optional open-ended outer bins.

    Each bin covers the interval (a - 1, b], so 4.5 falls in ``5 - 9``.
    """

    start: int = 0
    stop: int = 100
    width: int = 5
    open_below: bool = False
    open_above: bool = True

    def __post_init__(self) -> None:
        if (
            self.width <= 0
            or self.stop <= self.start
            or (self.stop - self.start) % self.width
        ):
            raise ValueError(
                "The range from start to stop must be a positive multiple of the width."
            )

    @property
    def labels(self) -> list[str]:
        """All bin labels in ascending order."""
        bounded_labels = [
            f"{low} - {low + self.width - 1}"
            for low in range(self.start, self.stop, self.width)
        ]
        return (
            [f"< {self.start}"] * self.open_below
            + bounded_labels
            + [f">= {self.stop}"] * self.open_above
        )

    def ordinal(self, value: Column) -> Column:
        """Return the 1-based bin index, or null for null, NaN and values outside all bins."""
        bin_index = integer_divide(F.ceil(value) - self.start, self.width) + (
            2 if self.open_below else 1
        )
        return (
            F.when(F.isnan(value), None)
            .when(value <= self.start - 1, 1 if self.open_below else None)
            .when(value > self.stop - 1, len(self.labels) if self.open_above else None)
            .otherwise(bin_index)
            .cast("int")
        )

    def label(self, value: Column) -> Column:
        """Return the bin label for a value."""
        return F.get(F.lit(self.labels), self.ordinal(value) - 1)


def add_bins(
    df: DataFrame, column: str, bins: Bins, label_column: str, ordinal_column: str
) -> DataFrame:
    """Add columns with each value's bin label and 1-based bin index."""
    return df.withColumns(
        {
            label_column: bins.label(named(column)),
            ordinal_column: bins.ordinal(named(column)),
        }
    )

"""Conversions between Arrow tables and NumPy arrays, with list columns represented as matrices."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

Result = Mapping[str, np.ndarray]


class Arrays:
    """A contiguous slice of rows. Indexing by column name returns a vector, or a matrix for equal-length lists."""

    def __init__(self, columns: Mapping[str, pa.Array], start: int, stop: int) -> None:
        self._columns = columns
        self.start = start
        self._stop = stop
        self._converted: dict[str, np.ndarray] = {}

    def __len__(self) -> int:
        return self._stop - self.start

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._converted:
            self._converted[name] = _to_numpy(self.arrow(name))
        return self._converted[name]

    def arrow(self, name: str) -> pa.Array:
        """Return a column as an Arrow array, without conversion."""
        return self._columns[name].slice(self.start, len(self))

    def part(self, start: int, stop: int) -> "Arrays":
        """Return a zero-copy slice of the rows."""
        return Arrays(
            self._columns, self.start + start, min(self.start + stop, self._stop)
        )


def table_to_arrays(table: pa.Table) -> Arrays:
    """Wrap all rows of an Arrow table in an ``Arrays`` view."""
    return Arrays(
        {name: table[name].combine_chunks() for name in table.column_names},
        0,
        table.num_rows,
    )


def split_by_key(
    table: pa.Table, keys: Sequence[str]
) -> tuple[Arrays, dict[tuple, Arrays]]:
    """Return the rows grouped contiguously by key, and a mapping from each key to its slice."""
    groups = group_indices(
        *[
            table[key].combine_chunks().dictionary_encode("encode").indices.to_numpy()
            for key in keys
        ]
    )
    rows = table_to_arrays(
        table.take(np.concatenate(groups)) if len(groups) > 1 else table
    )
    offsets = np.cumsum([0, *map(len, groups)])
    key_values = zip(*[rows.arrow(key).take(offsets[:-1]).to_pylist() for key in keys])
    return rows, dict(zip(key_values, map(rows.part, offsets[:-1], offsets[1:])))


def group_indices(*labels: np.ndarray) -> list[np.ndarray]:
    """Return the row indices for each distinct combination of labels."""
    order = np.lexsort(labels[::-1])
    is_boundary = np.any(
        [label[order[1:]] != label[order[:-1]] for label in labels], axis=0
    )
    return np.split(order, np.flatnonzero(is_boundary) + 1) if len(order) else []


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], n_bytes: int = 2**24
) -> Iterator[pa.Table]:
    """Combine record batches into tables of about ``n_bytes`` to amortize the per-group call overhead."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= n_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def concat_results(results: Sequence[Result]) -> Result:
    """Concatenate results that have the same columns."""
    return {
        name: np.concatenate([result[name] for result in results])
        for name in results[0]
    }


def to_arrow(chunks: Sequence[np.ndarray]) -> pa.Array:
    """Concatenate vectors into one Arrow array, or matrices of any width into one list array."""
    if chunks[0].ndim == 1:
        return pa.array(np.concatenate(chunks))
    lengths = np.repeat(
        [chunk.shape[1] for chunk in chunks], [len(chunk) for chunk in chunks]
    )
    flattened = [
        chunk.reshape(len(chunk) * chunk.shape[1], *chunk.shape[2:]) for chunk in chunks
    ]
    return pa.ListArray.from_arrays(
        np.r_[0, lengths.cumsum()].astype(np.int32), to_arrow(flattened)
    )


def _to_numpy(column: pa.Array) -> np.ndarray:
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    values = _to_numpy(column.flatten())
    return values.reshape(len(column), -1, *values.shape[1:])

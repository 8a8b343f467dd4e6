"""Versioned datasets with atomic overwrite and append, on any file system that Spark can write to.

A dataset is a directory of numbered versions, such as ``00000003-full`` and ``00000004-part-batch7``. Every
write creates a new version, which is committed once Spark writes its ``_SUCCESS`` marker. The current data is
the latest full snapshot plus the parts appended after it; a merged version supersedes the parts before it. A
job that fails midway therefore leaves the previous data intact, and active readers keep the files they
started with. This module never deletes data:
``Dataset.superseded_folders`` lists what a retention job can remove. Concurrent writers are not supported.
"""

import json
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple, Self
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseload.operators.reshape import union_all
from caseload.session import resolve_hadoop_path, new_results_dir, run_concurrently
from caseload.sources.notes import read_text_file, write_text_atomically, write_note

VERSION_COLUMN = "_version_no"

_VERSION_PATTERN = re.compile(
    r"(?P<number>\d{8,})-(?P<kind>full|merged|part)(?:-(?P<tag>\w+))?"
)
_POINTER_FILE = "_CURRENT"
_SCHEMA_FILE = "_SCHEMA"
_COMPACTION_THRESHOLD = 0.25


class _Version(NamedTuple):
    number: int
    kind: str
    tag: str | None
    path: str


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker even on clusters that disable markers."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


@dataclass(frozen=True)
class Dataset:
    """A versioned table, optionally partitioned by the ``partition_by`` column."""

    spark: SparkSession
    path: str
    partition_by: str | None = None
    listings: dict[str, list[_Version]] | None = field(default=None, compare=False)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._current())

    def read(self) -> DataFrame:
        """Read the current data of a Parquet dataset."""
        return self._read(self.current_folders())

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the dataset with ``df`` and return a DataFrame backed by the new files."""
        return self.spark.read.schema(df.schema).parquet(
            self._write(df, self._new_version("full"))
        )

    def publish(self, write_fn: Callable[[str], None]) -> str:
        """Overwrite the dataset with the files, in any format, that ``write_fn`` writes to a new directory.

        External readers can look up that directory's name in the ``_CURRENT`` pointer file next to it.
        """
        version_path = self._new_version("full").path
        write_fn(version_path)
        write_text_atomically(
            self.spark, f"{self.path}/{_POINTER_FILE}", version_path.rpartition("/")[2]
        )
        return version_path

    def append(
        self,
        df: DataFrame,
        tag: str | None = None,
        metadata_columns: Mapping[str, Column] | None = None,
    ) -> bool:
        """Append rows. If ``tag`` is already committed, as in a replayed batch, skip the write and return False.

        If ``metadata_columns`` is given, rows written as a part get those columns plus ``VERSION_COLUMN``.
        """
        versions = self._versions()
        if tag is not None and any(
            version.tag == tag and self._is_complete(version) for version in versions
        ):
            return False
        new_version = self._new_version(
            "part" if self._current(versions) else "full", tag, versions
        )
        add_metadata = metadata_columns is not None and new_version.kind == "part"
        self._write(
            (
                df.withColumns(
                    {**metadata_columns, VERSION_COLUMN: F.lit(new_version.number)}
                )
                if add_metadata
                else df
            ),
            new_version,
        )
        return True

    def read_full_and_parts(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the latest full snapshot and the rows appended since, or None if there are no parts."""
        snapshot_path, *part_paths = self.current_folders()
        return self._read([snapshot_path]), (
            self._read(part_paths) if part_paths else None
        )

    def compact(self, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Write ``merge_fn(snapshot, parts)`` as a new full snapshot, which inherits the latest version's tag."""
        if len(current := self._current()) > 1:
            self._write(
                merge_fn(*self.read_full_and_parts()),
                self._new_version("full", current[-1].tag),
            )

    def tidy(
        self, merge_fn: Callable[[DataFrame, DataFrame], DataFrame], max_parts: int = 16
    ) -> None:
        """At ``max_parts`` parts, compact fully if they total at least 25% of the snapshot size, else merge only the parts."""
        if self.part_count() < max_parts:
            return
        if self.parts_reach(_COMPACTION_THRESHOLD):
            self.compact(merge_fn)
        else:
            self._write(self.read_full_and_parts()[1], self._new_version("merged"))

    def part_count(self) -> int:
        """Return the number of versions read in addition to the latest full snapshot."""
        return sum(version.kind != "full" for version in self._current())

    def parts_reach(self, fraction: float) -> bool:
        """Return whether the parts total at least ``fraction`` of the latest full snapshot's size."""
        snapshot_bytes, *part_bytes = map(self._n_bytes, self.current_folders())
        return sum(part_bytes) >= fraction * snapshot_bytes

    def current_folders(self) -> list[str]:
        """Return the version directories that make up the current data, oldest first."""
        paths = [version.path for version in self._current()]
        if not paths:
            raise FileNotFoundError(f"No dataset at {self.path}")
        return paths

    def superseded_folders(self) -> list[str]:
        """Return the version directories that predate the current data."""
        oldest_in_use = min((version.number for version in self._current()), default=0)
        return [
            version.path
            for version in self._versions()
            if version.number < oldest_in_use
        ]

    def _write(self, df: DataFrame, version: _Version) -> str:
        """Write a version. Partitioned tables also get a schema file, since an empty one has no data files."""
        if self.listings is not None:
            self.listings[self.path].append(version)
        if self.partition_by is None:
            writer_with_success_marker(df).parquet(version.path)
        else:
            write_note(self.spark, f"{version.path}/{_SCHEMA_FILE}", df.schema.json())
            writer_with_success_marker(df.hint("rebalance", self.partition_by)).parquet(
                version.path, "append", self.partition_by
            )
        return version.path

    def _read(self, paths: list[str]) -> DataFrame:
        if self.partition_by is None:
            return self.spark.read.parquet(*paths, recursiveFileLookup=True)
        schemas = (
            StructType.fromJson(
                json.loads(read_text_file(self.spark, f"{path}/{_SCHEMA_FILE}"))
            )
            for path in paths
        )
        return union_all(
            [
                self.spark.read.schema(schema).parquet(path)
                for path, schema in zip(paths, schemas)
            ]
        )

    def _current(self, versions: list[_Version] | None = None) -> list[_Version]:
        current = []
        for version in reversed(versions or self._versions()):
            is_superseded = (
                current and current[0].kind == "merged" and version.kind != "full"
            )
            if not is_superseded and self._is_complete(version):
                current.insert(0, version)
                if version.kind == "full":
                    break
        return current

    def _new_version(
        self, kind: str, tag: str | None = None, versions: list[_Version] | None = None
    ) -> _Version:
        versions = versions or self._versions()
        number = versions[-1].number + 1 if versions else 1
        name = f"{number:08d}-{kind}" + (f"-{tag}" if tag else "")
        if not _VERSION_PATTERN.fullmatch(name):
            raise ValueError(
                f"A tag may hold only letters, digits and underscores: {tag!r}"
            )
        return _Version(number, kind, tag, f"{self.path}/{name}")

    def _versions(self) -> list[_Version]:
        if self.listings is None:
            return self._listed()
        if not self.listings.get(self.path) or self._has_successor(
            self.listings[self.path]
        ):
            self.listings[self.path] = self._listed()
        return self.listings[self.path]

    def _has_successor(self, cached_versions: list[_Version]) -> bool:
        """Check for a load or compaction since the cached listing by probing the few names its directory can have."""
        tagged_suffixes = [
            f"full-{version.tag}"
            for version in self._current(cached_versions)[-1:]
            if version.tag
        ]
        prefix = f"{self.path}/{cached_versions[-1].number + 1:08d}"
        return any(
            self._has(f"{prefix}-{suffix}")
            for suffix in ("full", "merged", "part", *tagged_suffixes)
        )

    def _listed(self) -> list[_Version]:
        file_system, hadoop_path = resolve_hadoop_path(self.spark, self.path)
        if not file_system.exists(hadoop_path):
            return []
        # Fetch the listing as a single string, since one Py4J call per entry would cost far more than the listing itself.
        paths = self.spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            file_system.listStatus(hadoop_path)
        )
        names = re.findall(
            r"/([\w-]+)[,}]",
            self.spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths),
        )
        matches = filter(None, map(_VERSION_PATTERN.fullmatch, names))
        versions = [
            _Version(int(m["number"]), m["kind"], m["tag"], f"{self.path}/{m[0]}")
            for m in matches
        ]
        return sorted(versions, key=lambda version: version.number)

    def _n_bytes(self, path: str) -> int:
        file_system, hadoop_path = resolve_hadoop_path(self.spark, path)
        return file_system.getContentSummary(hadoop_path).getLength()

    def _is_complete(self, version: _Version) -> bool:
        return self._has(f"{version.path}/_SUCCESS")

    def _has(self, path: str) -> bool:
        file_system, hadoop_path = resolve_hadoop_path(self.spark, path)
        return file_system.exists(hadoop_path)


@dataclass(frozen=True)
class DatasetStore:
    """A directory of datasets, addressed by name."""

    spark: SparkSession
    root: str
    listings: dict[str, list[_Version]] | None = field(default=None, compare=False)

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Self:
        """Open the store at ``root``, or create an empty one under the session's results directory."""
        return cls(spark, str(root).rstrip("/") if root else new_results_dir(spark))

    def for_stream(self) -> Self:
        """Return a copy that caches version listings across loads. The caller must be the only writer of tagged loads."""
        return replace(self, listings={})

    def dataset(self, name: str) -> Dataset:
        """Return the named dataset, which may not exist yet."""
        return Dataset(self.spark, self.folder(name), listings=self.listings)

    def section(self, name: str) -> Self:
        """Return a nested store, such as ``quarantine``."""
        return replace(self, root=self.folder(name))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite the named table and return a DataFrame backed by the saved files."""
        return self.dataset(name).replace(df)

    def save_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Save several tables concurrently."""
        save_tasks = [partial(self.save, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, save_tasks)))

    def load(self, name: str) -> DataFrame:
        """Read the named table."""
        return self.dataset(name).read()

    def folder(self, name: str) -> str:
        """Return the path for a name. Names may come from data, so they are URL-encoded to prevent path traversal."""
        if not name.strip("."):
            raise ValueError(f"Not a dataset name: {name!r}")
        return f"{self.root}/{quote(name, safe='')}"

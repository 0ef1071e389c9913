"""Versioned storage with atomic commits on plain files.

A store is a folder of related datasets::

    <root>/<dataset>/batch=<version>-<random>/part-*    immutable data files written by Spark
    <root>/_versions/<version>.json                     manifest of the batches visible to readers

A transaction writes new batch folders and then one manifest. Nothing is visible to readers until
the manifest exists, so a job can safely fail at any point. Append cost scales with the batch size,
not the table size, and every earlier version stays readable. Version numbers are contiguous, so
the latest is found without a directory listing; the small manifest files must never be deleted.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.operators.joins import anti_join
from wayledger.operators.sizing import range_sort_by_key
from wayledger.session import run_concurrently
from wayledger.storage import files

ROWS = "rows"
VERSIONS = "_versions"
SMALL_BATCH_BYTES = 1 << 30


class NotPublishedError(RuntimeError):
    """Raised when reading a dataset or table that has never been published."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed first. It is safe to retry on the new version."""


@dataclass(frozen=True)
class BatchLayout:
    """File format, partitioning and write options for a dataset's batches."""

    format: str = "parquet"
    partition_by: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def save(self, rows: DataFrame, path: str) -> None:
        rows.write.save(
            path, self.format, partitionBy=self.partition_by, **self.options
        )


@dataclass(frozen=True)
class Version:
    """A snapshot of a store: batch folders and schemas by dataset, plus writer metadata."""

    number: int = 0
    operation: str = ""
    published_at: str = ""
    batches: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=1)

    @classmethod
    def from_json(cls, text: str) -> Version:
        return cls(**json.loads(text))

    def newest(self) -> Version:
        """Return a copy containing only the latest batch of each dataset."""
        return replace(
            self, batches={name: batches[-1:] for name, batches in self.batches.items()}
        )


class Store:
    """A group of datasets published atomically. A single-dataset store names its dataset ``rows``.

    ``keys`` maps a dataset to its lookup column, which compaction uses as the sort key.
    """

    def __init__(
        self, spark: SparkSession, root: str, keys: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self.root = root
        self._keys = keys or {}
        self._last_seen = Version()

    def current(self) -> Version:
        """Return the latest published version, or version 0 if there is none."""
        version = self._last_seen
        number, stride = version.number, 1
        while stride:
            if files.exists(self.spark, self._version_file(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        if number > version.number:
            manifest_json = files.read_text(self.spark, self._version_file(number))
            self._last_seen = version = Version.from_json(manifest_json)
        return version

    def commit(self, version: Version) -> None:
        """Write a version's manifest, raising ``FileExistsError`` if its number is taken."""
        folder, name = self._version_file(version.number).rsplit("/", 1)
        files.create_text(self.spark, folder, name, version.to_json())

    def has_committed(self, version: Version) -> bool:
        path = self._version_file(version.number)
        return files.exists(self.spark, path) and (
            files.read_text(self.spark, path) == version.to_json()
        )

    def _version_file(self, number: int) -> str:
        return f"{self.root}/{VERSIONS}/{number:012d}.json"

    def paths(self, dataset: str, version: Version) -> list[str]:
        if dataset not in version.batches:
            raise NotPublishedError(f"{self.root} has no published {dataset}.")
        return [f"{self.root}/{dataset}/{batch}" for batch in version.batches[dataset]]

    def read(self, dataset: str = ROWS, version: Version | None = None) -> DataFrame:
        """Read a dataset as of ``version`` (default: current), isolated from later commits."""
        return self._live(dataset, version or self.current()).drop("batch")

    def change(self, operation: str) -> Transaction:
        return Transaction(self, operation)

    def publish(self, rows: DataFrame) -> DataFrame:
        """Overwrite the store's content with ``rows`` and return the published data."""
        with self.change("replace") as txn:
            txn.replace({ROWS: rows})
            return self.read(ROWS, txn.publish())

    def insert_new(self, rows: DataFrame, key: str) -> None:
        """Idempotently insert rows whose key is not yet stored. ``rows`` must be unique by key."""
        with self.change("insert") as txn:
            if txn.base.number:
                rows = anti_join(rows, txn.read(), key)
            txn.append({ROWS: rows})
            if not txn.base.number or not txn.written().isEmpty():
                txn.publish()

    def compact(
        self,
        small_bytes: int = SMALL_BATCH_BYTES,
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact small batches into one. Readers see the same rows; large batches are untouched.

        If the ``rows`` dataset holds partial aggregates, ``fold`` merges them during the rewrite.
        """

        def compact_dataset(dataset: str) -> DataFrame:
            df = (
                self._live(dataset, base)
                .filter(F.col("batch").isin(small_versions))
                .drop("batch")
            )
            if dataset in self._keys:
                return range_sort_by_key(df, self._keys[dataset])
            return fold(df) if fold and dataset == ROWS else df

        with self.change("compact") as txn:
            base, sizes = txn.base, Counter()
            for dataset, batches in base.batches.items():
                for batch, path in zip(batches, self.paths(dataset, base)):
                    sizes[_parse_batch_version(batch)] += files.size(self.spark, path)
            small_versions = [
                number for number, size in sizes.items() if size < small_bytes
            ]
            if len(small_versions) < 2:
                return
            large_batches = {
                dataset: [
                    batch
                    for batch in batches
                    if _parse_batch_version(batch) not in small_versions
                ]
                for dataset, batches in base.batches.items()
            }
            txn.start_from(replace(base, batches=large_batches))
            to_compact = [
                name
                for name, batches in base.batches.items()
                if batches != large_batches[name]
            ]
            txn.append({name: compact_dataset(name) for name in to_compact})
            txn.publish()

    def kept_versions(self) -> list[Version]:
        """Return the retained versions, which must stay readable."""
        return [self.current()]

    def unused_folders(self) -> list[str]:
        """List batch folders that no retained version references.

        These include historical batches, orphans from killed jobs and in-progress writes.
        """
        retained_versions = self.kept_versions()
        return [
            f"{self.root}/{dataset}/{batch}"
            for dataset in files.names(self.spark, self.root)
            if not dataset.startswith("_")
            for batch in files.names(self.spark, f"{self.root}/{dataset}")
            if not any(
                batch in version.batches.get(dataset, ())
                for version in retained_versions
            )
        ]

    def layout(self, dataset: str) -> BatchLayout:
        return BatchLayout()

    def arrange(self, dataset: str, rows: DataFrame) -> DataFrame:
        """Prepare rows for writing. Subclasses override this to transform or sort them."""
        return rows

    def _live(self, dataset: str, version: Version) -> DataFrame:
        """Return the rows visible to readers, each with its ``batch`` number."""
        return self._scan(dataset, version)

    def _scan(self, dataset: str, version: Version) -> DataFrame:
        paths = self.paths(dataset, version)
        df = self.spark.read.load(
            paths,
            format=self.layout(dataset).format,
            schema=f"{version.schemas[dataset]}, batch string",
            basePath=f"{self.root}/{dataset}",
        )
        return df.withColumn("batch", F.expr("int(substring_index(batch, '-', 1))"))


def _parse_batch_version(batch: str) -> int:
    """Extract the version number from a batch folder name."""
    return int(batch.removeprefix("batch=").partition("-")[0])


class Transaction:
    """Staged writes for the next version of a store.

    Exiting the ``with`` block without publishing rolls back by deleting the staged folders.
    """

    def __init__(self, store: Store, operation: str) -> None:
        self._store = store
        self._unpublished: list[files.ManagedFolder] = []
        self.base = store.current()
        self._draft = replace(
            self.base, number=self.base.number + 1, operation=operation
        )

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._unpublished:
            self._unpublished.pop().remove()

    def start_from(self, version: Version) -> None:
        """Reset the pending version's content to that of ``version``."""
        self._draft = replace(
            version, number=self._draft.number, operation=self._draft.operation
        )

    def append(self, datasets: Mapping[str, DataFrame]) -> None:
        """Append a new batch to each dataset. The writes run concurrently."""
        store, write_tasks = self._store, []
        batches = dict(self._draft.batches)
        schemas = dict(self._draft.schemas)
        for name, input_df in datasets.items():
            prepared_df = store.arrange(name, input_df)
            prefix = f"batch={self._draft.number:06d}"
            folder = files.ManagedFolder(store.spark, f"{store.root}/{name}", prefix)
            self._unpublished.append(folder)
            write_tasks.append(
                partial(store.layout(name).save, prepared_df, folder.path)
            )
            batches[name] = [*batches.get(name, ()), folder.name]
            schemas[name] = prepared_df.schema.toNullable().toDDL()
        run_concurrently(store.spark, write_tasks)
        self._draft = replace(self._draft, batches=batches, schemas=schemas)

    def replace(self, datasets: Mapping[str, DataFrame]) -> None:
        """Overwrite the given datasets with new batches."""
        retained = {
            name: batches
            for name, batches in self._draft.batches.items()
            if name not in datasets
        }
        self._draft = replace(self._draft, batches=retained)
        self.append(datasets)

    def read(self, dataset: str = ROWS) -> DataFrame:
        """Read a dataset, including this transaction's uncommitted writes."""
        return self._store.read(dataset, self._draft)

    def written(self, dataset: str = ROWS) -> DataFrame:
        """Read the dataset's latest batch back from storage."""
        return self._store.read(dataset, self._draft.newest())

    def publish(self, **notes: Any) -> Version:
        """Commit the transaction. ``notes`` carry over to later versions until overwritten."""
        version = replace(
            self._draft,
            published_at=datetime.now(UTC).isoformat(),
            notes={**self._draft.notes, **notes},
        )
        staged_folders, self._unpublished = self._unpublished, []
        store = self._store
        try:
            store.commit(version)
        except BaseException as error:
            # Only delete the staged data once it is certain that no manifest references it.
            if not store.has_committed(version):
                self._unpublished = staged_folders
            if isinstance(error, FileExistsError):
                raise ConcurrentWriteError(
                    f"Another writer has changed {store.root}."
                ) from error
            raise
        return version

"""The published ``booking_analytics`` table and its backups.

The table's ``location`` contains only its current Parquet files, so any engine can read it by
path. All metadata and internal data live in a hidden sibling folder::

    curated/booking_analytics/<version>-<random>/part-*     batches of the current version
    curated/_booking_analytics/rows/                        staged and historical batches
    curated/_booking_analytics/origins/, _versions/, _backups/

Each batch is moved into or out of the location by a single rename, after the version is published.
"""

import re
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayledger.operators.sizing import range_sort_by_key
from wayledger.storage import files
from wayledger.storage.store import ROWS, Transaction, NotPublishedError, Store, Version

ORIGINS = "origins"


class WideTable(Store):
    """A store of bookings (``rows``) and the source record of each, if any (``origins``).

    Rows are sorted by date, so that date or year filters skip most Parquet pages. Origins are
    sorted by booking ID and serve as the table's key index. Published files are immutable, so a
    backup is just a timestamped copy of a version's manifest, regardless of table size.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        parent, name = location.rsplit("/", 1)
        super().__init__(spark, f"{parent}/_{name}")
        self.location = location

    def arrange(self, dataset: str, df: DataFrame) -> DataFrame:
        if dataset == ROWS:
            return df.sortWithinPartitions("booking_date")
        return range_sort_by_key(df, "booking_id")

    def change(self, operation: str) -> Transaction:
        """Begin a transaction, first completing moves left by a job that crashed after commit."""
        txn = super().change(operation)
        self._update_location()
        return txn

    def commit(self, version: Version) -> None:
        super().commit(version)
        self._update_location()

    def paths(self, dataset: str, version: Version) -> list[str]:
        hidden_paths = super().paths(dataset, version)
        visible = self._shown() if dataset == ROWS else set()
        return [
            self._shown_path(batch) if batch in visible else path
            for batch, path in zip(version.batches[dataset], hidden_paths)
        ]

    def require(self) -> Version:
        """Return the current version or raise, for jobs that append but never create the table."""
        version = self.current()
        if not version.number:
            raise NotPublishedError(
                f"{self.location} doesn't exist yet. Run the bootstrap first."
            )
        return version

    def stored_schema(self, version: Version) -> StructType:
        """Return the schema of the Parquet files, rather than the one recorded in the manifest."""
        return self.spark.read.parquet(
            *self.paths(ROWS, version), mergeSchema=True
        ).schema

    def still_holds(self, version_number: Column) -> Column:
        """Return whether all rows of a version remain, i.e. no reload or restore reverted it."""
        notes = self.require().notes
        is_included = version_number >= notes["unbroken_since"]
        for first, last in notes["earlier_spans"]:
            is_included |= version_number.between(first, last)
        return is_included

    def back_up(self, version: Version) -> str:
        """Back up a version and return the backup name, which starts with a UTC timestamp."""
        name = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}-v{version.number}.json"
        files.create_text(self.spark, f"{self.root}/_backups", name, version.to_json())
        return name

    def backups(self) -> list[str]:
        return files.names(self.spark, f"{self.root}/_backups")

    def kept_versions(self) -> list[Version]:
        return [self.current(), *map(self._backed_up, self.backups())]

    def restore(self, backup: str | None = None) -> bool:
        """Restore a backup, by default the last merge's. Return False if there is none."""
        with self.change("restore") as txn:
            backup = backup or txn.base.notes.get("backup")
            if backup is None:
                return False
            backup_version = self._backed_up(backup)
            txn.start_from(backup_version)
            last_span = [backup_version.notes["unbroken_since"], backup_version.number]
            txn.publish(
                backup=backup,
                # The count verifies that the backup's files still exist before they are published.
                rows=txn.read().count(),
                unbroken_since=txn.base.number + 1,
                earlier_spans=[*backup_version.notes["earlier_spans"], last_span],
            )
            return True

    def _backed_up(self, backup: str) -> Version:
        return Version.from_json(
            files.read_text(self.spark, f"{self.root}/_backups/{backup}")
        )

    def _scan(self, dataset: str, version: Version) -> DataFrame:
        df = self.spark.read.schema(version.schemas[dataset]).parquet(
            *self.paths(dataset, version)
        )
        batch_number = F.regexp_extract(
            "_metadata.file_path", r"([0-9]+)-[0-9a-f]+/[^/]+\z", 1
        )
        return df.withColumn("batch", batch_number.cast("int"))

    def _shown(self) -> set[str]:
        names = files.names(self.spark, self.location)
        return {
            f"batch={name}"
            for name in names
            if re.fullmatch(r"[0-9]+-[0-9a-f]{32}", name)
        }

    def _shown_path(self, batch: str) -> str:
        """Return a batch's path in the table location.

        The ``batch=`` prefix is dropped because other engines would infer a partition column.
        """
        return f"{self.location}/{batch.removeprefix('batch=')}"

    def _update_location(self) -> None:
        """Sync the table location with the current version.

        Stale batches are moved out, newest first, before missing ones are moved in, so readers
        never see duplicate bookings. The location is listed before the version is read, so a batch
        from a newer version is never mistaken for a stale one.
        """
        while (visible := self._shown()) != (
            expected := set(self.current().batches.get(ROWS, ()))
        ):
            for batch in sorted(visible - expected, reverse=True):
                files.move(
                    self.spark, self._shown_path(batch), f"{self.root}/{ROWS}/{batch}"
                )
            for batch in sorted(expected - visible):
                files.move(
                    self.spark, f"{self.root}/{ROWS}/{batch}", self._shown_path(batch)
                )
            if self._shown() == visible:
                raise OSError(
                    f"{self.location} holds folders that also lie in {self.root}."
                )


def read_location(spark: SparkSession, location: str) -> DataFrame:
    """Read all Parquet files under ``location``, as an external reader of the table would."""
    return spark.read.parquet(location, recursiveFileLookup=True)

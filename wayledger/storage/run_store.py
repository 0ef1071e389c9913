"""Storage for document pipeline output, keyed by run.

A folder per run would produce billions of small files. Runs are instead written in batches, and
the ``runs`` dataset (one row per run) maps each run to its batch. Rewriting a run adds a tombstone
to ``superseded``, which hides all its earlier rows without rewriting any files.
"""

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.operators.joins import filter_by_keys
from wayledger.operators.sizing import fits_one_split
from wayledger.sources.schemas import Schema
from wayledger.storage.store import BatchLayout, Store, Version

RUNS = "runs"
_SUPERSEDED = "superseded"

RUNS_PER_SHARD = 20_000
_MAX_SHARD_DIGITS = 3
_MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class RunStore(Store):
    """A store whose datasets all have a ``run_id`` column and are overwritten per run.

    Datasets in ``json_schemas`` are stored as JSON Lines with that schema; the rest use Parquet.
    JSON has no data skipping, so large batches are partitioned by ``shard``, a hash of ``run_id``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        json_schemas: Mapping[str, Schema] | None = None,
        json_compression: str = "none",
        runs_per_shard: int = RUNS_PER_SHARD,
    ) -> None:
        super().__init__(spark, root, keys={RUNS: "run_id"})
        self._json_schemas = json_schemas or {}
        self._json_options = {
            "compression": json_compression,
            "timestampFormat": _MICROSECOND_TIMESTAMP_FORMAT,
        }
        self._runs_per_shard = runs_per_shard

    def put(self, runs_df: DataFrame, **outputs: DataFrame) -> Version:
        """Publish the outputs of the given runs, replacing all their previous output.

        Returns a version containing only the new batch, to pass to ``read``.
        """
        datasets = {RUNS: runs_df, **outputs}
        with self.change("put") as txn:
            tombstones = {}
            if txn.base.number:
                existing_df = filter_by_keys(
                    self._live(RUNS, txn.base), runs_df, "run_id"
                )
                if not existing_df.isEmpty():
                    tombstones[_SUPERSEDED] = existing_df.selectExpr(
                        "run_id", "batch AS stale_batch"
                    )
            txn.append({**datasets, **tombstones})
            version = txn.publish()
        new_batches = {name: version.batches[name][-1:] for name in datasets}
        return Version(batches=new_batches, schemas=version.schemas)

    def read(self, dataset: str = RUNS, version: Version | None = None) -> DataFrame:
        return super().read(dataset, version)

    def read_run(self, dataset: str, run_id: str) -> DataFrame:
        """Read one run's rows, pruning the scan to the batch and shard that contain them."""
        version = self.current()
        run_filter = F.col("run_id") == run_id
        entry = self._live(RUNS, version).filter(run_filter).select("batch").first()
        df = self._scan(dataset, version).filter(
            F.col("batch") == (entry and entry.batch)
        )
        if dataset in self._json_schemas:
            full_shard_key = "h" + hashlib.sha256(run_id.encode()).hexdigest()
            df = df.filter(F.lit(full_shard_key).startswith(F.col("shard")))
        return df.filter(run_filter).drop("batch", "shard")

    def layout(self, dataset: str) -> BatchLayout:
        if dataset in self._json_schemas:
            return BatchLayout("json", "shard", self._json_options)
        return super().layout(dataset)

    def arrange(self, dataset: str, df: DataFrame) -> DataFrame:
        """Cast a JSON dataset to its schema and add a shard key sized to the number of runs."""
        if dataset not in self._json_schemas:
            return df
        # Catalyst overestimates the size of a small subset of a large table, so count the runs.
        num_runs = (
            0
            if fits_one_split(df)
            else df.agg(F.approx_count_distinct("run_id")).first()[0]
        )
        digits = sum(
            num_runs > self._runs_per_shard * 16**level
            for level in range(_MAX_SHARD_DIGITS)
        )
        sharded_df = df.selectExpr(
            *[
                f"CAST({name} AS {dtype})"
                for name, dtype in self._json_schemas[dataset].items()
            ],
            f"concat('h', left(sha2(run_id, 256), {digits})) AS shard",
        )
        return sharded_df.hint("rebalance", "shard") if digits else sharded_df

    def _live(self, dataset: str, version: Version) -> DataFrame:
        df = self._scan(dataset, version).drop("shard")
        if dataset == _SUPERSEDED or _SUPERSEDED not in version.batches:
            return df
        stale_df = self._scan(_SUPERSEDED, version).selectExpr(
            "run_id", "stale_batch AS batch"
        )
        return df.join(stale_df, ["run_id", "batch"], "left_anti").select(*df.columns)

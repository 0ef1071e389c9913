"""Test that a large key index is written in parallel, even when its compressed size is small."""

from itertools import pairwise

import pyarrow.parquet as pq

from tests.samples import booking
from tests.support import LARGE_TABLE_SETTINGS, write_tables
from wayledger.plans.bootstrap import bootstrap_scratch_lake
from wayledger.session import settings
from wayledger.storage.wide_table import ORIGINS


def test_bootstrap_writes_sorted_range_partitioned_key_index(spark, tmp_path):
    ids = [f"B{number:09d}" for number in range(20_000)]
    folder = write_tables(tmp_path, {"bookings": map(booking, ids)})
    with settings(
        spark, LARGE_TABLE_SETTINGS | {"spark.sql.files.maxPartitionBytes": "256k"}
    ):
        index_df = bootstrap_scratch_lake(spark, folder).bookings.read(ORIGINS)
    ids_per_file = sorted(
        pq.ParquetFile(path).read()["booking_id"].to_pylist()
        for path in index_df.inputFiles()
    )
    assert max(map(len, ids_per_file)) < len(ids) / 2
    assert all(left[-1] < right[0] for left, right in pairwise(ids_per_file))
    assert sum(ids_per_file, []) == ids

"""The SQL guard and its reports as queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from wayledger.operators.sizing import repartition_if_small
from wayledger.plans.bootstrap import bootstrap_scratch_lake
from wayledger.sources.tables import read_table
from wayledger.storage.lake import Lake


def _read_query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "query_log"), "query_id")

"""Production settings for corpus preparation, and helpers that apply them to the operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.llm import mixing, packing
from wayledger.llm.tokenizing import Encoding
from wayledger.llm.toxicity import ToxicityModel, fit_toxicity

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 1024
TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_encoding(spark: SparkSession, tokenizer_dir: str | None = None) -> Encoding:
    """Load the tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` env variable."""
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Encoding.from_file(
        spark, os.path.join(resolved_dir, TOKENIZER_FILE), EOS_TOKEN_ID
    )


def in_fold(id_col: str, fold: int, num_folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``num_folds`` equals ``fold``. False for null ids."""
    return (
        F.crc32(F.col(id_col).cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def is_toxicity_holdout(id_col: str = "doc_id") -> Column:
    return in_fold(id_col, 1, 3)


def is_language_holdout(id_col: str = "doc_id") -> Column:
    return in_fold(id_col, 2, 7)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on two thirds of the labels, holding out the rest for evaluation."""
    return fit_toxicity(docs, labels.filter(~is_toxicity_holdout()))


def mix_corpus(docs: DataFrame, size: Column) -> DataFrame:
    weights = mixing.assign_round_robin_weights(*SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, size, weights, max_repeats=MAX_REPEATS)


def pieces(docs: DataFrame) -> DataFrame:
    """Split documents into chunks for packing, adding a checksum of the token ids as ``ids_crc32``."""
    chunks = packing.split_into_chunks(
        docs, load_encoding(docs.sparkSession), SEQUENCE_LENGTH
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))

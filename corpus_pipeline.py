"""Preprocess raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. All stages except the last preserve the ``documents`` schema.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wayledger.llm import recipe
from wayledger.llm.frames import write_checkpoint
from wayledger.llm.mixing import explode_copies, word_count
from wayledger.llm.near_duplicates import drop_near_duplicates
from wayledger.llm.packing import pack_chunks
from wayledger.llm.personal_data import redact_personal_data
from wayledger.session import build_session


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the ``labels`` table and drop the documents it flags as toxic."""
    model = recipe.train_toxicity_model(
        docs, recipe.read_corpus_table(spark, sf_dir, "labels")
    )
    return model.drop_toxic(docs, recipe.TOXICITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ``doc_id`` in each cluster."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace plain and obfuscated PII with placeholder tags. No documents are dropped."""
    return redact_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled rows share the same ``doc_id``."""
    return explode_copies(recipe.mix_corpus(docs, word_count()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ``ids``, ``sequence_id`` and sequence ``offset``."""
    return pack_chunks(recipe.pieces(docs), recipe.SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate),
    ("pii", redact),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = recipe.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_checkpoint(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="directory with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()

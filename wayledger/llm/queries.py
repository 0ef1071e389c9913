"""Queries that run each corpus operator on a full table with production settings and report per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.llm import neighbours, recipe
from wayledger.llm.host_rules import apply_host_rules
from wayledger.llm.language_model import fit_language_model, score_documents
from wayledger.llm.mixing import word_count
from wayledger.llm.near_duplicates import find_duplicate_clusters
from wayledger.llm.packing import pack_chunks
from wayledger.llm.personal_data import PII_KINDS, find_personal_data
from wayledger.llm.recipe import read_corpus_table
from wayledger.llm.repeated_substrings import remove_repeated_substrings
from wayledger.llm.token_store import read_store, write_store
from wayledger.operators.sizing import repartition_if_small
from wayledger.storage.scratch import create_scratch_folder

NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50
TARGET_RECALL = 0.98


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks = recipe.pieces(read_corpus_table(spark, data_dir, "documents"))
    return pack_chunks(chunks.drop("ids"), recipe.SEQUENCE_LENGTH)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to a token store, read it back, and return a summary per document."""
    store_path = create_scratch_folder(spark, "tokens").path
    write_store(
        read_corpus_table(spark, data_dir, "documents"),
        store_path,
        recipe.load_encoding(spark),
    )
    return (
        read_store(spark, store_path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5 nearest neighbours of every 50th vector, probing enough lists for the target recall."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(embeddings)
    num_probes = neighbours.probes_for_recall(index, NUM_NEIGHBOURS, TARGET_RECALL)
    query_vectors = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.search(index, query_vectors, NUM_NEIGHBOURS, num_probes).drop(
        "probe"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = recipe.train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return model.score(docs).select(
        "row.doc_id",
        recipe.is_toxicity_holdout("row.doc_id").alias("held_out"),
        "score",
        (F.col("score") >= recipe.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document adds to the mix, with its source's size and target."""
    docs = repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
    doc_sizes = docs.select("doc_id", "source", word_count().alias("size"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return recipe.mix_corpus(doc_sizes, F.col("size")).select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "row.source",
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a language model trained on 6/7 of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~recipe.is_language_holdout()))
    return score_documents(model, docs).select(
        "doc_id",
        recipe.is_language_holdout().alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.totals[0].occurrences).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and filter results per document, using ``source`` as the host."""
    evaluated_docs = apply_host_rules(
        read_corpus_table(spark, data_dir, "documents"), F.col("source")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_cols = ["base_failed", "kept", "host", "host_failure_rate", "host_rejected"]
    return evaluated_docs.select("doc_id", *metric_cols, *result_cols)


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus and return a summary per document."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts by kind and a digest of the ``plain`` spans."""
    plain_spans = F.filter("spans", lambda span: span["plain"])

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    def count_plain_spans(kind: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the representative."""
    clusters = find_duplicate_clusters(read_corpus_table(spark, data_dir, "documents"))
    return clusters.selectExpr("doc_id", "class_id", "doc_id = class_id AS kept")

"""Test the pipeline end to end on a synthetic corpus with known toxicity, duplicates and PII."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import replace_random_words, generate_text, write_corpus
from tests.support import collect_dicts
from wayledger.llm.frames import write_checkpoint


def test_each_stage_produces_expected_output(spark, tmp_path, plain_ids):
    clean = {n: generate_text(n, 120) for n in range(150)}
    clean[7] += " write to jo [at] example [dot] com"
    toxic = {
        200 + n: f"{generate_text(-n - 1, 60)} you graxen graxel graxu"
        for n in range(40)
    }
    duplicates = {
        300 + n: replace_random_words(clean[n % 3], n, n % 2) for n in range(20)
    }
    texts = clean | toxic | duplicates
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (n, t, "xx", "z" if n < 10 else "a", len(t)) for n, t in texts.items()
        ],
        labels=[(n, int(n in toxic)) for n in texts],
    )

    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    stage_outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = write_checkpoint(stage(spark, docs, corpus_dir))
        stage_outputs[name] = collect_dicts(docs)

    def get_doc_ids(stage_name: str) -> list[int]:
        return sorted(row["doc_id"] for row in stage_outputs[stage_name])

    assert get_doc_ids("toxicity") == [*clean, *duplicates]
    assert get_doc_ids("near_dedup") == get_doc_ids("pii") == list(clean)
    assert [
        row["text"][-16:] for row in stage_outputs["mixing"] if row["doc_id"] == 7
    ] == ["write to [EMAIL]"] * 3
    packed_ids = np.frombuffer(
        b"".join(row["ids"] for row in stage_outputs["packing"]), "<u4"
    )
    assert sorted(packed_ids) == sorted(
        i for row in stage_outputs["mixing"] for i in plain_ids(row["text"])
    )


@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus"])
def test_pipeline_handles_edge_case_and_empty_corpora(spark, request, corpus):
    result = corpus_pipeline.run(spark, request.getfixturevalue(corpus))
    assert result.filter("offset + length > 1024").isEmpty()
    assert result.isEmpty() == (corpus == "empty_corpus")

import os
from collections.abc import Callable, Iterator

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus
from tests.support import LARGE_TABLE_SETTINGS
from wayledger.llm import frames, recipe
from wayledger.llm.tokenizing import Encoding
from wayledger.session import settings


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    sources = ["b", None, "a", "é"]
    documents = [
        (3 * n - 6, text, None, sources[n % 4])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    labels = [(row[0], [0, 1, None][n % 3]) for n, row in enumerate(documents)]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), documents=documents, labels=labels
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def generated_corpus(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(params=["generated_corpus", "odd_corpus", "empty_corpus"])
def any_corpus(request, spark, monkeypatch) -> Iterator[str]:
    """Parametrize a test over all corpora, forcing large-table code paths for the edge-case one."""
    if simulate_large := request.param == "odd_corpus":
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
    with settings(spark, LARGE_TABLE_SETTINGS if simulate_large else {}):
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def encoding(spark) -> Encoding:
    return recipe.load_encoding(spark)


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str | None], list[int]]:
    """Return a function that computes expected token IDs by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]

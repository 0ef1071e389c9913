"""Fuzz tests checking that the Spark and reference implementations agree on random inputs."""

import random

import pytest

from tests import test_document_queries as documents
from tests.samples import block, document, statement
from tests.support import write_tables

SQL_FRAGMENTS = [
    *"select with from join as limit offset drop set replace extract recursive 7 999 x a.b".split(),
    *["FROM booking_analytics"] * 4,
    *"' '' \" -- /* */ / * - ; , ( ) \\".split(),
    "\n",
]
BLOCK_TYPES = [
    "TABLE",
    "CELL",
    "CELL",
    "CELL",
    "WORD",
    "WORD",
    "SELECTION_ELEMENT",
    "LINE",
]


def generate_random_sql(rng: random.Random) -> str:
    fragments = [
        rng.choice(["SELECT", "with", ""]),
        *rng.choices(SQL_FRAGMENTS, k=rng.randrange(9)),
    ]
    return "".join(
        fragment + rng.choice(["", " ", " ", " ", "\t"]) for fragment in fragments
    )


def generate_random_blocks(rng: random.Random) -> list[dict]:
    num_blocks = rng.choice([3, 12, 60])
    ids = [None, *map(str, range(num_blocks))]
    return [
        block(
            rng.choice(ids),
            rng.choice(BLOCK_TYPES),
            *rng.choices(ids, k=rng.randrange(9)),
            text=rng.choice([None, "", "a", " b"]),
            row_index=rng.choice([None, -1, 1, 1, 2, 3]),
            column_index=rng.choice([0, 1, 2, 3]),
            selection_status=rng.choice([None, "SELECTED"]),
        )
        for _ in range(num_blocks)
    ]


@pytest.fixture(scope="module")
def jumbled_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(11)
    tables = {
        "query_log": [statement(n, generate_random_sql(rng)) for n in range(20_000)],
        "ocr_documents": [
            document(str(n), generate_random_blocks(rng)) for n in range(500)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("jumbled"), tables)


@pytest.mark.parametrize(
    "check",
    [
        documents.test_extract_document_tables,
        documents.test_document_table_cells,
        documents.test_land_ocr_responses,
        documents.test_dangling_block_references,
    ],
)
def test_ocr_queries_match_reference_on_random_blocks(spark, jumbled_dir, check):
    check(spark, jumbled_dir)

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMAS, generate_documents


def _write_tables(folder, tables: dict[str, list[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return _write_tables(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    """Write a synthetic corpus with edge-case texts, plus a duplicate row and an all-null row in every table."""
    documents, labels = generate_documents(600)
    documents += [
        (1000 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    tables = {
        "documents": [*documents, documents[1], (None,) * 5],
        "labels": [*labels, labels[1], (None, None), (1001, None), (5000, 1)],
        "embeddings": [
            (0, [1, 0]),
            (0, [1, 0]),
            (1, [1, 0.1]),
            (50, None),
            (100, [0, 0]),
            (None, None),
        ],
        "pages": [(n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
        + [(None,) * 3] * 2,
    }
    return _write_tables(tmp_path_factory.mktemp("odd-corpus"), tables)

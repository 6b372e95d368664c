from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cloakroom.llm.corpus import TABLE_SCHEMAS

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = "id key kept group payload digest size row rest page _site _lines _route quota copy ids score a.`b".split()


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def documents(frame) -> Callable[..., DataFrame]:
    """Return a factory that builds documents from (id, text) or (id, text, source) tuples.

    The result always includes the columns in `CONFLICTING_COLUMN_NAMES`.
    """

    def create_docs(rows) -> DataFrame:
        docs = frame("doc_id bigint, text string, source string", list(rows))
        return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})

    return create_docs


@pytest.fixture(scope="session")
def empty_corpus(frame, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name, schema in TABLE_SCHEMAS.items():
        frame(schema, []).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)

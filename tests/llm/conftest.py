"""Edge-case and empty corpus fixtures used to test every operator."""

from __future__ import annotations

import pytest

from tests.llm.corpora import make_edge_case_rows
from wayline.execution import create_local_df
from wayline.llm.plans import DOCUMENT_SCHEMA
from wayline.storage import materialize


@pytest.fixture(scope="session")
def odd_docs(spark):
    return materialize(
        create_local_df(spark, make_edge_case_rows(), DOCUMENT_SCHEMA).coalesce(2),
        "odd-documents",
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_local_df(spark, [], DOCUMENT_SCHEMA)

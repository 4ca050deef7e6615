"""Fixtures for the corpus operators."""

import os

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from eventlake.llm.corpus import materialize
from eventlake.llm.tokens import DEFAULT_TOKENIZER, EOS_TOKEN_ID, DocumentEncoder
from tests.llm.corpora import create_edge_case_documents_df, create_documents_df


@pytest.fixture(scope="session")
def awkward(spark) -> DataFrame:
    return materialize(create_edge_case_documents_df(spark))


@pytest.fixture(scope="session")
def no_documents(spark) -> DataFrame:
    return create_documents_df(spark, {})


@pytest.fixture(scope="session")
def encoder(spark) -> DocumentEncoder:
    return DocumentEncoder(spark)


@pytest.fixture(scope="session")
def plain_ids():
    """A reference encoder that calls the tokenizer directly and appends the EOS token id."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]

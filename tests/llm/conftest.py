import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts(spark):
    """Builds (doc_id, text, lang, source, n_chars) rows from texts, numbered from 1."""
    def build(*rows):
        return spark.createDataFrame([(n, t, None, None, None) for n, t in enumerate(rows, 1)],
                                     "doc_id long, text string, lang string, source string, n_chars long")
    return build

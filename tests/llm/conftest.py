import os
from pathlib import Path

import pytest

from marketlens.llm.queries import read_table


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def corpus(spark, sample):
    """Return a function that reads a sample corpus table by name."""
    return lambda table_name: read_table(spark, sample.folder, table_name)

import os

import pytest
from tokenizers import Tokenizer

from doselens.llm.vocabulary import DEFAULT_VOCABULARY_FILE, Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
    )

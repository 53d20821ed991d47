import os

import pytest
import sentencepiece

from sampletrail.llm.tokenization import MODEL_FILE, load_default_model


@pytest.fixture(scope="session")
def model():
    return load_default_model()


@pytest.fixture(scope="session")
def library():
    """Return a reference SentencePiece tokenizer with the same vocabulary as ``model``."""
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    )

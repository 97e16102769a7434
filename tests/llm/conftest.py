import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from adtally.llm.tokens import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes texts to reference token IDs with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    return lambda texts: [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]

"""Public tokenizer vocabularies, which are read on the driver and sent to the executors."""

import base64
import os

from boxframe.sources.storage import open_file

ENGLISH_VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
MULTILINGUAL_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_pieces(path: str | None, default_name: str) -> list[bytes]:
    """Read the tokens of a tiktoken rank file in rank order. Defaults to ``default_name`` in ``TOKENIZER_DIR``."""
    if not path:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Name a vocabulary file, or set TOKENIZER_DIR to a folder that holds {default_name}"
            )
        path = f"{os.environ['TOKENIZER_DIR']}/{default_name}"
    with open_file(path) as stream:
        tokens_by_rank = {
            int(rank): base64.b64decode(token)
            for token, rank in map(bytes.split, stream.read().splitlines())
        }
    return [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]

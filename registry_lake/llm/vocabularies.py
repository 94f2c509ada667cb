"""File locations of public tokenizers and the storage format for token ids."""

import os
from pathlib import Path

import numpy as np

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
SCORED_PIECES = "piece_bpe_32k.model"

# An ``ids`` column is binary and holds a packed array of this dtype.
ID_TYPE = np.dtype("<u4")


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``.

    Vocabularies are read on the driver and shipped with the tasks, so executors do not need a copy
    of the folder.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name)

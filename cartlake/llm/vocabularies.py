"""Tokenizer files, read on the driver and shipped to the executors with the job."""

import os
from pathlib import Path

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
MAX_FILE_BYTES = 64 << 20


def read_vocabulary(file: str) -> bytes:
    """Read a tokenizer file as bytes. Relative paths are resolved against `$TOKENIZER_DIR`."""
    path = Path(os.environ.get("TOKENIZER_DIR", ""), file)
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be sent to every executor")
    return path.read_bytes()

"""Helpers to locate and read pretrained tokenizer files. Files are read on the driver."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Vocabularies are broadcast to every worker, so their size is capped.
MAX_FILE_BYTES = 64 * 2**20


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(folder, name)


def read_vocabulary(path: Path | str) -> bytes:
    """Read a vocabulary file, raising ``ValueError`` if it is too large to broadcast."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    return Path(path).read_bytes()

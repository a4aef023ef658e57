"""Loading of pretrained tokenizer files."""

import os
from pathlib import Path

from tillcast.errors import InputError, MissingDataError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# The file contents are shipped to every executor, so executors do not need a local copy.
MAX_FILE_BYTES = 64 << 20


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file. A bare filename is resolved against ``TOKENIZER_DIR``, if set."""
    file = Path(
        path
        if os.path.dirname(path)
        else os.path.join(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
    )
    if not file.is_file():
        raise MissingDataError(
            f"Not found: tokenizer ({file}). Give its path, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    if file.stat().st_size > MAX_FILE_BYTES:
        raise InputError(
            f"{file} is larger than {MAX_FILE_BYTES} bytes, which no tokenizer should be"
        )
    return file.read_bytes()

"""Loading of public tokenizer vocabulary files, which are read once on the driver and sent to the tasks."""

from __future__ import annotations

import os
from pathlib import Path

from matchspark.errors import InputError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_vocabulary(path: str) -> str:
    """Return the contents of a vocabulary file. Relative paths are resolved against ``TOKENIZER_DIR``.

    Raises:
        InputError: If the file does not exist.
    """
    resolved_path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
    if not resolved_path.is_file():
        raise InputError(
            f"No vocabulary found at {resolved_path}. Give its full path or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return resolved_path.read_text(encoding="utf-8")

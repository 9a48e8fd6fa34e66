"""Locate and read tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read a local tokenizer file, by default ``$TOKENIZER_DIR/<default_name>``. Executors receive it by broadcast."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()

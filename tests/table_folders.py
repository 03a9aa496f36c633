"""Where the test tables lie."""

from __future__ import annotations

import os


def data_dir(scale: str) -> str:
    """The folder of one scale of the test tables, under TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)

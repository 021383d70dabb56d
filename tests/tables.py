"""Where the tables that tests read lie."""

import os


def folder(name: str) -> str:
    """The table folder ``name`` under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)

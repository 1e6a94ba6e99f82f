"""Fault injection that fails a job just before it commits a write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tillbook.support.files import Folder


@contextmanager
def stopped_before_commit(table: str, version: int) -> Iterator[None]:
    """Fail the commit of ``version`` after its data is written, and assert that the block raises."""
    original_create_text = Folder.create_text

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        if (
            folder.path.endswith(f"/{table}/commits")
            and int(name.removesuffix(".json")) == version
        ):
            raise RuntimeError("stopped for the test")
        original_create_text(folder, name, text)

    with patch.object(Folder, "create_text", create_text_or_fail):
        with pytest.raises(Exception, match="stopped for the test"):
            yield

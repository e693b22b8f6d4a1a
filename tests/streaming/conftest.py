from itertools import count

import pytest

from tests.support import FileStreamInput


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a factory that creates a ``FileStreamInput`` for a given schema."""
    counter = count()
    return lambda schema: FileStreamInput(
        spark, tmp_path / f"inbox-{next(counter)}", schema
    )

"""Helpers for testing large-scale job behavior with small datasets."""

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import DataFrame

from eventlake import runtime
from eventlake.operators import skew


@contextmanager
def as_if_large() -> Iterator[None]:
    """Lower the broadcast and skew thresholds so that small inputs exercise the large-data code paths."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(skew, "ROWS_PER_PART", 4)
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including the details of each operator."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()

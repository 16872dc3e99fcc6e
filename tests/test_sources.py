"""Readers, writers and staging: round trips keep values, NULLs and partitions."""

from __future__ import annotations

import datetime as dt

import pytest

from portstar.operators.tables import spec
from portstar.sources import (
    schemas,
)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_staging_specs_cover_clean_columns():
    assert spec("staging_immigration").columns == schemas.STAGING_ARRIVAL_COLUMNS

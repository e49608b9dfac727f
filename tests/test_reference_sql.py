"""Every job with reference SQL gives the rows of that SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from ambientlens.catalog import job
from ambientlens.plans.reference_sql import names, reference_sql
from conftest import sf_dir
from oracle import assert_same_rows

LOCATIONS = ["sf0.001", "odd"]


@pytest.mark.parametrize("location", LOCATIONS)
@pytest.mark.parametrize("name", names())
def test_matches_reference_sql(spark, name, location):
    folder = sf_dir(location)
    assert_same_rows(job(name)(spark, folder), folder, reference_sql(name))

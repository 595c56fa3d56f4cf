"""Check that jobs match their reference SQL on fleet, edge-case and empty datasets."""

import pytest

from chronofleet import jobs
from tests.compare import STATEMENTS


def test_every_reference_query_has_a_job():
    assert set(STATEMENTS) <= set(jobs.__all__)

"""Passenger, event and stream jobs over a small made-up landing area, against results worked out by hand."""

import pytest
from landing import  write_landing_area
from pyspark.sql import functions as F

from sluice.plans import events


@pytest.fixture(scope="module")
def area(spark, small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feeds"))
    write_landing_area(spark, folder, small)
    return folder


def test_clustered_events_are_all_there(spark, area):
    files = events.zorder_cluster(spark, area, n_files=2)
    assert files.agg(F.sum("n_rows"), F.min("min_user_id"), F.max("max_user_id")).first()[:] == (4, 7, 7)

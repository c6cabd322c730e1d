"""File streams where the work area is given as a URI, as on a cluster: they take every line."""

import pytest

from landing import write_landing_area
from sluice.plans import passengers


@pytest.fixture(scope="module")
def landed(spark, small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    write_landing_area(spark, folder, small)
    return folder


@pytest.fixture(autouse=True)
def uri_area(monkeypatch, tmp_path):
    monkeypatch.setattr("sluice.session.work_root", lambda spark: f"file://{tmp_path}")


def test_refreshed_table_has_every_passenger(spark, landed):
    assert passengers.passengers_streaming_table_refresh(spark, landed).count() == 4


def test_silver_passengers_are_all_there(spark, landed):
    assert passengers.passengers_bronze_to_silver(spark, landed).count() == 4


def test_rescued_notes_are_promoted(spark, landed):
    notes = passengers.passengers_rescue_promote_extranote(spark, landed).select("ExtraNote").collect()
    assert sorted(str(r[0]) for r in notes) == ["None", "None", "None", "hello"]

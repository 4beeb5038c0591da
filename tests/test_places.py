import os

import pytest

from sporeline.operators import curate, places
from sporeline.sources.tables import read_table
from tests.conftest import assert_same, duck_views


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_local_species_equal_sql(spark, data_root, name):
    folder = os.path.join(data_root, name)
    clean = curate.filter_observations(read_table(spark, folder, "occurrence"))
    assert_same(places.suggest_local_species(clean), duck_views(folder), places.LOCAL_SPECIES_SQL)


def test_neighbours_meet_at_the_date_line_and_the_turn_of_the_year(spark):
    rows = [("90", "180", "12", "Amanita muscaria"), ("88.5", "179.99", "1", "Boletus edulis"),
            ("89.2", "-179.5", "01", "Boletus edulis"), ("-90", "0", "6", "Russula emetica"),
            ("91", "0", "6", "too far north"), ("x", "0", "6", "no number"), ("NaN", "0", "6", "no number"), ("1", "1", "13", "no month")]
    seen = spark.createDataFrame(rows, "decimalLatitude string, decimalLongitude string, month string, species string")
    found = {(r.lat_cell, r.lon_cell, r.month, r["rank"]): (r.species, r.n_records) for r in places.suggest_local_species(seen).collect()}
    assert {key[:2] for key in found} == {(89, -180), (88, 179), (-90, 0)}
    assert found[89, -180, 12, 1] == found[88, 179, 1, 1] == ("Boletus edulis", 2)
    assert found[89, -180, 1, 2] == found[88, 179, 11, 1] == ("Amanita muscaria", 1)
    assert {m for lat, _, m, _ in found if lat == -90} == {5, 6, 7}

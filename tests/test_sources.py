import os

from pyspark.sql import functions as F

from sporeline.functions.pixels import encode_png
from sporeline.sources.manifest_tsv import scan_image_folder
from sporeline.sources.tables import read_export_tsv
from tests.conftest import rows_of


def test_export_tsv_tokens_and_quotes(spark, tmp_path):
    # made-up export lines: a Namibia country code, a doubled quote, edge spaces, an empty cell
    text = "gbifID\tcountryCode\tstateProvince\n1\tNA\t\"Cape \"\"Point\"\"\"\n2\t SE \t\n3\tna\tnull\n"
    path = tmp_path / "occurrence.txt"
    path.write_text(text, encoding="utf-8")
    raw = read_export_tsv(spark, str(path), ["gbifID", "countryCode", "stateProvince"])
    # an empty cell reads as NULL: the empty string is a null token in any case
    assert rows_of(raw) == [("1", "NA", 'Cape "Point"'), ("2", " SE ", None), ("3", "na", "null")]
    mapped = read_export_tsv(spark, str(path), ["gbifID", "countryCode", "stateProvince"], map_tokens=True)
    assert rows_of(mapped) == [("1", None, 'Cape "Point"'), ("2", " SE ", None), ("3", "na", None)]


def test_scan_image_folder(spark, tmp_path):
    import numpy as np
    # made-up image tree with a space in a class name and a hidden file
    for split, cls, name in [("train", "Amanita muscaria", "a.jpg"), ("val", "Boletus", "b.jpg")]:
        folder = tmp_path / split / cls
        folder.mkdir(parents=True)
        (folder / name).write_bytes(encode_png(np.zeros((2, 2, 3), np.uint8)))
    (tmp_path / "train" / "Amanita muscaria" / ".DS_Store").write_bytes(b"x")
    rows = scan_image_folder(spark, str(tmp_path)).select("split", "species", "uniqueID").collect()
    assert sorted(tuple(r) for r in rows) == [("train", "Amanita muscaria", "a"), ("val", "Boletus", "b")]


def test_fetch_taxon_pages_with_fake_transport(spark):
    from sporeline.operators.catalog import parse_common_names
    from sporeline.sources.fetch import fetch_taxon_pages
    urls = spark.createDataFrame([(1, "http://t/1"), (2, "http://t/2"), (3, None)],
                                 "inatSpeciesID long, url string")
    # made-up pages served by a fake transport: one titled page, one failure
    served = {"http://t/1": (200, "text/html", "<title>Fly Agaric (A m)</title>".encode(), None)}

    def fake(url):
        return served.get(url, (None, None, None, "connection reset"))

    pages = fetch_taxon_pages(urls, fake, partitions=2)
    assert dict(rows_of(parse_common_names(pages))) == {1: "Fly Agaric", 2: ""}

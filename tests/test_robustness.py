"""Bad inputs that must become rows, and values that must not turn into NaN."""

import pytest

from sporeline.functions import logits, pixels
from sporeline.operators.approx import approx_distinct_urls
from sporeline.session import table_exists
from sporeline.sources.fetch import fetch_urls


def test_jpeg_completeness_without_a_decoder():
    # A made-up header with a thumbnail in its first segment.
    inner = b"\xff\xd8\xff\xd9"
    body = b"\xff\xd8\xff\xe1\x00\x06" + inner + b"\xff\xc0\x00\x04ab\xff\xda\x00\x02data"
    assert pixels.jpeg_is_complete(body + b"\xff\xd9") and not pixels.jpeg_is_complete(body)
    assert pixels.try_decode(body) is None


def test_malformed_png_is_no_image():
    # A deliberately corrupted header: the right signature, then a header chunk of no use.
    assert pixels.try_decode(b"\x89PNG\r\n\x1a\n" + b"\x00\x00\x00\x02IHDRxx\x00\x00\x00\x00") is None


def test_masked_first_logit(spark):
    row = spark.createDataFrame([([float("-inf"), 0.0, 0.0],)], "z array<double>").select(logits.softmax("z").alias("p")).first()
    assert row["p"] == [0.0, 0.5, 0.5]


def test_type_without_urls_keeps_its_row(spark):
    rows = [("StillImage", "1", "u1"), ("StillImage", "2", "u1"), ("Sound", "3", None)]
    found = approx_distinct_urls(spark.createDataFrame(rows, "type string, gbifID string, identifier string"))
    assert {tuple(r) for r in found.collect()} == {("StillImage", 1.0, 2.0), ("Sound", 0.0, 0.0)}


def test_raising_transport_gives_failure_rows(spark):
    def transport(url):
        if url == "b":
            raise OSError("refused")
        return 200, "text/plain", b"x" * 10, None

    urls = spark.createDataFrame([("a",), ("b",), ("c",)], "identifier string")
    found = {r["url"]: r["error"] for r in fetch_urls(urls, transport, partitions=1, batch_bytes=5).collect()}
    assert found == {"a": None, "b": "OSError", "c": None}


def test_unreadable_store_is_not_taken_for_missing(spark, tmp_path):
    assert not table_exists(spark, str(tmp_path / "none")) and table_exists(spark, str(tmp_path))
    with pytest.raises(Exception):
        table_exists(spark, "nosuchscheme://store/table")

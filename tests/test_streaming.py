import os

import pytest
from pyspark.sql import functions as F

from sporeline.operators import curate, images, metrics, store
from sporeline.plans import streams
from sporeline.sources.tables import SCHEMAS, read_table
from sporeline.streaming import jobs as S
from tests.conftest import rows_of


@pytest.fixture
def deliveries(spark, sf_dir, tmp_path):
    """A table as files in random order, half of them delivered at first and the rest on the next call."""
    class Deliveries:
        def __init__(self, table, repeat=0.0):
            self.schema, self.folder, self.todo = SCHEMAS[table], str(tmp_path / table), []
            whole = read_table(spark, sf_dir, table)
            mixed = whole.unionByName(whole.sample(repeat, seed=3)).repartition(6, F.rand(5))
            mixed.write.parquet(self.folder + "-all")
            os.makedirs(self.folder)
            self.todo = sorted(f for f in os.listdir(self.folder + "-all") if f.endswith(".parquet"))

        def deliver(self, n):
            for name in self.todo[:n]:
                os.link(os.path.join(self.folder + "-all", name), os.path.join(self.folder, name))
            del self.todo[:n]
            return self.stream()

        def stream(self):
            return S.read_stream(spark, self.folder, self.schema, files_per_trigger=1)

    return Deliveries


def test_epoch_metrics_across_a_restart_count_copies_once(spark, sf_dir, tmp_path, deliveries):
    log, out = deliveries("batch_log", repeat=0.2), str(tmp_path / "out")
    S.stream_epoch_metrics(log.deliver(3), out)
    got = S.stream_epoch_metrics(log.deliver(3), out)
    assert rows_of(got) == rows_of(metrics.epoch_metrics(read_table(spark, sf_dir, "batch_log")))


def test_fetch_status_across_a_restart(spark, sf_dir, tmp_path, deliveries):
    attempts, out = deliveries("fetch_responses", repeat=0.1), str(tmp_path / "out")
    S.stream_fetch_status(attempts.deliver(3), out)
    got = S.stream_fetch_status(attempts.deliver(3), out)
    want = images.classify_fetches(read_table(spark, sf_dir, "fetch_responses"))
    assert rows_of(got) == rows_of(want.select("url", "final_attempt", "status"))


def test_image_inventory_across_a_restart(spark, sf_dir, tmp_path, deliveries):
    files, out = deliveries("stored_files"), str(tmp_path / "out")
    S.stream_image_inventory(files.deliver(3), out)
    S.stream_image_inventory(files.stream(), out)  # nothing new: the table stays
    got = S.stream_image_inventory(files.deliver(3), out)
    assert rows_of(got) == rows_of(store.report_image_set(read_table(spark, sf_dir, "stored_files")))


def test_manifest_across_restarts_of_either_stream(spark, sf_dir, tmp_path, deliveries):
    occurrence, media, out = deliveries("occurrence"), deliveries("multimedia"), str(tmp_path / "out")
    first = S.stream_manifest_refresh(occurrence.deliver(4), media.deliver(2), out, k=20)
    before = {r.uniqueID for r in first.collect()}
    S.stream_manifest_refresh(occurrence.stream(), media.deliver(4), out, k=20)
    got = S.stream_manifest_refresh(occurrence.deliver(2), media.stream(), out, k=20)
    want = curate.curate_manifest(read_table(spark, sf_dir, "occurrence"), read_table(spark, sf_dir, "multimedia"), k=20)
    assert rows_of(got) == rows_of(want)
    assert before - {r.uniqueID for r in want.collect()}, "some images of the first manifest drop out"


@pytest.mark.parametrize("job, table", [("stream_epoch_metrics", "batch_log"), ("stream_fetch_status", "fetch_responses"),
                                        ("stream_image_inventory", "stored_files")])
def test_a_table_may_be_one_file_or_a_folder_of_files(spark, sf_dir, tmp_path, job, table):
    read_table(spark, sf_dir, table).repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    run = getattr(streams, job)
    assert rows_of(run(spark, str(tmp_path))) == rows_of(run(spark, sf_dir)) != []


def test_manifest_of_tables_in_folders(spark, sf_dir, tmp_path):
    for table in ("occurrence", "multimedia"):
        read_table(spark, sf_dir, table).repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert rows_of(streams.stream_manifest_refresh(spark, str(tmp_path))) == rows_of(streams.stream_manifest_refresh(spark, sf_dir)) != []


def test_nothing_delivered_yet_gives_no_rows(spark, tmp_path):
    (tmp_path / "log").mkdir()
    log = S.read_stream(spark, str(tmp_path / "log"), SCHEMAS["batch_log"])
    assert S.stream_epoch_metrics(log, str(tmp_path / "out")).count() == 0

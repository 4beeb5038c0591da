import math
import os
from collections import Counter

import pytest

from sporeline.functions.nulls import DEFAULT_NULL_TOKENS
from sporeline.operators import approx, curate
from sporeline.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_heavy_hitters_bounds(spark, folder):
    occ = read_table(spark, folder, "occurrence")
    split = curate.assign_temporal_split(curate.filter_observations(occ))
    train = [r.species for r in split.where("split = 'train'").select("species").collect()]
    n, true = len(train), Counter(train)
    got = dict((r.species, r.est_count) for r in approx.approx_species_frequency(split.repartition(5)).collect())
    for s, c in true.items():
        if c >= 0.02 * n:
            assert s in got
        if c < 0.01 * n:
            assert s not in got
    for s, e in got.items():
        assert abs(e - true[s]) <= 0.005 * n


def test_distinct_urls(spark, folder):
    mm = read_table(spark, folder, "multimedia")
    got = {r.type: (r.n_urls, r.n_records) for r in approx.approx_distinct_urls(mm).collect()}
    urls, recs = {}, {}
    for r in mm.collect():
        ident = None if r.identifier in DEFAULT_NULL_TOKENS else r.identifier
        gid = None if r.gbifID in DEFAULT_NULL_TOKENS else r.gbifID
        if ident is None:
            continue
        urls.setdefault(r.type, set()).add(ident)
        if gid is not None:
            recs.setdefault(r.type, set()).add(gid)
    for t, (u, g) in got.items():
        for est, true in ((u, len(urls.get(t, ()))), (g, len(recs.get(t, ())))):
            assert est == true if true < 1000 else abs(est - true) <= 0.02 * true


def test_class_size_quantiles(spark, folder):
    manifest = curate.curate_manifest(read_table(spark, folder, "occurrence"), read_table(spark, folder, "multimedia"))
    sizes = sorted(Counter(r.species for r in manifest.where("split = 'train'").collect()).values())
    m = len(sizes)
    for r in approx.approx_class_size_quantiles(manifest).collect():
        target = math.ceil(r.q * m)
        ranks = [i + 1 for i, v in enumerate(sizes) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * m)

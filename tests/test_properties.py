import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sporeline.operators import curate
from sporeline.operators.picking import pick_exactly
from tests.conftest import rows_of

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
COLS = ["gbifID", "catalogNumber", "year", "month", "continent", "countryCode", "stateProvince", "decimalLatitude",
        "decimalLongitude", "taxonID", "phylum", "class", "order", "family", "genus", "taxonKey", "speciesKey",
        "species", "eventDate", "basisOfRecord"]
SCHEMA = ", ".join(f"`{c}` string" for c in COLS) + ", lastInterpreted timestamp, line_no long"

deliveries = st.lists(st.tuples(st.sampled_from(["1", "2", "3", "4"]), st.integers(0, 3),
                                st.sampled_from(["a", "b", "c"])), min_size=1, max_size=12)


def _frame(spark, rows, start):
    out = []
    for i, (gid, day, species) in enumerate(rows):
        values = dict.fromkeys(COLS, "x")
        values.update(gbifID=gid, species=species)
        out.append(tuple(values[c] for c in COLS) + (dt.datetime(2024, 1, 1 + day), start + i))
    return spark.createDataFrame(out, SCHEMA)


@SLOW
@given(first=deliveries, second=deliveries)
def test_merge_is_idempotent_and_order_free(spark, first, second):
    a, b = _frame(spark, first, 0), _frame(spark, second, 1000)
    empty = a.limit(0)
    ab = curate.merge_delivery(curate.merge_delivery(empty, a), b)
    ba = curate.merge_delivery(curate.merge_delivery(empty, b), a)
    assert rows_of(ab) == rows_of(ba) == rows_of(curate.latest_records(a.unionByName(b)))
    assert rows_of(curate.merge_delivery(ab, b)) == rows_of(ab)


@SLOW
@given(sizes=st.lists(st.integers(1, 60), min_size=1, max_size=4), quota=st.integers(0, 70),
       parts=st.integers(1, 5))
def test_exact_pick_counts_and_partitioning(spark, sizes, quota, parts):
    rows = [(f"g{g}", f"g{g}-{i}") for g, n in enumerate(sizes) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, id string")
    picked = pick_exactly(df.repartition(parts), ["g"], F.lit(quota), 11, "p", ["id"])
    got = dict(rows_of(picked.where("picked").groupBy("g").count()))
    want = {f"g{g}": min(quota, n) for g, n in enumerate(sizes) if min(quota, n) > 0}
    assert got == want
    again = pick_exactly(df.repartition(parts + 2), ["g"], F.lit(quota), 11, "p", ["id"])
    assert rows_of(picked) == rows_of(again)


@SLOW
@given(rows=st.lists(st.tuples(st.sampled_from(["u", "v", "w", "NA", ""]), st.sampled_from(["1", "2", "null"])),
                     min_size=1, max_size=15), parts=st.integers(1, 4))
def test_media_dedup_ignores_partitioning(spark, rows, parts):
    df = spark.createDataFrame([(u, g, i) for i, (u, g) in enumerate(rows)],
                               "identifier string, gbifID string, line_no long")
    got = rows_of(curate.dedup_media_urls(df.repartition(parts)))
    want = {}
    for i, (u, g) in enumerate(rows):
        if u in ("NA", "") or g == "null" or u in want:
            continue
        want[u] = (u, g, i)
    assert got == sorted(want.values(), key=repr)


images = st.tuples(st.integers(1, 12), st.integers(1, 12), st.integers(0, 2**31 - 1))


def _img(shape_seed):
    import numpy as np
    h, w, seed = shape_seed
    return np.random.default_rng(seed).integers(0, 256, (h, w, 3)).astype(np.uint8)


@settings(max_examples=40, deadline=None)
@given(shape_seed=images, k=st.integers(1, 4), hf=st.booleans(), vf=st.booleans(), side=st.integers(1, 20))
def test_pixel_kernel_laws(shape_seed, k, hf, vf, side):
    import numpy as np

    from sporeline.functions import pixels as P
    img = _img(shape_seed)
    turned = img
    for _ in range(4):
        turned = P.rot90(turned, k)
    assert (turned == img).all()
    assert (P.flip(P.flip(img, hf, vf), hf, vf) == img).all()
    assert P.rot90(img, k).shape[:2] == (img.shape[:2] if k % 2 == 0 else img.shape[1::-1])
    uniform = np.full_like(img, int(img[0, 0, 0]))
    assert (P.resize_bytes(uniform, side) == int(img[0, 0, 0])).all()
    assert (P.decode_png(P.encode_png(img)) == img).all()
    if side >= max(img.shape[:2]):
        out = P.resize(img, side, side)
        assert out.min() >= img.min() - 1e-9 and out.max() <= img.max() + 1e-9

"""Topic records: byte-exact encoding, decoding, quarantine and keys."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from proxigrid.functions import avro
from proxigrid.functions.keys import pair_high, pair_key, pair_low, record_key
from proxigrid.schemas import TOPIC_RECORD
from proxigrid.sources import wire
from proxigrid.sources.tables import read_contact_log, read_fix_log, read_fix_topic
from support import at_ms, rows_of

FIX_BODY = "02808290d90c3333333333f343403333333333135d40910c80d08fa59863"
CONTACT_BODY = "0204def7a1a59863c08892a59863"


def test_fix_body_bytes(spark):
    df = spark.createDataFrame([(1, 1704067200, 39.9, 116.3, -777, at_ms(1704067200000))],
                               "id long, timestamp long, latitude double, longitude double, altitude int, event timestamp")
    rec = wire.encode_fixes(df).collect()[0]
    assert rec["value"][:5] == b"\x00\x00\x00\x00\x07" and rec["value"][5:].hex() == FIX_BODY
    assert rec["key"].hex() == "0000000000000001"


def test_contact_body_bytes(spark):
    df = spark.createDataFrame([(1, 2, at_ms(1704067349999), at_ms(1704067220000))],
                               "id long, nearby long, timestamp timestamp, event timestamp")
    rec = wire.encode_contacts(df).collect()[0]
    assert rec["value"][:5] == b"\x00\x00\x00\x00\x02" and rec["value"][5:].hex() == CONTACT_BODY


def test_ids_outside_int_are_rejected(spark):
    df = spark.createDataFrame([(2 ** 31, 1, 0.0, 0.0, 0, at_ms(0)), (7, 1, 0.0, 0.0, 0, at_ms(0))],
                               "id long, timestamp long, latitude double, longitude double, altitude int, event timestamp")
    assert wire.encode_fixes(df).count() == 1


def test_round_trip_of_the_fix_log(spark, small_dir):
    log = read_fix_log(spark, small_dir)
    recs = wire.encode_fixes(log).select(
        "key", "value", "timestamp", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset")
    )
    back = wire.decoded_fixes(recs).drop("partition", "offset")
    assert rows_of(back) == rows_of(log)


def test_varints_at_the_limits():
    values = np.array([0, -1, 1, 63, -64, 64, 2 ** 31 - 1, -(2 ** 31), 2 ** 62, -(2 ** 63), 2 ** 63 - 1], np.int64)
    cols = {"id": np.zeros(len(values), np.int64), "nearby": np.zeros(len(values), np.int64),
            "timestamp": values, "event": values[::-1].copy()}
    arr = avro.encode_framed(cols, avro.CONTACT_FIELDS, 2)
    ok, out = avro.decode_framed(arr, avro.CONTACT_FIELDS, 2)
    assert ok.all() and (out["timestamp"] == values).all() and (out["event"] == values[::-1]).all()


def test_decode_rejects_malformed():
    good = avro.encode_framed({"id": np.array([5]), "timestamp": np.array([1]), "latitude": np.array([1.0]),
                               "longitude": np.array([2.0]), "altitude": np.array([3]), "event": np.array([4])},
                              avro.FIX_FIELDS, 7)[0].as_py()
    # Made-up corrupted records: null, short, wrong magic byte, other schema id, truncated, trailing byte, no framing.
    cases = [None, b"", b"\x00\x00\x00", b"\x01" + good[1:], good[:4] + b"\x09" + good[5:], good[:-1], good + b"\x00",
             good[5:], good]
    ok, _ = avro.decode_framed(pa.array(cases, pa.binary()), avro.FIX_FIELDS, 7)
    assert ok.tolist() == [False] * 8 + [True]


def test_quarantine_and_decode_partition_the_topic(spark, small_dir):
    topic = read_fix_topic(spark, small_dir)
    good, bad = wire.split_records(topic)
    n = topic.count()
    assert good.count() + bad.count() == n
    assert bad.where("value IS NULL").count() == topic.where("value IS NULL").count()
    assert set(bad.columns) == set(TOPIC_RECORD.fieldNames())


def test_keys(spark):
    df = spark.createDataFrame([(3, 7), (7, 3), (182, 1)], "a long, b long")
    rows = df.select(pair_key("a", "b").alias("k"), record_key("a").alias("r")).collect()
    assert rows[0]["k"] == rows[1]["k"] == 12884901895
    assert rows[2]["r"].hex() == "00000000000000b6"
    back = df.select(pair_key("a", "b").alias("k")).select(pair_high("k"), pair_low("k")).collect()
    assert [tuple(r) for r in back] == [(3, 7), (3, 7), (1, 182)]


def test_pair_keys_of_the_log(spark, small_dir):
    from proxigrid.plans.wire import pair_keys_job

    for r in pair_keys_job(spark, small_dir).collect():
        assert {r["u"], r["v"]} == {r["id"], r["nearby"]} and r["u"] <= r["v"]


def test_metrics_total_the_topic(spark, small_dir):
    topic = read_fix_topic(spark, small_dir)
    m = wire.fix_stream_metrics(topic).collect()
    assert sum(r["records"] for r in m) == topic.count()
    assert sum(r["decodable"] for r in m) == wire.decoded_fixes(topic).count()


def test_contact_log_encodes_every_row(spark, small_dir):
    c = read_contact_log(spark, small_dir)
    assert wire.encode_contacts(c).count() == c.count()


def test_contact_records_round_trip(spark, small_dir):
    c = read_contact_log(spark, small_dir)
    recs = wire.encode_contacts(c).select("key", "value", F.lit(0).alias("partition"))
    back = wire.decode_contact_records(recs)
    assert back.where("NOT ok").count() == 0
    assert rows_of(back.select("id", "nearby", "timestamp", "event")) == rows_of(c)


def test_tap_counts_rows(spark, small_dir):
    from proxigrid.streaming.tap import tap_batch

    log = read_fix_log(spark, small_dir)
    tapped, obs = tap_batch(log)
    tapped.write.format("noop").mode("overwrite").save()
    assert obs.get["rows"] == log.count()


def test_codec_round_trip_random_values():
    from hypothesis import given, settings
    from hypothesis import strategies as st

    ints = st.integers(-(2 ** 31), 2 ** 31 - 1)
    longs = st.integers(-(2 ** 63), 2 ** 63 - 1)
    doubles = st.floats(allow_nan=True, allow_infinity=True, width=64)
    row = st.tuples(ints, longs, doubles, doubles, ints, longs)

    @settings(max_examples=200, deadline=None)
    @given(rows=st.lists(row, min_size=1, max_size=30))
    def check(rows):
        cols = {name: np.array([r[i] for r in rows], dtype=np.float64 if kind == "double" else np.int64)
                for i, (name, kind) in enumerate(avro.FIX_FIELDS)}
        ok, out = avro.decode_framed(avro.encode_framed(cols, avro.FIX_FIELDS, 7), avro.FIX_FIELDS, 7)
        assert ok.all()
        for name, kind in avro.FIX_FIELDS:
            if kind == "double":
                assert (out[name].view(np.uint64) == cols[name].view(np.uint64)).all()
            else:
                assert (out[name] == cols[name]).all()

    check()


def test_filter_on_decoded_records_decodes_once(spark, small_dir):
    topic = spark.read.parquet(f"{small_dir}/fix_topic.parquet")
    good, _ = wire.split_records(topic)
    for decoded in (good, wire.decoded_fixes(topic)):
        plan = decoded._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1

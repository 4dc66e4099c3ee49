"""Topic records: decode fix records, quarantine bad ones, encode fixes and contacts.

The codec runs in Arrow-batched UDFs (see proxigrid.functions.avro); Spark
partitions the records and everything around the codec stays in the JVM.
The transport is a parameter: a broker source gives the same columns
(key, value, timestamp, partition, offset) as the Parquet folders used here.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxigrid.config import DEFAULTS
from proxigrid.functions import avro
from proxigrid.functions.keys import record_key

# The UDFs below are closures; shipping the codec module by value lets Python
# workers run them without the package installed on every executor.
cloudpickle.register_pickle_by_value(avro)

_INT32 = (-(2 ** 31), 2 ** 31 - 1)
_MAX_MS = (2 ** 63 - 1) // 1000  # beyond this, ms do not fit a Spark timestamp

DECODED_FIX_TYPE = (
    "struct<ok:boolean,id:bigint,timestamp:bigint,latitude:double,longitude:double,altitude:int,event_ms:bigint>"
)


@lru_cache(maxsize=None)
def _fix_decoder(schema_id: int):
    @F.arrow_udf(DECODED_FIX_TYPE)
    def decode(values: pa.Array) -> pa.Array:
        ok, out = avro.decode_framed(values, avro.FIX_FIELDS, schema_id)
        bad = ~ok
        arrays = [
            pa.array(ok, pa.bool_()),
            pa.array(out["id"], pa.int64(), mask=bad),
            pa.array(out["timestamp"], pa.int64(), mask=bad),
            pa.array(out["latitude"], pa.float64(), mask=bad),
            pa.array(out["longitude"], pa.float64(), mask=bad),
            pa.array(out["altitude"].astype(np.int32), pa.int32(), mask=bad),
            pa.array(out["event"], pa.int64(), mask=bad),
        ]
        names = ["ok", "id", "timestamp", "latitude", "longitude", "altitude", "event_ms"]
        return pa.StructArray.from_arrays(arrays, names=names)

    return decode.asNondeterministic()  # else a filter on the result decodes every record again


DECODED_CONTACT_TYPE = "struct<ok:boolean,id:bigint,nearby:bigint,timestamp_ms:bigint,event_ms:bigint>"


@lru_cache(maxsize=None)
def _contact_decoder(schema_id: int):
    @F.arrow_udf(DECODED_CONTACT_TYPE)
    def decode(values: pa.Array) -> pa.Array:
        ok, out = avro.decode_framed(values, avro.CONTACT_FIELDS, schema_id)
        bad = ~ok
        arrays = [
            pa.array(ok, pa.bool_()),
            pa.array(out["id"], pa.int64(), mask=bad),
            pa.array(out["nearby"], pa.int64(), mask=bad),
            pa.array(out["timestamp"], pa.int64(), mask=bad),
            pa.array(out["event"], pa.int64(), mask=bad),
        ]
        return pa.StructArray.from_arrays(arrays, names=["ok", "id", "nearby", "timestamp_ms", "event_ms"])

    return decode.asNondeterministic()  # else a filter on the result decodes every record again


@lru_cache(maxsize=None)
def _fix_encoder(schema_id: int):
    @F.arrow_udf("binary")
    def encode(id_: pa.Array, ts: pa.Array, lat: pa.Array, lon: pa.Array, alt: pa.Array, ev: pa.Array) -> pa.Array:
        cols = {
            "id": np.asarray(id_.to_numpy(zero_copy_only=False), np.int64),
            "timestamp": np.asarray(ts.to_numpy(zero_copy_only=False), np.int64),
            "latitude": np.asarray(lat.to_numpy(zero_copy_only=False), np.float64),
            "longitude": np.asarray(lon.to_numpy(zero_copy_only=False), np.float64),
            "altitude": np.asarray(alt.to_numpy(zero_copy_only=False), np.int64),
            "event": np.asarray(ev.to_numpy(zero_copy_only=False), np.int64),
        }
        return avro.encode_framed(cols, avro.FIX_FIELDS, schema_id)

    return encode


@lru_cache(maxsize=None)
def _contact_encoder(schema_id: int):
    @F.arrow_udf("binary")
    def encode(id_: pa.Array, nearby: pa.Array, ts: pa.Array, ev: pa.Array) -> pa.Array:
        cols = {
            "id": np.asarray(id_.to_numpy(zero_copy_only=False), np.int64),
            "nearby": np.asarray(nearby.to_numpy(zero_copy_only=False), np.int64),
            "timestamp": np.asarray(ts.to_numpy(zero_copy_only=False), np.int64),
            "event": np.asarray(ev.to_numpy(zero_copy_only=False), np.int64),
        }
        return avro.encode_framed(cols, avro.CONTACT_FIELDS, schema_id)

    return encode


def _fits(ms: Column) -> Column:
    return ms.between(-_MAX_MS, _MAX_MS)


def _timestamp(ms: Column) -> Column:
    return F.when(_fits(ms), F.timestamp_millis(ms))


def decode_fix_records(records: DataFrame, schema_id: int = DEFAULTS.fix_schema_id) -> DataFrame:
    """Every record with ok and its six decoded fields (null when it does not decode).

    The key column is not consulted: the body's id is the device.
    """
    d = records.select("partition", "offset", _fix_decoder(schema_id)(F.col("value")).alias("d"))
    ms = F.col("d.event_ms")
    event = _timestamp(ms)
    return d.select(
        "partition",
        "offset",
        F.col("d.ok").alias("ok"),
        F.col("d.id").alias("id"),
        F.col("d.timestamp").alias("timestamp"),
        F.col("d.latitude").alias("latitude"),
        F.col("d.longitude").alias("longitude"),
        F.col("d.altitude").alias("altitude"),
        event.alias("event"),
    )


def decoded_fixes(records: DataFrame, schema_id: int = DEFAULTS.fix_schema_id) -> DataFrame:
    """Decodable records as fixes: (partition, offset, id, timestamp, latitude, longitude, altitude, event)."""
    return decode_fix_records(records, schema_id).where("ok").drop("ok")


def split_records(records: DataFrame, schema_id: int = DEFAULTS.fix_schema_id) -> tuple[DataFrame, DataFrame]:
    """(decoded fixes, quarantined raw records); a record whose event fits no timestamp is quarantined too."""
    d = records.select("*", _fix_decoder(schema_id)(F.col("value")).alias("d"))
    ms = F.col("d.event_ms")
    usable = F.col("d.ok") & F.coalesce(_fits(ms), F.lit(False))
    good = d.where(usable).select(
        "partition",
        "offset",
        F.col("d.id").alias("id"),
        F.col("d.timestamp").alias("timestamp"),
        F.col("d.latitude").alias("latitude"),
        F.col("d.longitude").alias("longitude"),
        F.col("d.altitude").alias("altitude"),
        _timestamp(ms).alias("event"),
    )
    bad = d.where(~usable).select("partition", "offset", "key", "value", "timestamp")
    return good, bad


def decode_contact_records(records: DataFrame, schema_id: int = DEFAULTS.contact_schema_id) -> DataFrame:
    """Contact-topic records decoded to (ok, id, nearby, timestamp, event); fields null unless ok."""
    d = records.select("*", _contact_decoder(schema_id)(F.col("value")).alias("d"))

    def ts(c: str) -> F.Column:
        ms = F.col(f"d.{c}")
        return _timestamp(ms)

    return d.select(
        *[c for c in records.columns if c not in ("key", "value", "timestamp")],
        F.col("d.ok").alias("ok"), F.col("d.id").alias("id"), F.col("d.nearby").alias("nearby"),
        ts("timestamp_ms").alias("timestamp"), ts("event_ms").alias("event"),
    )


def split_contact_records(records: DataFrame, schema_id: int = DEFAULTS.contact_schema_id) -> tuple[DataFrame, DataFrame]:
    """(decoded contacts, quarantined raw records); a record whose times fit no timestamp is quarantined too."""
    d = records.select("*", _contact_decoder(schema_id)(F.col("value")).alias("d"))
    label, event = F.col("d.timestamp_ms"), F.col("d.event_ms")
    usable = F.col("d.ok") & F.coalesce(_fits(label) & _fits(event), F.lit(False))
    good = d.where(usable).select(F.col("d.id").alias("id"), F.col("d.nearby").alias("nearby"),
                                  _timestamp(label).alias("timestamp"), _timestamp(event).alias("event"))
    return good, d.where(~usable).drop("d")


def quarantined_records(records: DataFrame, schema_id: int = DEFAULTS.fix_schema_id) -> DataFrame:
    """Records that do not decode, all five columns unchanged (value may be null)."""
    return split_records(records, schema_id)[1]


def fits_int32(c) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    return (col >= F.lit(_INT32[0])) & (col <= F.lit(_INT32[1]))


def encode_fixes(fixes: DataFrame, schema_id: int = DEFAULTS.fix_schema_id) -> DataFrame:
    """Fix-topic records (key, value, timestamp) for fixes whose id fits an Avro int.

    key is the id as 8 big-endian bytes; the record time is the fix's event.
    """
    ok = fixes.where(fits_int32("id"))
    value = _fix_encoder(schema_id)(
        F.col("id"), F.col("timestamp"), F.col("latitude"), F.col("longitude"), F.col("altitude"), F.unix_millis("event")
    )
    return ok.select(record_key("id").alias("key"), value.alias("value"), F.col("event").alias("timestamp"))


def encode_contacts(contacts: DataFrame, schema_id: int = DEFAULTS.contact_schema_id) -> DataFrame:
    """Contact-topic records (key, value) for contacts whose ids fit Avro ints."""
    ok = contacts.where(fits_int32("id") & fits_int32("nearby"))
    value = _contact_encoder(schema_id)(F.col("id"), F.col("nearby"), F.unix_millis("timestamp"), F.unix_millis("event"))
    return ok.select(record_key("id").alias("key"), value.alias("value"))


def fix_stream_metrics(records: DataFrame, schema_id: int = DEFAULTS.fix_schema_id) -> DataFrame:
    """Per topic partition: records, decodable records, greatest record time and offset."""
    d = records.select("partition", "offset", "timestamp", _fix_decoder(schema_id)(F.col("value")).getField("ok").alias("ok"))
    return d.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("ok"), 1)).alias("decodable"),
        F.max("timestamp").alias("max_timestamp"),
        F.max("offset").alias("max_offset"),
    )

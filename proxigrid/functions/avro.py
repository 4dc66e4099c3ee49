"""Binary codec of the two flat topic records, vectorised over Arrow batches.

Records carry the usual registry framing: a zero byte, a 4-byte big-endian
schema id, then the Avro binary body.  Bodies are fixed flat records:

* fix:     id int, timestamp long, latitude double, longitude double, altitude int, event long (epoch ms)
* contact: id int, nearby int, timestamp long (epoch ms), event long (epoch ms)

Avro ints and longs are zig-zag variable-length integers; doubles are 8
little-endian bytes.  Decoding works on all records of a batch at once:
each field is read for every record in lock step, so a batch costs a few
numpy passes per field instead of Python work per record.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

FIX_FIELDS = (("id", "int"), ("timestamp", "long"), ("latitude", "double"), ("longitude", "double"),
              ("altitude", "int"), ("event", "long"))
CONTACT_FIELDS = (("id", "int"), ("nearby", "int"), ("timestamp", "long"), ("event", "long"))

_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _binary_parts(arr: pa.Array):
    """(valid mask, start offsets, end offsets, data bytes) of a binary Arrow array."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    large = pa.types.is_large_binary(arr.type)
    bufs = arr.buffers()
    off_dtype = np.int64 if large else np.int32
    offsets = np.frombuffer(bufs[1], dtype=off_dtype)[arr.offset: arr.offset + n + 1].astype(np.int64) \
        if bufs[1] is not None else np.zeros(n + 1, np.int64)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None and len(bufs[2]) else np.zeros(1, np.uint8)
    valid = ~np.asarray(arr.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    return valid, offsets[:-1], offsets[1:], data


def _gather(data: np.ndarray, idx: np.ndarray) -> np.ndarray:
    safe = np.clip(idx, 0, len(data) - 1)
    return data[safe]


def _read_varint(data, pos, end, ok, max_bytes):
    n = len(pos)
    val = np.zeros(n, np.uint64)
    length = np.zeros(n, np.int64)
    done = ~ok
    for k in range(max_bytes):
        idx = pos + k
        active = ~done
        ok = ok & ~(active & (idx >= end))
        active = active & (idx < end)
        b = _gather(data, idx).astype(np.uint64)
        val = np.where(active, val | ((b & np.uint64(0x7F)) << np.uint64(7 * k)), val)
        fin = active & (b < 0x80)
        length = np.where(fin, k + 1, length)
        done = done | fin | ~ok
    ok = ok & (length > 0)
    signed = (val >> np.uint64(1)).astype(np.int64) ^ -((val & np.uint64(1)).astype(np.int64))
    return signed, pos + length, ok


def _read_double(data, pos, end, ok):
    ok = ok & (pos + 8 <= end)
    idx = pos[:, None] + np.arange(8)[None, :]
    raw = _gather(data, idx).astype(np.uint8)
    vals = np.ascontiguousarray(raw).view("<f8").reshape(-1)
    return vals, pos + 8, ok


def decode_framed(arr: pa.Array, fields, schema_id: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Decode framed records; returns (ok mask, field arrays).  Fields of bad records are garbage."""
    valid, start, end, data = _binary_parts(arr)
    n = len(start)
    ok = valid & (end - start >= 5)
    ok &= _gather(data, start) == 0
    sid = np.zeros(n, np.int64)
    for k in range(1, 5):
        sid = (sid << 8) | _gather(data, start + k).astype(np.int64)
    ok &= sid == schema_id
    pos = start + 5
    out: dict[str, np.ndarray] = {}
    for name, kind in fields:
        if kind == "double":
            v, pos, ok = _read_double(data, pos, end, ok)
        else:
            v, pos, ok = _read_varint(data, pos, end, ok, 5 if kind == "int" else 10)
            if kind == "int":
                ok &= (v >= _INT_MIN) & (v <= _INT_MAX)
        out[name] = v
    ok &= pos == end
    return ok, out


def _varint_matrix(v: np.ndarray):
    """Zig-zag varint bytes of int64 values as an (n, 10) matrix plus lengths."""
    u = ((v.astype(np.int64) << 1) ^ (v.astype(np.int64) >> 63)).astype(np.uint64)
    n = len(u)
    out = np.zeros((n, 10), np.uint8)
    length = np.ones(n, np.int64)
    rest = u.copy()
    for k in range(10):
        byte = (rest & np.uint64(0x7F)).astype(np.uint8)
        rest = rest >> np.uint64(7)
        more = rest != 0
        out[:, k] = np.where(more, byte | 0x80, byte)
        length = np.where(more, k + 2, length)
    length = np.minimum(length, 10)
    return out, length


def encode_framed(columns: dict[str, np.ndarray], fields, schema_id: int) -> pa.Array:
    """Encode records with framing into a binary Arrow array (one value per row)."""
    n = len(next(iter(columns.values()))) if columns else 0
    header = np.zeros((n, 5), np.uint8)
    header[:, 1:5] = np.frombuffer(int(schema_id).to_bytes(4, "big"), dtype=np.uint8)
    parts = [(header, np.full(n, 5, np.int64))]
    for name, kind in fields:
        v = columns[name]
        if kind == "double":
            raw = np.ascontiguousarray(v.astype("<f8")).view(np.uint8).reshape(n, 8)
            parts.append((raw, np.full(n, 8, np.int64)))
        else:
            parts.append(_varint_matrix(v.astype(np.int64)))
    mats = np.concatenate([m for m, _ in parts], axis=1)
    masks = np.concatenate([np.arange(m.shape[1])[None, :] < ln[:, None] for m, ln in parts], axis=1)
    lengths = masks.sum(axis=1)
    flat = mats[masks]
    offsets = np.zeros(n + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(flat.tobytes())])

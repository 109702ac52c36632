"""Look up hashed keys of text shards in tables spread over the cluster.

A corpus has far too many words or word windows for one row each. Documents are therefore dealt
into shards of a bounded number of bytes by a hash of their id and text, which spreads rows without id too. A shard asks about its distinct
keys in packed arrays, one row for each bucket of the key space; a bucket sees the keys of all
shards together and answers each request in the order of its keys. Repeated keys of a shard count
once, so a passage that fills a third of the corpus costs a bucket one key for each shard.

The number of shards and buckets follows the size of the corpus; what one task holds does not.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_BYTES = 8 << 20
BUCKET_BYTES = 16 << 20
REQUEST = "bucket long, shard long, keys binary, extra binary"
REPLY = "shard long, bucket long, reply binary"


def shard(documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> tuple[DataFrame, int]:
    """(doc_id, text, shard) and the number of key buckets that suits the corpus."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // shard_bytes + 1
    own = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).alias("shard")
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), own), size // BUCKET_BYTES + 1


def requests(of: int, keys: np.ndarray, extra: np.ndarray, buckets: int, key_bytes: int = 8) -> pa.Table:
    """Rows of one shard; ``keys`` are distinct and ascending, ``extra`` holds one value for each.

    A key's upper bits name its bucket, so fewer ``key_bytes`` than 8 keep the lower bits only.
    """
    bucket = ((keys >> np.uint64(40)) * np.uint64(buckets)) >> np.uint64(24)
    ids, first = np.unique(bucket, return_index=True)
    packed = np.ascontiguousarray(keys).view(np.uint8).reshape(-1, 8)[:, :key_bytes]
    cuts = [*zip(first, [*first[1:], len(keys)])]
    return pa.table({
        "bucket": pa.array(ids.astype(np.int64)), "shard": pa.array([of] * len(ids), pa.int64()),
        "keys": pa.array([packed[a:b].tobytes() for a, b in cuts], pa.binary()),
        "extra": pa.array([extra[a:b].tobytes() for a, b in cuts], pa.binary()),
    })


def received(table: pa.Table, dtype: type, key_bytes: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All keys of a bucket, their extra values and the bounds of each request."""
    parts = [np.frombuffer(x, np.uint8).reshape(-1, key_bytes) for x in table["keys"].to_pylist()]
    wide = np.zeros((sum(map(len, parts)), 8), np.uint8)
    wide[:, :key_bytes] = np.concatenate(parts)
    return wide.view(np.uint64).ravel(), np.frombuffer(b"".join(table["extra"].to_pylist()), dtype), np.cumsum([0, *map(len, parts)])


def replies(table: pa.Table, values: np.ndarray, bounds: np.ndarray) -> pa.Table:
    """Send each request of a bucket its part of ``values``."""
    sent = [values[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
    return pa.table({"shard": table["shard"], "bucket": table["bucket"], "reply": pa.array(sent, pa.binary())})


def answers(table: pa.Table, dtype: type) -> np.ndarray:
    """What all buckets replied to a shard, in the order of its keys."""
    parts = table.sort_by("bucket")["reply"].to_pylist()
    return np.frombuffer(b"".join(parts), dtype)


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts ``keys``, where each run of equal keys starts in it, and the run of each key."""
    order = np.argsort(keys, kind="stable")
    new = np.concatenate(([True], np.diff(keys[order]) != 0)) if len(keys) else np.zeros(0, bool)
    run = np.empty(len(keys), np.int64)
    run[order] = np.cumsum(new) - 1
    return order, np.flatnonzero(new), run

"""HMAC-SHA256 from Spark built-ins (RFC 2104), for webhook signature checks.

Spark has ``sha2`` but no HMAC. HMAC(K, m) = H((K' xor opad) || H((K' xor ipad) || m))
where K' is the key padded to the 64-byte block (or hashed first when longer).
The two padded keys are computed once on the driver from the secret; they are
handed to the query as columns of a one-row DataFrame rather than as literals,
because literals are printed in query plans and would reveal the key.
"""

from __future__ import annotations

import base64
import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_SIZE = 64
SECRET_PREFIX = "whsec_"


def signing_key(secret: str) -> bytes:
    """The raw key of a webhook secret: the base64 text after ``whsec_``."""
    text = secret[len(SECRET_PREFIX):] if secret.startswith(SECRET_PREFIX) else secret
    return base64.b64decode(text)


def padded_keys(key: bytes) -> tuple[bytes, bytes]:
    """The inner and outer padded keys of HMAC-SHA256 for ``key``."""
    if len(key) > BLOCK_SIZE:
        key = hashlib.sha256(key).digest()
    key = key.ljust(BLOCK_SIZE, b"\x00")
    inner = bytes(b ^ 0x36 for b in key)
    outer = bytes(b ^ 0x5C for b in key)
    return inner, outer


def key_frame(spark: SparkSession, secret: str) -> DataFrame:
    """A one-row DataFrame holding the padded keys as ``_hmac_inner``, ``_hmac_outer``.

    Built from an Arrow table, so Spark holds it as a local relation in the
    JVM (plans print its column names, not its bytes) and no Python worker
    is needed to read it.
    """
    inner, outer = padded_keys(signing_key(secret))
    schema = T.StructType([
        T.StructField("_hmac_inner", T.BinaryType(), False),
        T.StructField("_hmac_outer", T.BinaryType(), False),
    ])
    table = pa.table({
        "_hmac_inner": pa.array([inner], pa.binary()),
        "_hmac_outer": pa.array([outer], pa.binary()),
    })
    return spark.createDataFrame(table, schema)


def hmac_sha256(message: Column, inner: Column, outer: Column) -> Column:
    """Binary HMAC-SHA256 of the binary ``message`` given the two padded keys."""
    inner_digest = F.unhex(F.sha2(F.concat(inner, message), 256))
    return F.unhex(F.sha2(F.concat(outer, inner_digest), 256))

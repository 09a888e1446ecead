"""A portable keyed hash for repeatable splits and batches.

``h(tag, key)`` is the first 8 hex digits of the MD5 of the UTF-8 text
``tag:key`` read as an unsigned 32-bit integer.  It depends only on the key,
never on partitioning or task order, so splits survive re-execution after a
lost executor and agree with any engine that has MD5.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_hash(tag, key: Column) -> Column:
    """``h(tag, key)`` as a bigint column; ``tag`` may be a string or a Column."""
    tag_col = tag if isinstance(tag, Column) else F.lit(str(tag))
    text = F.concat(tag_col, F.lit(":"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def keyed_hash_py(tag: str, key) -> int:
    """The same hash in plain Python, for checks on small inputs."""
    return int(hashlib.md5(f"{tag}:{key}".encode()).hexdigest()[:8], 16)

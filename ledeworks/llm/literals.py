"""Small lookup tables inside Spark expressions.

A table is folded into the plan as one constant: an array of buckets, chosen
by the key's checksum.  A lookup reads one short bucket, needs no join and
runs in the JVM.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import Column
from pyspark.sql import functions as F


class LookupTable:
    """Entries (dicts with a string ``key``) of the type ``fields`` (DDL
    without the key), for tables of at most ``most`` entries."""

    def __init__(self, entries: list[dict], fields: str, most: int = 100_000):
        if len(entries) > most:
            raise ValueError(f"{len(entries)} entries; at most {most} fit into a plan")
        self.size = max(1, 2 * len(entries))
        buckets: list[list[dict]] = [[] for _ in range(self.size)]
        for entry in entries:
            buckets[zlib.crc32(entry["key"].encode()) % self.size].append(entry)
        self.table = F.from_json(F.lit(json.dumps(buckets)), f"array<array<struct<key:string,{fields}>>>")

    def __getitem__(self, key: Column) -> Column:
        """Array of the entries of a key."""
        bucket = F.get(self.table, F.pmod(F.crc32(F.encode(key, "UTF-8")), F.lit(self.size)).cast("int"))
        return F.filter(bucket, lambda e: e["key"] == key)


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is
    used."""
    return F.transform(F.array(value), use)[0]

"""The fixity audit finds exactly the damage done to a replica. All damage is made up."""

from __future__ import annotations

import hashlib

from quarry.llm.warc_fixity import RANGE_BYTES, audit_replica, warc_records

SCHEMA = "archive string, offset long, record binary"


def test_damage_is_located(spark):
    rows = {(f"a{k % 3}", i * RANGE_BYTES // 3 * (1 + 40 * (k % 2))): b"r%d-%d" % (k, i) for k in range(3) for i in range(60)}
    damaged = dict(rows)
    places = sorted(rows)
    right = set()
    for i, (place, status) in enumerate(zip(places[::25], ["changed", "missing", "added"] * 9, strict=False)):
        if status == "changed":
            damaged[place] = b"bit rot"
        elif status == "missing":
            del damaged[place]
        else:
            place = (place[0], place[1] + 1)
            damaged[place] = b"new"
        right.add((*place, status))
    table = lambda rows: spark.createDataFrame([(*k, v) for k, v in rows.items()] * 2, SCHEMA)
    found = audit_replica(spark, table(rows), table(damaged)).collect()
    assert {(r.archive, r.offset, r.status) for r in found} == right and len(found) == len(right)
    changed = next(r for r in found if r.status == "changed")
    assert changed.found == hashlib.sha256(b"bit rot").hexdigest()
    assert changed.expected == hashlib.sha256(rows[changed.archive, changed.offset]).hexdigest()


def test_odd_records(spark):
    odd = spark.createDataFrame([(None, None, None), ("a", 0, b""), ("a", 0, b"two at one place"), ("a", None, b"x")], SCHEMA)
    assert audit_replica(spark, odd, odd).collect() == []
    assert {r.status for r in audit_replica(spark, odd, odd.limit(0)).collect()} == {"missing"}
    assert audit_replica(spark, odd.limit(0), odd.limit(0)).collect() == []


def test_records_follow_each_other(spark, small_dir):
    records = warc_records(spark.read.parquet(f"{small_dir}/pages.parquet")).orderBy("archive", "offset").collect()
    for a, b in zip(records, records[1:], strict=False):
        assert b.offset == (a.offset + len(a.record) if a.archive == b.archive else 0)
        assert a.record.startswith(b"WARC/1.0\r\n") and a.record.endswith(b"\r\n\r\n")

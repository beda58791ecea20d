"""Customer segments against the clustering program in plain Python."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest

from quarry.plans.customers import segment_customers
from tests import plain_clustering as plain
from tests.helpers import same_rows


def plain_segments(orders, k, iterations, seed):
    usable = [o for o in orders if None not in o and abs(o[2]) < float("inf")]
    latest = max(when.date() for _, when, _ in usable)
    measures = {}
    for customer in {o[0] for o in usable}:
        own = [o for o in usable if o[0] == customer]
        measures[customer] = ((latest - max(o[1].date() for o in own)).days, len(own), sum(o[2] for o in own))
    largest = [max(m[i] for m in measures.values()) or 1 for i in range(3)]
    points = {c: (1, [x / top for x, top in zip(m, largest, strict=True)]) for c, m in measures.items()}
    centers, _, _ = plain.cluster(points, k, iterations, seed)
    return [(c, *m, plain.nearest(points[c][1], centers)[1]) for c, m in measures.items()]


@pytest.mark.parametrize("same_day", [False, True])
def test_segments_are_clusters_of_scaled_measures(spark, out_dir, tmp_path, same_day):
    rng = random.Random(5)
    day = lambda: datetime.combine(date(2024, 1, 1), datetime.min.time()) + timedelta(hours=0 if same_day else rng.randint(0, 9000))
    orders = [(rng.randint(1, 40), day(), float(rng.randint(1, 900))) for _ in range(200)]
    later = datetime(2030, 1, 1)
    orders += [(None, later, 1.0), (1, None, 1.0), (1, later, None), (1, later, float("nan")), (99, later, float("inf"))]
    spark.createDataFrame(orders, "o_custkey long, o_orderdate timestamp, o_totalprice double").write.parquet(f"{tmp_path}/orders.parquet")
    found = segment_customers(spark, str(tmp_path), 4, 3, 42)
    assert [t for _, t in found.dtypes] == ["bigint", "int", "bigint", "double", "int"]
    assert same_rows(found, plain_segments(orders, 4, 3, 42))

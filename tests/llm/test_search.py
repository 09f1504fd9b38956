"""Exact search against a full product table, on vectors made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from clickpulse.llm import search


def test_top_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "CANDIDATE_BLOCK", 64)
    monkeypatch.setattr(search, "QUERY_BLOCK", 5)
    values = np.random.default_rng(2).normal(size=(300, 20)).astype(np.float32)
    values[50:90] = values[3]
    values[7] = 0
    rows = [(i, list(map(float, row))) for i, row in enumerate(values)]
    bad = [(1000, None), (1001, [float("nan")] * 20), (1002, [None] + [1.0] * 19), (None, rows[0][1]), rows[4]]
    frame = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>").repartition(4)
    found = search.top_products(frame, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect()
    whole = np.floor(1024 * values.astype(np.float64)).astype(np.int64)
    expected = []
    for query in range(0, 300, 20):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:10]
        expected += [(query, rank, i, scores[i]) for rank, i in enumerate(order, 1)]
    assert [tuple(row) for row in found] == expected


def test_no_usable_vector_gives_no_result(spark):
    frame = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert search.top_products(frame, F.lit(True), k=3).count() == 0

"""Vector search over several blocks of queries and candidates."""

from tablesight.operators.search import cosine_top_k


def test_no_block_is_lost_between_partitions(spark):
    asked = [(i, [1.0, i / 10], f"d{i % 2}" if i % 3 else None, 200) for i in range(12)]
    held = [(i, [i / 50, 1.0 - i / 100], f"d{i % 2}") for i in range(100)]
    queries = spark.createDataFrame(asked, "request_id long, query_vector array<double>, dataset string, max_results int")
    candidates = spark.createDataFrame(held, "vector_id long, vector array<double>, dataset string")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {(r.request_id, r.vector_id) for r in cosine_top_k(queries, candidates, block_rows=4).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert found == {(q, c) for q, _, scope, _ in asked for c, _, of in held if scope in (None, of)}

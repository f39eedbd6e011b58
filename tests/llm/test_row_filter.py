from payrecon.llm.row_filter import likely_among


def test_all_wanted_rows_and_few_others_pass(spark):
    rows = spark.range(200_000).selectExpr("id as doc_id", "'t' as text", "1 as bitmap", "2 as place")
    rows = rows.union(spark.sql("SELECT NULL, 't', 1, 2"))
    wanted = rows.where("doc_id % 50 = 0 or doc_id is null").select("doc_id")
    passed = likely_among(rows, wanted, "doc_id")
    assert passed.columns == rows.columns
    ids = {r["doc_id"] for r in passed.select("doc_id").collect()}
    assert ids >= set(range(0, 200_000, 50)) and len(ids) < 4_100 and None not in ids
    assert likely_among(rows, wanted.limit(0), "doc_id").isEmpty()

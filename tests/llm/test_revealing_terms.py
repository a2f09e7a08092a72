"""Terms that give an entity away are counted in all documents that hold it."""

from rankstats.llm.personal import revealing_terms


def test_terms_count_in_documents_that_are_copies_only_around_the_entity(spark):
    # Made-up texts: three share their words near the address and differ behind them; the first lacks the telling term.
    near = "please send the signed form and all of the other papers that we asked for to ada@example.org before the end of next week or call the front desk of the main office "
    texts = [
        near + "while rain fell over quiet hills and rivers rose",
        near + "because zanzibar hosts many ships under bright lanterns each summer",
        near + "although nobody in zanzibar sold green apples during winter storms",
        "old maps of zanzibar were drawn by ada@example.org using ink from distant markets",
    ]
    rows = list(enumerate(texts + [f"filler number {i}" for i in range(996)]))
    found = revealing_terms(spark.createDataFrame(rows, "doc_id long, text string").repartition(1).sortWithinPartitions("doc_id"))
    assert {r.doc_id: "zanzibar" in r.terms for r in found.collect()} == dict.fromkeys(range(4), True)

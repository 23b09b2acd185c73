from collections import Counter

from basketwise.llm.repeats import MAX_IDENTICAL_ROWS, salt_duplicates
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df


def test_salting_preserves_all_rows_and_limits_identical_rows(spark, either_way):
    rows = [
        *EDGE_CASE_ROWS,
        *[(None, None)] * 101,
        *[(77, "again")] * 49,
        (77, "once"),
        *[(78, "few")] * MAX_IDENTICAL_ROWS,
    ]
    salted_rows = salt_duplicates(
        create_documents_df(spark, rows).select("doc_id", "text")
    ).collect()
    assert Counter((row.doc_id, row.text) for row in salted_rows) == Counter(rows)
    assert max(Counter(salted_rows).values()) == MAX_IDENTICAL_ROWS
    assert sorted(row["copy"] for row in salted_rows if row.text == "again") == list(
        range(49)
    )

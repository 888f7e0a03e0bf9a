import pytest

from shelfscope.llm import documents
from tests.support import make_df, physical_plan, collect_rows

ROWS = [(1, "a"), (1, "b"), (2, "c"), (3, None), (4, "d")]


@pytest.mark.parametrize("bound", [1, 2], ids=["beyond the bound", "within the bound"])
def test_broadcasts_keys_only_within_limit_and_matches_plain_join(
    spark, as_if_large, monkeypatch, bound
):
    monkeypatch.setattr(documents, "MAX_BROADCAST_KEYS", bound)
    df = make_df(spark, "key long, text string", ROWS)
    findings = make_df(spark, "key long, mark int", [(1, 10), (3, 30)])
    duplicated_findings = findings.union(findings)
    results = {
        "left_semi": documents.filter_by_keys(df, duplicated_findings),
        "left_anti": documents.filter_by_keys(df, duplicated_findings, "left_anti"),
        "left": documents.with_findings(df, findings),
    }
    for join_type, result in results.items():
        assert ("BroadcastExchange" in physical_plan(result)) == (bound == 2)
        assert collect_rows(result) == collect_rows(df.join(findings, "key", join_type))


def test_joins_with_empty_findings(spark):
    df = make_df(spark, "key long, text string", ROWS)
    empty_findings = make_df(spark, "key long, n int", [])
    assert collect_rows(documents.filter_by_keys(df, empty_findings)) == []
    assert (
        collect_rows(documents.filter_by_keys(df, empty_findings, "left_anti")) == ROWS
    )
    assert collect_rows(documents.with_findings(df, empty_findings)) == [
        (*row, None) for row in ROWS
    ]

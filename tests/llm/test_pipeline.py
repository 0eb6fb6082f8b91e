import pytest

import corpus_pipeline
from starloom.llm.frames import materialize
from starloom.llm.queries import read_table
from tests.llm import brute_force
from tests.llm.support import make_edge_case_documents, add_conflicting_columns
from tests.support import listed


def test_each_stage_processes_previous_stage_output(spark, data_root):
    data_dir = data_root / "sf0.001"
    # The email address is synthetic test data.
    edge_cases_df = make_edge_case_documents(spark, "write to a@b.c").withColumnRenamed(
        "doc_id", "number"
    )
    edge_cases_df = edge_cases_df.selectExpr("* EXCEPT (number)", "-number AS doc_id")
    docs_df = add_conflicting_columns(
        read_table(spark, data_dir, "documents")
    ).unionByName(edge_cases_df, True)
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        # The smallest scale factor has too few toxic documents to train on.
        results.append(materialize(stage(spark, results[-1], data_root / "sf0.01")))
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    original, non_toxic, deduplicated, redacted, sampled = (
        dict(listed(result.dropna(subset="doc_id"), "doc_id", "text"))
        for result in results[:-1]
    )

    labels = dict(listed(read_table(spark, data_dir, "labels"), "doc_id", "toxic"))
    assert {
        labels[doc_id]
        for doc_id in (original.keys() - non_toxic.keys()) & labels.keys()
    } == {1}
    assert set(deduplicated) == set(brute_force.cluster_duplicates(non_toxic).values())
    assert results[2].count() == results[3].count() == len(deduplicated)
    for doc_id, text in deduplicated.items():
        assert not brute_force.spans(redacted[doc_id], brute_force.PII_PATTERNS)
        had_no_pii = not brute_force.spans(text, brute_force.PII_PATTERNS)
        assert (redacted[doc_id] == text) == had_no_pii
    assert results[3].filter("NOT n_chars <=> length(text)").isEmpty()
    assert sampled.items() <= redacted.items()
    assert len(sampled) == pytest.approx(len(redacted) / 2, rel=0.3)
    assert {doc_id for doc_id, in listed(results[-1], "doc_id")} == set(sampled)


def test_empty_input_tables_produce_empty_output(spark, data_root, tmp_path):
    for table_name in ("documents", "labels"):
        empty_df = read_table(spark, data_root / "sf0.001", table_name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{table_name}.parquet"))
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in pieces_df.columns and pieces_df.count() == 0

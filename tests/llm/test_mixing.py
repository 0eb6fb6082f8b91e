import pytest
from pyspark.sql import functions as F

from starloom.llm import mixing
from starloom.llm.mixing import (
    MarginalTarget,
    calibrate,
    sample_mixture,
    classify_topic,
)
from starloom.llm.queries import source_mix
from tests.llm.support import documents, make_edge_case_documents
from tests.support import collect_multiset, listed, capture_spark_events


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a skewed corpus: one source has over half the rows, and language depends on source."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 8 THEN 'books' END AS source",
        "IF(id % 7 < IF(id % 10 < 6, 5, 3), 'en', 'fr') AS lang",
        "IF(id % 3 = 0, 'law', 'misc') AS topic",
        "1 + id % 11 AS n_tokens",
    )


def shares(rows, column, weight):
    sums = dict(listed(rows.groupBy(column).agg(F.sum(weight))))
    return {value: total / sum(sums.values()) for value, total in sums.items()}


def test_sample_matches_marginal_targets_regardless_of_partitioning(corpus):
    marginals = [
        MarginalTarget("source", {"web": 0.4}),
        MarginalTarget("lang", exponent=0),
        MarginalTarget("topic"),
    ]
    sampled_df = sample_mixture(corpus, marginals, 0.4, F.col("n_tokens"))
    expected = {
        "source": {"web": 0.4, "books": 0.3, None: 0.3},
        "lang": {"en": 0.5, "fr": 0.5},
        "topic": {"law": 1 / 3, "misc": 2 / 3},
    }
    for column, targets in expected.items():
        assert shares(sampled_df, column, F.col("n_tokens")) == pytest.approx(
            targets, abs=0.01
        )
    assert sampled_df.count() == pytest.approx(24_000, rel=0.02)
    assert collect_multiset(
        sample_mixture(corpus.repartition(3), marginals, 0.4, F.col("n_tokens"))
    ) == collect_multiset(sampled_df)


def test_calibration_caps_probability_at_one_and_drops_zero_share_values(corpus):
    marginal = MarginalTarget("source", {"books": 0.8, "web": 0, "absent": 0.1})
    cells_df = calibrate(corpus, [marginal], 0.5, F.col("n_tokens"))
    probabilities = dict(listed(cells_df, F.col("level_0")[0], "probability"))
    assert probabilities == pytest.approx({"books": 1, "web": 0, None: 0.5}, abs=0.001)


@pytest.mark.parametrize("cells_per_task", [100, 4])
def test_calibration_avoids_broadcast_exchange(
    spark, corpus, tmp_path, monkeypatch, cells_per_task
):
    monkeypatch.setattr(mixing, "_CELLS_PER_TASK", cells_per_task)
    marginals = [
        MarginalTarget("source", exponent=0),
        MarginalTarget("lang", {"en": 0.6}),
    ]
    cells_df, events = capture_spark_events(
        spark, tmp_path, lambda: calibrate(corpus, marginals, 0.3, F.col("n_tokens"))
    )
    plans = [plan for event in events if (plan := event.get("physicalPlanDescription"))]
    assert plans and not any("BroadcastExchange" in plan for plan in plans)
    expected_tokens = F.col("tokens") * F.col("probability")
    source_shares, language_shares = (
        shares(cells_df, F.col(f"level_{i}")[0], expected_tokens) for i in range(2)
    )
    assert source_shares == pytest.approx(
        dict.fromkeys(["web", "books", None], 1 / 3), abs=0.001
    )
    assert language_shares == pytest.approx({"en": 0.6, "fr": 0.4})


def test_classifies_topics_by_keyword(spark):
    docs_df = documents(spark, ["A LICENSE and a theorem", "the Theorem", "", None])
    topics = listed(docs_df.orderBy("doc_id").select(classify_topic(F.col("text"))))
    assert topics == [("legal",), ("science",), ("general",), ("general",)]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark, "word " * 100_000)
    marginals = [MarginalTarget("text"), MarginalTarget("rate")]
    assert collect_multiset(
        sample_mixture(docs_df, marginals, 1.0)
    ) == collect_multiset(docs_df)
    assert (
        sample_mixture(docs_df, marginals, 0.5, F.lit(None).cast("long")).count() == 0
    )
    assert sample_mixture(docs_df.limit(0), marginals, 0.5).count() == 0


def test_source_mix_downweights_large_sources_and_languages(spark, data_root):
    mix_df = source_mix(spark, data_root / "sf0.01")
    for column, exponent in {"source": 0.5, "lang": 0.7, "topic": 0.9}.items():
        input_shares = shares(mix_df, column, "n_tokens")
        smoothed_weights = {
            name: share**exponent for name, share in input_shares.items()
        }
        targets = {
            name: weight / sum(smoothed_weights.values())
            for name, weight in smoothed_weights.items()
        }
        calibrated_shares = shares(
            mix_df, column, F.col("n_tokens") * F.col("probability")
        )
        assert calibrated_shares == pytest.approx(targets, rel=0.005)

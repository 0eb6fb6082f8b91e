"""Verify that packed broadcast joins match regular joins and respect size limits."""

import pytest
from pyspark.sql import functions as F

from starloom.operators import packed
from starloom.operators.asof import join_as_of
from tests.support import collect_multiset, make_df, get_physical_plan


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    return session


@pytest.fixture(params=["sparse", "crowded"])
def any_packs(request, monkeypatch):
    if request.param == "crowded":
        monkeypatch.setattr(packed, "_PACKS", 2)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_packed_join_matches_regular_join(session, any_packs, how):
    large_df = session.range(300).selectExpr("string(nullif(id % 100, 7)) AS key", "id")
    lookup_rows = [(str(key), -key) for key in range(0, 150, 9)]
    lookup_df = make_df(
        session,
        "key string, value int",
        *lookup_rows,
        ("9", None),
        ("9", -9),
        (None, 2),
    )
    assert collect_multiset(
        packed.packed_join(large_df, lookup_df, "key", how)
    ) == collect_multiset(large_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("value", ["nullif(id, 5)", "struct(id, string(id) AS text)"])
def test_packed_as_of_join_matches_shuffle_join(
    session, large_scale_spark, any_packs, value
):
    def build_as_of_join(spark):
        df = spark.range(900).selectExpr(
            "nullif(id % 13, 2) AS key", "nullif(id % 70, 9) AS at"
        )
        versions_df = spark.range(60).selectExpr(
            "int(nullif(id % 10, 3)) AS member", "id AS start", f"{value} AS value"
        )
        return join_as_of(
            df, versions_df, "key", lambda start: start <= F.col("at"), "found"
        )

    packed_df = build_as_of_join(session)
    shuffled_df = build_as_of_join(large_scale_spark)
    assert "hashpartitioning(key" not in get_physical_plan(packed_df)
    assert packed_df.dtypes == shuffled_df.dtypes
    assert collect_multiset(packed_df) == collect_multiset(shuffled_df)


def test_fits_packed_join_enforces_size_limits(session, large_scale_spark, monkeypatch):
    monkeypatch.setattr(packed, "_MOST_BYTES", 80_000)
    assert packed.fits_packed_join(session.range(10_000), "id")
    assert not packed.fits_packed_join(session.range(10_001), "id")
    assert not packed.fits_packed_join(
        session.range(100).selectExpr("id", "repeat('x', 800) t"), "id"
    )
    assert not packed.fits_packed_join(
        session.range(2_000).selectExpr("id * 0 AS id"), "id"
    )
    assert not packed.fits_packed_join(large_scale_spark.range(10), "id")


def test_partially_packed_as_of_join_matches_shuffle_join(
    session, large_scale_spark, any_packs, monkeypatch
):
    monkeypatch.setattr(packed, "_MOST_BYTES", 1_000)

    def build_as_of_join(spark):
        df = spark.range(900).selectExpr(
            "nullif(id % 13, 2) AS key", "nullif(id % 70, 9) AS at"
        )
        versions_df = spark.range(60).selectExpr(
            "int(nullif(id % 10, 3)) AS member", "id AS start", "nullif(id, 5) AS value"
        )
        return join_as_of(
            df, versions_df, "key", lambda start: start <= F.col("at"), "found", df
        )

    partially_packed_df = build_as_of_join(session)
    shuffled_df = build_as_of_join(large_scale_spark)
    assert "Union" in get_physical_plan(partially_packed_df)
    assert partially_packed_df.dtypes == shuffled_df.dtypes
    assert collect_multiset(partially_packed_df) == collect_multiset(shuffled_df)

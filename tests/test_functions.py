from datetime import UTC, date, datetime
from decimal import Decimal
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from starloom.functions import hashing, masks
from starloom.functions.dates import date_from_key, date_key, column_as_date
from starloom.functions.parsing import parse_text
from starloom.functions.text import transform_text
from tests.support import make_df, listed


def hex_digest(text):
    return sha256(text.encode()).hexdigest()


def apply_to_values(spark, column_fn, values):
    df = make_df(spark, "v string", *[(value,) for value in values])
    return dict(listed(df, "v", column_fn(F.col("v"))))


def test_hashes_concatenate_values_with_documented_separators(spark):
    df = make_df(
        spark, "a string, b string, c date", ("North Mart", None, date(2026, 3, 16))
    )
    hash_columns = [
        hashing.attribute_hash("abc"),
        hashing.digest(hashing.business_key("abc")),
    ]
    assert listed(df, *hash_columns) == [
        (hex_digest("North Mart||||2026-03-16"), hex_digest("North Mart||2026-03-16"))
    ]


def test_resolution_hash_omits_null_key_and_its_separator(spark):
    schema = "transaction_hash string, dimension_name string, natural_key string"
    df = make_df(spark, schema, ("t", "customer", "C9"), ("t", "customer", None))
    assert listed(df, hashing.resolution_hash()) == [
        (hex_digest("t|customer|C9"),),
        (hex_digest("t|customer"),),
    ]


@pytest.mark.parametrize(("strict", "different"), [(False, 2), (True, 4)])
def test_business_key_avoids_collisions_only_in_strict_mode(spark, strict, different):
    df = make_df(
        spark, "a string, b string", ("x|y", "z"), ("x", "y|z"), ("", None), (None, "")
    )
    assert df.select(hashing.business_key("ab", strict)).distinct().count() == different


def test_trim_removes_only_ascii_spaces(spark):
    expected = {
        " jpy ": "JPY",
        "\tjpy\u3000": "\tJPY\u3000",
        "  ": "",
        "ß": "SS",
        None: None,
    }
    assert (
        apply_to_values(
            spark, lambda col: transform_text(col, ["trim", "upper"]), expected
        )
        == expected
    )


# The names and email addresses are synthetic.
@pytest.mark.parametrize(
    ("mask", "expected"),
    [
        ("name", {"North Mart": "N********t", "Al": "Al", "A": "AA", "": ""}),
        ("name", {"𠮷a𠮷": "𠮷*𠮷"}),
        (
            "email",
            {"kim@example.com": "***@example.com", "kim": "***@", "a@b@c": "***@b"},
        ),
        ("partial", {"C100": "C1***", "C": "C***", "": "***"}),
        ("sha256", {"Kim": hex_digest("Kim")}),
    ],
)
def test_masks_obfuscate_values_and_preserve_nulls(spark, mask, expected):
    expected = {**expected, None: None}
    assert (
        apply_to_values(spark, lambda _: F.expr(masks.mask_sql("v", mask)), expected)
        == expected
    )


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            [
                "2026-02-29",
                "2026-1-5",
                "2026",
                " 2026-01-05",
                "2026-01-05\n",
                "0000-01-01",
            ],
        ),
        (
            "int",
            {"+7": 7, "-2147483648": -(2**31)},
            ["2147483648", "2.5", " 1", "1e3", "１", ""],
        ),
        (
            "decimal(6,2)",
            {
                "1,234.565": Decimal("1234.57"),
                "-0.005": Decimal("-0.01"),
                "1E+3": Decimal(1000),
            },
            ["9999.995", "n/a", "¥5", "1 ", ",", "1e999999999"],
        ),
        ("boolean", {"true": True}, ["maybe"]),
        ("double", {"1.5": 1.5}, ["much"]),
    ],
)
def test_parse_text_returns_null_for_invalid_input(spark, kind, good, bad):
    expected = {**good, **dict.fromkeys(bad)}
    assert (
        apply_to_values(
            spark, lambda col: parse_text(col, DataType.fromDDL(kind)), expected
        )
        == expected
    )


def test_parse_text_uses_configured_date_format(spark):
    expected = {"16.03.2026": date(2026, 3, 16), "2026-03-16": None, "31.02.2026": None}
    data_type = DataType.fromDDL("date")
    formats = {"dateFormat": "dd.MM.yyyy"}
    assert (
        apply_to_values(
            spark, lambda col: parse_text(col, data_type, formats), expected
        )
        == expected
    )


def test_column_as_date_uses_utc_regardless_of_session_timezone(large_scale_spark):
    timestamps = [
        datetime(2026, 3, 16, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC),
    ]
    df = make_df(large_scale_spark, "t timestamp", *[(ts,) for ts in timestamps])
    assert listed(df, column_as_date(df, "t")) == [(ts.date(),) for ts in timestamps]


def test_date_key_round_trip(spark):
    df = make_df(spark, "d date", (date(2026, 3, 6),), (date(9999, 12, 31),), (None,))
    keyed_df = df.withColumn("k", date_key("d"))
    assert listed(keyed_df, "k") == [(20260306,), (99991231,), (None,)]
    assert listed(keyed_df, date_from_key("k")) == listed(df)

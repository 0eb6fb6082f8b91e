import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from starloom.llm.queries import read_table, token_counts
from starloom.llm.token_counts import count_tokens
from starloom.llm.tokenizer import tokenizer_file
from tests.llm.support import documents, make_edge_case_documents, make_edge_case_rows
from tests.support import collect_multiset, listed


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: (len((text or "").encode()), len(tokenizer.encode(text or "")))


@pytest.mark.parametrize("broadcast_bytes", [0, 2_000, 10**7])
def test_counts_match_reference_tokenizer_on_edge_case_text(
    large_scale_spark, path, count, broadcast_bytes
):
    rng = random.Random(4)
    parts = [
        *" \n\t\r\x0b\x1c\x85\xa0\u2028\u3000\u180e\0'aZé\u0301字²٣7!😀\U00031350\U0001e4f0"
    ]
    parts += ["'s", "'LL", "  ", " the", "<|endoftext|>", "<|end"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000)]
    texts += ["ab" * 20_000, " " * 5_000 + "x", "many words " * 20_000]
    counts_df = count_tokens(documents(large_scale_spark, texts), path, broadcast_bytes)
    assert sorted(listed(counts_df)) == [
        (doc_id, *count(text)) for doc_id, text in enumerate(texts)
    ]


def test_handles_edge_case_rows_and_empty_input(spark, path, count):
    docs_df = make_edge_case_documents(spark, "so so unusual")
    expected = Counter(
        (doc_id, *count(text)) for doc_id, text in make_edge_case_rows("so so unusual")
    )
    assert collect_multiset(count_tokens(docs_df, path)) == expected
    assert count_tokens(docs_df.limit(0), path).count() == 0


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, ["x"]), tokenizer_file("word_bpe_49k.json"))


def test_corpus_report_matches_reference_tokenizer(spark, data_root, count):
    docs = listed(
        read_table(spark, data_root / "sf0.001", "documents"), "doc_id", "text"
    )
    expected = [(doc_id, *count(text), count(text)[1] > 1024) for doc_id, text in docs]
    assert sorted(listed(token_counts(spark, data_root / "sf0.001"))) == sorted(
        expected
    )

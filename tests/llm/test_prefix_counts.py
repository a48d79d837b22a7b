"""Token counts of prefixes against encoding every prefix."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ludica.llm.prefix_counts import PrefixCounter, longest_prefix, prefix_counts, token_count_report, tokens_in_prefix
from tests.llm.corpus import ODD_TEXTS, documents, odd_documents, prose

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = ["a", "the", " The", "ing", "'re", "'s", "'", "ll", " ", "  ", "\n", "\t", "\r\n", "\x85", "\xa0", "　", "é", "×",
          "漢字", "\U0001f600", "<|endoftext|>", "<|endof", ".", "...", "=====", "123", "\x1c", "\x00", "aaaa", "Ñandú"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(PATH)


def tokens(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=12).map("".join) | st.text(max_size=12))
def test_counts_equal_those_of_every_prefix(tokenizer, counter, text):
    assert counter.counts(text).tolist() == [tokens(tokenizer, text[:i]) for i in range(len(text) + 1)]


def test_stored_steps_answer_questions(spark, tokenizer):
    texts = [*ODD_TEXTS, "don't we're <|endoftext|> stop", "  indented\n\n\tlines  ", "----------------------------------"]
    got = (prefix_counts(documents(spark, texts), PATH)
           .withColumn("first_ten", tokens_in_prefix("steps", 10)).withColumn("cut", longest_prefix("steps", 5)).collect())
    assert len(got) == len(texts)
    for row in got:
        text = texts[row["doc_id"]] or ""
        assert row["n_bytes"] == len(text.encode()) and row["n_tokens"] == tokens(tokenizer, text)
        assert len(row["steps"]) == len(text) and row["first_ten"] == tokens(tokenizer, text[:10])
        if len(text) < 100:
            assert row["cut"] == max(i for i in range(len(text) + 1) if tokens(tokenizer, text[:i]) <= 5)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    odd = odd_documents(spark)
    assert prefix_counts(odd, PATH).count() == odd.count()
    assert prefix_counts(odd.limit(0), PATH).count() == 0


def test_report_flags_texts_over_the_limit(spark, tokenizer, tmp_path):
    texts = [None, "", prose(3, 40), prose(4, 900)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    got = token_count_report(spark, str(tmp_path)).orderBy("doc_id").collect()
    counts = [tokens(tokenizer, t) for t in texts]
    assert [(r["n_tokens"], r["over_limit"]) for r in got] == [(n, n > 512) for n in counts]
    assert {r["over_limit"] for r in got} == {True, False}


def test_forgotten_pieces_are_learnt_again(spark, tokenizer, monkeypatch):
    monkeypatch.setattr("ludica.llm.prefix_counts.REMEMBERED_PIECES", 3)
    counter = PrefixCounter(PATH)
    for start in range(4):
        steps, bounds = counter.steps(pa.array([prose(start, 30), None, "é, a"]))
        assert steps[:bounds[1]].sum() == tokens(tokenizer, prose(start, 30))
        assert steps[bounds[2]:].sum() == tokens(tokenizer, "é, a")

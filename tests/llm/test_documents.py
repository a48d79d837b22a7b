"""Corpus operators against brute force on small tables with odd rows."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ludica.llm import (line_cleaning, line_quality, near_copies, range_coding, repeated_text, secret_scan,
                        sequence_packing, shards, source_mix, token_files)
from ludica.llm.saved import new_table_path
from ludica.llm.tokens import WordEncoder
from tests.llm.corpus import ODD_TEXTS, documents, odd_documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_ids(text, end):
    return Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids + [end]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_repeated_text_equals_a_search_of_all_windows(spark):
    passage = prose(5, 120)
    texts = ["a" * 900, "a" * 399, "ab" * 300, None, "", "x" * 250 + "ab" * 250, "é" * 500, "q" + "é" * 230 + "z",
             "before " + passage, passage + " after", passage[100:600], prose(6, 300), prose(6, 300)]
    data = [(text or "").encode() for text in texts]
    seen = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    expected = []
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for at in range(len(d) - 399):
            if seen[d[at:at + 400]] > 1:
                gone[at:at + 400] = True
        kept = bytes(b for b, out in zip(d, gone) if not out)
        expected.append((i, len(d), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    got = repeated_text.find_repeats(documents(spark, texts)).collect()
    assert sorted((r["doc_id"], r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in got) == expected


def test_mix_nears_its_targets(spark):
    docs = documents(spark, [prose(i, 20 + i % 50) for i in range(600)], ("b", "a", "d", None, "c"))
    sizes = source_mix.word_sizes(docs)
    targets = {r["source"]: r for r in source_mix.source_targets(sizes).collect()}
    total = sum(r["source_size"] for r in targets.values())
    assert sum(r["target"] for r in targets.values()) == pytest.approx(total)
    assert targets["a"]["target"] / targets["b"]["target"] == pytest.approx(2.5)
    mixed = source_mix.mix_sources(docs)
    assert mixed.columns == docs.columns
    taken = dict(mixed.groupBy("source").agg(F.sum(source_mix.count_words(F.col("text")))).collect())
    for source, row in targets.items():
        assert taken[source] == pytest.approx(row["target"], rel=0.05)
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3


def test_capped_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490)], "source string, size long")
    got = {r["source"]: r["target"] for r in source_mix.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 30, "b": 970 * 2 / 3, "c": 970 / 3})


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [prose(i, 10 + i % 90) for i in range(400)] + [prose(1, 40)] * 30
    got = shards.shard_documents(documents(spark, texts), 4).toPandas()
    sums = got.groupby("shard")["size"].sum()
    assert sums.max() - sums.min() < 0.02 * sums.mean()
    assert all(sorted(part) == list(range(len(part))) for _, part in got.groupby("shard")["slot"])
    assert got.groupby("text_crc32")["shard"].nunique().max() == 1


def test_a_group_larger_than_its_share_is_split(spark):
    got = shards.shard_documents(documents(spark, ["the same text"] * 800 + [prose(i, 3) for i in range(200)]), 4)
    sums = [r[0] for r in got.groupBy("shard").agg(F.sum("size")).select("sum(size)").collect()]
    assert len(sums) == 4 and max(sums) < 1.4 * min(sums)


def test_a_group_that_fits_a_shard_stays_whole(spark):
    texts = [f"{prose(i, 40)} {i}" for i in range(4000)] + [prose(9999, 40)] * 100 + [None] * 90 + [prose(10001, 40)] * 110
    got = shards.shard_documents(documents(spark, texts)).collect()
    for start, end in ((4000, 4100), (4100, 4190), (4190, 4300)):
        assert len({r["shard"] for r in got if start <= r["doc_id"] < end}) == 1
    sizes = np.bincount([r["shard"] for r in got], [r["size"] for r in got])
    assert len(sizes) == 16 and sizes.max() < 1.02 * sizes.min()


def test_secrets_have_exact_places(spark):
    # Invented credentials.
    texts = ['é token = "04dbebab91ab85687d33eeaaf9ac" x', "secret=token:abcdefgh", "PASSWORD:abc api_key='abcdef'",
             "AKIA" + "Z9" * 8 + " AKIA12", "0" * 23 + " " + "f" * 24, None, ""]
    got = {r["doc_id"]: [(s["start"], s["kind"], s["end"]) for s in r["spans"] if s["kind"] < 3]
           for r in secret_scan.scan(documents(spark, texts)).collect()}
    assert got == {0: [(2, 0, 39), (11, 2, 39)], 1: [], 2: [(13, 0, 28)], 3: [(0, 1, 20)], 4: [(24, 2, 48)], 5: [], 6: []}
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(documents(spark, texts)).collect()}
    assert masked[0] == 'é [SECRET]" x' and masked[5] is None and masked[1] == texts[1]


def test_random_strings_differ_from_identifiers(spark):
    letters = np.random.default_rng(3)
    alphabet = np.array(list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"))
    noise = ["".join(letters.choice(alphabet, 30)) for _ in range(60)]
    names = [f"{a}_{b}_{c}_value" for a in ("reader", "window", "column") for b in ("number", "offset", "schema")
             for c in ("before", "inside", "length")]
    samples = spark.createDataFrame([(s, True) for s in noise[10:]] + [(s, False) for s in names[5:]],
                                    "value string, is_random boolean")
    spans = {r["doc_id"]: len(r["spans"]) for r in
             secret_scan.scan(documents(spark, noise[:10] + names[:5]), samples).collect()}
    assert spans == {i: int(i < 10) for i in range(15)}


def test_underlines_dates_and_numbers_are_no_secrets(spark):
    # Invented credentials; the last ones have no known shape.
    draws = np.random.default_rng(8)
    alphabet = np.array(list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"))
    keys = ["".join(draws.choice(alphabet, 32)) for _ in range(60)]
    plain = ["=" * 20, "-" * 40, "978-0-306-40615-7-2024", "2024-05-12-meeting-notes", "2024-05-12/2024-06-13",
             "docs/2024/05/12/summary", "1234567890123456789012", "see 9f1c2e77-03ab-4d5e-8b1a-6c0d9e2f4a71.",
             "runs/0b7e4c12-9d3f-4a68-b5e0-1f2a3b4c5d6e/log", "id=E3B0C442-98FC-1C14-9AFB-F4C8996FB924"]
    names = [f"{a}_{b}_value" for a in ("reader", "window", "column") for b in ("number", "offset", "schema")]
    texts = plain + [f"token = {key}" for key in keys[:40]] + names * 20 + keys[40:]
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(documents(spark, texts)).collect()}
    assert [masked[i] for i in range(len(plain))] == plain
    assert [masked[i] for i in range(len(texts) - 20, len(texts))] == ["[SECRET]"] * 20


def test_quality_holds_on_unseen_documents(spark):
    good = ["\n".join(f"{prose(i + j, 12).capitalize()}." for j in range(4)) for i in range(120)]
    bad = ["\n".join(prose(i + j, 12).replace(" ", " | ") for j in range(4)) for i in range(120)]
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(240)] + [(0, None), (None, 1)],
                                   "doc_id long, quality int")
    scored = line_quality.score_quality(docs, line_quality.train(docs, labels))
    assert scored.columns == [*docs.columns, "quality_score"]
    unseen = scored.where(line_quality.held_out(F.col("doc_id"))).collect()
    assert len(unseen) > 50 and all((r["quality_score"] >= 0.5) == (r["doc_id"] < 120) for r in unseen)


def test_a_document_of_too_many_lines_leaves_room_for_others(spark, monkeypatch):
    monkeypatch.setattr(line_quality, "TRAINING_LINES", 200)
    ids = spark.range(60).where(~line_quality.held_out(F.col("id")))
    first = ids.orderBy(F.xxhash64("id")).first()[0]
    texts = [prose(i, 12) if i % 2 else prose(i, 12).replace(" ", " | ") for i in range(60)]
    texts[first] = "\n" * 300
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    assert line_quality.train(documents(spark, texts), labels).weights.any()


def test_marginals_equal_a_sum_over_all_paths():
    scores, ties = np.array([0.3, -1.0, 2.0, 0.5]), np.array([[0.4, -0.2], [0.1, 0.9]])
    good, moves = line_quality.forward_backward(scores, np.array([0, 3, 4]), ties)
    paths = [(a, b, c) for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    weight = np.array([np.exp(np.dot(p, scores[:3]) + ties[p[0], p[1]] + ties[p[1], p[2]]) for p in paths])
    assert good[:3] == pytest.approx((weight[:, None] * np.array(paths)).sum(axis=0) / weight.sum())
    assert good[3] == pytest.approx(1 / (1 + np.exp(-0.5))) and moves.sum() == pytest.approx(2)


def test_token_files_round_trip(spark):
    path = new_table_path(spark, "test")
    docs = odd_documents(spark)
    token_files.write_token_files(docs, path, TOKENIZER)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    texts = [ODD_TEXTS[8]] + [t for i, t in enumerate(ODD_TEXTS) for _ in range(1 + (i == 9))]
    assert [r["doc_id"] for r in got] == [None, *sorted([*range(len(ODD_TEXTS)), 9])]
    place = 0
    for row, text in zip(got, texts):
        ids = token_ids(text, token_files.END_ID)
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (place, len(ids), crc(ids))
        place += len(ids)


def test_words_are_encoded_as_written():
    texts = ["<|ENDOFTEXT|>", "J\u030c", "H\u0331", "T\u0308", "<|endoftext|>", "The END. THE end, Fin."]
    ids, bounds = WordEncoder(TOKENIZER).encode(pa.array(texts), 0)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [token_ids(text, 0) for text in texts]


def test_range_coding_round_trip_and_damage():
    draws = np.random.default_rng(1)
    for size in (1, 257, 600_000):
        ids = np.minimum(draws.zipf(1.3, size), 49_000).astype(np.uint32)
        coded = range_coding.encode(ids)
        assert (range_coding.decode(coded) == ids).all()
    assert (range_coding.decode(coded, 1, 2) == ids[200_000:400_000]).all()
    with pytest.raises(ValueError):
        range_coding.decode(coded[:-9] + bytes(9))


def test_line_rules_count_like_plain_python(spark):
    texts = [*ODD_TEXTS, "x\n\nx\r\nx\nx\x0b", "a b c a b c"]
    got = {r["doc_id"]: r for r in line_cleaning.judge_documents(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {at + k for at in range(len(words) - 2) if windows[tuple(words[at:at + 3])] > 1 for k in range(3)}
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))


def test_paragraphs_may_mention_phrases_and_use_their_own_stops(spark):
    mention = f"{prose(1, 40)}, then log in to see more. {prose(2, 30)}."
    arabic = " ".join(f"\u0643\u062a\u0627\u0628{chr(0x627 + i % 20)}{chr(0x627 + i // 20)}"
                      for i in range(60)) + "\u06d4"
    texts = [mention, arabic, arabic[:-1], "\n".join(["Log in to see more."] * 3 + [f"Subscribe to list {i} today" for i in range(12)])]
    kept = {r["doc_id"]: r["kept"] for r in line_cleaning.judge_documents(documents(spark, texts)).collect()}
    assert kept == {0: True, 1: True, 2: False, 3: False}


def test_near_copies_equal_all_pairs(spark):
    def print_of(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0
    texts = [*ODD_TEXTS] + [prose(3, 300) + f" {i}" for i in range(40)] + [prose(i, 30) for i in range(20, 60)]
    prints = np.array([print_of(t) for t in texts], np.uint64)
    roots = np.arange(len(texts))
    for _ in texts:
        for i in range(len(texts)):
            near = np.bitwise_count(prints ^ prints[i]) <= 4
            roots[near] = roots[near].min()
    got = {r["doc_id"]: r for r in near_copies.near_copy_groups(documents(spark, texts)).collect()}
    assert [got[i]["fingerprint"] % (1 << 64) for i in range(len(texts))] == prints.tolist()
    assert [got[i]["component_id"] for i in range(len(texts))] == roots.tolist()
    kept = near_copies.keep_one_of_each(documents(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(roots.tolist()))


def test_packing_keeps_every_token_within_its_capacities(spark):
    docs = odd_documents(spark)
    packed = sequence_packing.pack_documents(docs, TOKENIZER, most_tokens=256, most_documents=3).toPandas()
    for _, run in packed.sort_values("offset").groupby("sequence_id"):
        assert run["length"].sum() <= 256 and len(run) <= 3
        assert run["offset"].tolist() == [0, *run["length"].cumsum()[:-1]]
    for i, text in enumerate(ODD_TEXTS):
        ids, rows = token_ids(text, 0), packed[packed["doc_id"] == i].drop_duplicates("piece").sort_values("piece")
        assert rows["ids_crc32"].tolist() == [crc(ids[at:at + 256]) for at in range(0, len(ids), 256)]


@pytest.mark.parametrize("cost", [None, 5000])
def test_best_fit_respects_attention_cost(cost):
    lengths = np.random.default_rng(2).integers(1, 70, 500)
    bins, _ = sequence_packing.best_fit(lengths, 100, 10, cost or 10_000)
    assert np.bincount(bins, lengths).max() <= 100 and np.bincount(bins).max() <= 10
    if cost:
        assert np.bincount(bins, lengths ** 2).max() <= cost
    else:
        assert bins.max() + 1 <= 1.02 * lengths.sum() / 100 + 1


@pytest.mark.parametrize("operator", [
    repeated_text.find_repeats, source_mix.mix_sources, shards.shard_documents, secret_scan.scan,
    secret_scan.mask_secrets, line_cleaning.judge_documents, line_cleaning.clean_lines, near_copies.near_copy_groups,
    near_copies.keep_one_of_each, sequence_packing.pack_documents])
def test_odd_and_empty_tables(spark, operator):
    odd = odd_documents(spark)
    operator(odd).write.format("noop").mode("overwrite").save()
    assert operator(odd.limit(0)).count() == 0


def test_features_of_lines_stay_finite():
    features, bounds, weight = line_quality.line_features(pa.array(ODD_TEXTS))
    assert np.isfinite(features).all() and bounds[-1] == len(features) == len(weight)


def test_columns_of_any_name_pass_unchanged(spark):
    own = ["document", "mix_rate", "mix_copy", "text_key", "kept_id", "kept_key", "quality_score", "seed", "source_size"]
    rows = odd_documents(spark).select("doc_id", "text", "source", *[F.concat(F.lit(c), "doc_id").alias(c) for c in own])
    labels = spark.createDataFrame([(i, i % 2) for i in range(14)], "doc_id long, quality int")
    field = line_quality.train(rows, labels)
    for kept in (source_mix.mix_sources(rows), near_copies.keep_one_of_each(rows), secret_scan.mask_secrets(rows),
                 line_quality.keep_good(rows, field, 0.0)):
        assert kept.columns == rows.columns and kept.count() > 0
        assert kept.drop("text").distinct().exceptAll(rows.drop("text").distinct()).count() == 0
    assert line_quality.keep_good(rows, field, 0.0).count() == rows.count()
    assert line_quality.keep_good(rows.limit(0), field).count() == 0

"""Operators on whole texts against plain Python versions, over made-up documents."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sluice.llm import likelihood, neardup, packing, similar, substrings, tokenfile
from sluice.llm.tokens import encoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"
BLANK = r"[^\x20\x09-\x0D]+"


def corpus(seed=3, size=60):
    """Made-up texts: nulls, blanks, copies, near copies and lines that many share."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    texts = [None, "", " \n\t ", "one", "Two words", "a a a a a a a a"]
    shared = " ".join(rng.choices(vocabulary, k=12))
    while len(texts) < size:
        kind = rng.random()
        if kind < 0.4 and len(texts) > 12:
            words = (rng.choice(texts[6:]) or "x").split(" ")
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
        else:
            lines = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(rng.randint(1, 5))]
            texts.append("\n".join(lines + [shared] * (kind > 0.7)))
    return texts


def frame(spark, texts):
    rows = [(i, t, "en", "made up", len(t or ""), 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def components(sets, percent):
    """Smallest index reachable over links of similar sets."""
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(sets))]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_equal_those_of_whole_texts(name):
    odd = ["a  b   c\n\n d \n \n x", "don't 've 's", "!\x1c! <|endoftext|> é ΣΑΣ", " a b ", "日本語 テスト",
           "one<|endoftext|>two <|startoftext|> three", "<|endoftext|>", "<|endoftext|"]
    plain = Tokenizer.from_file(tokenizer_file(name))
    for text in odd + [t or "" for t in corpus()]:
        assert np.frombuffer(encoder(tokenizer_file(name))(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(spark):
    texts = corpus(size=80) + ["long " * 500]
    rows = packing.pack_documents(frame(spark, texts), tokenizer_file("byte_bpe_50k.json"), capacity=128, group=20).collect()
    encode, seen, fills = encoder(tokenizer_file("byte_bpe_50k.json")), defaultdict(list), defaultdict(list)
    for r in rows:
        seen[r["doc_id"]].append((r["start"], r["length"], r["ids_crc32"]))
        fills[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids, at = encode(text or "") + bytes(4), 0
        for start, length, crc in sorted(seen[i]):
            assert start == at and crc == zlib.crc32(ids[4 * start:4 * (start + length)])
            at += length
        assert at == len(ids) // 4
    for places in fills.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 128
    assert len(fills) <= 1.05 * sum(r["length"] for r in rows) / 128 + 1


def test_shards_round_trip(spark, tmp_path):
    rng = np.random.default_rng(1)
    for n in (0, 1, 256, 3000):
        ids = np.where(rng.random(n) < 0.05, rng.integers(0, 2**32 - 1, n), rng.integers(100, 900, n)).astype("<u4")
        shard = tokenfile.Shard(tokenfile.encode_shard([None, 7], [n // 3, n - n // 3], ids))
        assert shard.doc_ids == [None, 7] and (shard.read(0, n) == ids).all()
        assert (shard.read(n // 4, n // 2) == ids[n // 4:n // 2]).all()
    texts, path = corpus(), f"{tmp_path}/shards"
    tokenfile.write_shards(frame(spark, texts), tokenizer_file("word_bpe_49k.json"), 2, path, shard_ids=300)
    rows = sorted(tokenfile.read_documents(spark.read.parquet(path)).collect())
    encode, at = encoder(tokenizer_file("word_bpe_49k.json")), 0
    for i, row in enumerate(rows):
        ids = encode(texts[i] or "") + (2).to_bytes(4, "little")
        assert tuple(row) == (i, at, len(ids) // 4, zlib.crc32(ids))
        at += len(ids) // 4


def test_near_duplicates_equal_all_pairs(spark):
    texts = corpus(size=120)
    sets = []
    for text in texts:
        words = re.findall(BLANK, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    want = {(i, len(s), c, i == c) for i, (s, c) in enumerate(zip(sets, components(sets, 80)))}
    assert {tuple(r)[:4] for r in neardup.near_duplicates(frame(spark, texts), width=4).collect()} == want


def test_a_pair_is_confirmed_once_though_its_sets_are_given_twice(spark):
    members = spark.createDataFrame([(1, [1, 2, 3, 4, 5]), (2, [1, 2, 3, 4]), (3, [1, 2, 9])] * 2, "item long, members array<long>")
    pairs = spark.createDataFrame([(2, 1), (3, 1)], "a long, b long")
    assert [tuple(r) for r in similar.similar_members(pairs, members, 80).collect()] == [(2, 1)]


def test_quality_rules_measure_whole_texts(spark):
    texts = corpus() + ["x y z\nx y z\n\n \n\n# $ |", "&%# " * 60]
    for r in likelihood.quality_rules(frame(spark, texts), frame(spark, texts).filter("doc_id % 2 = 0")).collect():
        text = texts[r["doc_id"]] or ""
        words = re.findall(BLANK, text)
        runs = Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(BLANK, line)]
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        assert tuple(r)[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                 len(lines) - len(set(lines)), len(again), failed)
        assert not (failed and r["kept"])


def test_repeated_passages_survive_insertions(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(5000)]
    passage = rng.sample(words, 50)
    texts = [" ".join(rng.sample(words, 80)) for _ in range(6)] + [None, ""]
    for i in (1, 4):
        texts[i] = " ".join(rng.sample(words, 10 + i) + passage + rng.sample(words, 20))
    rows = substrings.repeated_passages(frame(spark, texts)).collect()
    assert {(r["doc_id"], r["first_doc_id"], r["original"]) for r in rows} == {(1, 1, True), (4, 1, False)}
    assert all(25 <= r["words"] <= 50 for r in rows)


def test_dropping_repeated_passages_leaves_one_copy(spark):
    words = [f"w{i}" for i in range(400)]
    x, y, rest = words[:80], words[80:160], words[160:]
    texts = [rest[:50] + y + rest[50:70], x + y, rest[70:99] + x + rest[99:]]
    left = [list(t) for t in texts]
    for r in substrings.repeated_passages(frame(spark, [" ".join(t) for t in texts])).collect():
        if not r["original"]:
            left[r["doc_id"]][r["first_word"]:r["first_word"] + r["words"]] = [None] * r["words"]
    copies = Counter(w for t in left for w in t if w)
    assert all(copies[w] >= 1 for w in words)
    assert all(copies[w] == 1 for w in x[11:-11] + y[11:-11])


def test_runs_cross_the_network_once_by_digest_and_once_by_document(spark, capsys):
    substrings.repeated_passages(frame(spark, ["a b c"])).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_common_phrases_in_a_row_are_no_passage(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(9000)]
    whole = words[:200]
    parts = [rng.sample(words[200:], 30) + whole[k:k + 24] + rng.sample(words[200:], 30) for k in range(0, 180, 3)]
    assert substrings.repeated_passages(frame(spark, [" ".join(t) for t in [whole] + parts])).count() == 0


def test_one_row_of_each_class_of_near_copies_stays(spark):
    a, b, c = ("".join(f"{k}{i} " for i in range(40)) for k in "abc")
    rows = [(5, a), (5, a), (7, a + "end"), (None, a), (5, b), (None, c), (None, c), (None, c + "end"), (8, ""), (8, "")]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t), 0.5) for i, t in rows], SCHEMA).repartition(3)
    left = neardup.without_near_duplicates(docs)
    assert left.columns == docs.columns
    found = Counter((r["doc_id"], r["text"][:1]) for r in left.collect())
    assert found == {(5, "a"): 1, (5, "b"): 1, (None, "c"): 1, (8, ""): 2}

"""Filter chains against running every order document by document; all texts are made up."""

import random
from collections import Counter
from itertools import permutations

from sluice.llm import filteraudit


def fails(doc_id, text, ids_of):
    text = text or ""
    words = [w for w in text.translate({9: " ", 10: " ", 11: " ", 12: " ", 13: " "}).split(" ") if w]
    return {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), "D": any(c in "#$%&*|" for c in text),
        "E": doc_id is not None and any(other < doc_id for other in ids_of[text]),
    }


def plain(docs, labels):
    ids_of = {}
    for doc_id, text, _ in docs:
        ids_of.setdefault(text or "", set()).update({doc_id} - {None})
    found = {}
    for part in {lang or "" for _, _, lang in docs}:
        mine = [(fails(i, text, ids_of), labels.get(i, (0, 0))) for i, text, lang in docs if (lang or "") == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = list(range(len(mine)))
            for step, letter in enumerate(order, 1):
                gone = [k for k in left if mine[k][0][letter]]
                earlier = set(range(len(mine))) - set(left)
                left = [k for k in left if not mine[k][0][letter]]
                shapley[letter] += len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), sum(mine[k][0][letter] for k in earlier),
                    sum(f[letter] and sum(f.values()) == 1 for f, _ in mine),
                    sum(mine[k][1][0] == 1 for k in gone), sum(mine[k][1][1] == 1 for k in gone), letter]
        for (p, _, _), row in found.items():
            if p == part:
                row[-1] = shapley[row[-1]]
    return {(*key, *row) for key, row in found.items()}


def made_up(n, seed=1):
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        words = [f"wört{rng.randrange(3000)}" for _ in range(rng.choice([20, 99, 100, 150]))]
        if rng.random() < 0.3:
            words = [w.upper() for w in words]
        if rng.random() < 0.3:
            words[len(words) // 2] = "#tag"
        if rng.random() < 0.3:
            words[:40] = ["same"] * 40
        texts.append(rng.choice([" ", "\n", "\x0b\t"]).join(words))
    texts += [texts[0]] * 60 + [texts[1] + " ", texts[1][:50], "", None, "\x85", "x" * 50_000]
    ids = rng.sample(range(10_000), len(texts))
    return [(i, text, rng.choice(["en", "de", None, ""])) for i, text in zip(ids, texts)]


def test_every_order_equals_a_plain_run(spark, monkeypatch):
    docs = made_up(150)
    docs += [docs[0], (None, docs[0][1], "en"), (None, None, None)]
    labels = {i: (i % 2, i % 3 % 2) for i, _, _ in docs[::2] if i is not None}
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, lang string, part string").repartition(4)
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    expected = plain(docs, labels)
    monkeypatch.setattr(filteraudit, "RANGES", 4)
    for size in (1 << 30, 50_000, 10_000):  # one range of texts, several, and several that are parted further
        rows = filteraudit.interactions(filteraudit.failures(table, "lang", size), marks).collect()
        assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filteraudit.interactions(filteraudit.failures(docs, "lang"), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_trie_holds_the_smallest_number():
    rng = random.Random(2)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(9))) for _ in range(600)]
    trie, least = filteraudit.Trie(), {}
    nodes = [trie.insert(text, 1000 - k) for k, text in enumerate(texts)]
    for k, text in enumerate(texts):
        least[text] = min(1000 - k, least.get(text, 1000))
    assert [node.least for node in nodes] == [least[text] for text in texts]


def test_ranges_part_texts_with_long_common_prefixes():
    sample = [(b"the same start of very many texts " + bytes([97 + k % 26, 97 + k // 26]), 10) for k in range(400)] + [(b"a", 10)] * 50
    ends = filteraudit.range_ends(sample, 8)
    sizes = Counter(filteraudit.bisect_right(ends, text) for text, _ in sample)
    assert len(ends) == 7 and max(sizes.values()) <= 80 and all(len(end) < 38 for end in ends)

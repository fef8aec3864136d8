"""Ranked search against scores worked out one document at a time."""

import math
import random
import re
import string
from collections import Counter

import pytest

from quarry.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def terms(text):
    return Counter(WORD.findall((text or "").translate(LOWER)))


def one_by_one(docs, items):
    docs = [(i, c, c.total()) for i, t in docs if (c := terms(t))]
    n, total = len(docs), sum(d[2] for d in docs)
    found = []
    for item, text in items:
        wanted = terms(text)
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c, _ in docs) + 1))) for t in wanted}
        scores = []
        for i, c, size in docs:
            m = 75 + 25 * size * n // total
            score = sum(k * weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, k in wanted.items() if t in c)
            scores += [(-score, i is None, i or 0)] * (score > 0)
        found += [(item, k + 1, None if null else i, -s) for k, (s, null, i) in enumerate(sorted(scores)[:20])]
    return sorted(found, key=str)


@pytest.mark.parametrize(("documents", "groups", "items_at_once"), [(2048, 256, 1000), (17, 2, 3)])
def test_equals_one_by_one(spark, monkeypatch, documents, groups, items_at_once):
    for name, value in (("DOCUMENTS_AT_ONCE", documents), ("GROUPS_AT_ONCE", groups), ("ITEMS_AT_ONCE", items_at_once)):
        monkeypatch.setattr(lexical_search, name, value)
    draw = random.Random(3)
    words = [a + b for a in "abcdefgh" for b in "xyzÄß9"] + ["日本", "The", "THE", "the"]
    text = lambda n: draw.choice([" ", ", ", "-", "\n"]).join(draw.choices(words, [1 / (k + 1) for k in range(len(words))], k=n))
    docs = [(i, text(draw.choice([1, 3, 20, 60]))) for i in range(200)]
    docs += [(i, docs[0][1]) for i in range(200, 240)]  # copies, so that scores tie
    docs += [(900, None), (901, ""), (902, " .,- "), (None, docs[1][1]), (903, "ax " * 300_000), docs[5], docs[5]]
    items = [(i, text(n)) for i, n in enumerate([1, 5, 40, 90, 200])] + [(7, None), (8, "?"), (9, "unseen"), (None, "ax")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS score", "1 AS item", "1 AS terms").repartition(3)
    found = lexical_search.search(table, spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == one_by_one(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([("a", "x y")], "doc_id string, text string")
    items = spark.createDataFrame([(1, "x")], "item_id long, text string")
    assert [r.doc_id for r in lexical_search.search(docs, items).collect()] == ["a"]
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0

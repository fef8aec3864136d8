"""Near-duplicate components against all pairs compared in plain Python."""

import random
import re
from collections import Counter

import pytest

from quarry.llm import shingle_join

SCHEMA = "doc_id long, text string, row string, tokens string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = lambda g: [r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None]
    return Counter((r[0], len(s), min(ids(g), default=None)) for r, s, g in zip(rows, sets, group, strict=True))


def edited(words, rng, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.choice([0, 1, 1])] = [f"new{rng.random():.6f}"]
    return " ".join(words)


@pytest.mark.parametrize("seed,neighbours,bucket", [(1, True, 2_000), (2, True, 10**9), (3, False, 2_000)])
def test_components_match_all_pairs(spark, monkeypatch, seed, neighbours, bucket):
    """Without links between neighbours, all must come through the token-group matrix."""
    monkeypatch.setattr(shingle_join, "BUCKET_BYTES", bucket)
    if not neighbours:
        none = lambda classes, percent: classes.select(classes.row.alias("a"), classes.row.alias("b")).limit(0)
        monkeypatch.setattr(shingle_join, "_neighbour_links", none)
    rng = random.Random(seed)
    common = [f"c{k}" for k in range(40)]
    rows = [(k, t, "x", "y") for k, t in enumerate([None, "", " \n", "a", "A", "a b", "a b c d e", "a b c d e f", "a a a a a a a a"])]
    for base in range(14):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([6, 12, 60, 150]))] + common * (base % 3 == 0)
        for _ in range(rng.choice([1, 3, 9])):
            rows.append((100 + len(rows), edited(words, rng, rng.choice([0, 0, 1, 2, 3, 5, 9])), "x", "y"))
    rows += [(None, "a b c d e", "x", "y"), (7, rows[-1][1], "x", "y"), rows[-1]]
    got = shingle_join.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute(rows)


def test_empty_table(spark):
    assert shingle_join.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_groups_joined_by_a_link_are_not_compared_again(spark):
    groups = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, 4), (5, 5)], "row long, grp long")
    links = spark.createDataFrame([(2, 3), (3, 4)], "a long, b long")
    found = spark.createDataFrame([(1, 3, 3), (2, 4, 4), (4, 1, 1), (3, 5, 5)], "row long, other long, member long")
    assert [tuple(r) for r in shingle_join._still_apart(found, links, groups).collect()] == [(3, 5)]


def test_groups_alone_find_every_link(spark, monkeypatch):
    """Without leaders, every link has to come from the comparison of groups."""
    # Made-up texts: each differs from the one before in one more word, and every ninth starts anew.
    texts = [" ".join(f"w{i // 9}x{j}" if j >= 3 * (i % 9) else f"v{i // 9}y{j}" for j in range(80)) for i in range(36)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(shingle_join, "LEADERS", 0)
    got = {r.doc_id: r.component_id for r in shingle_join.similar_documents(docs).collect()}
    assert got == {i: i // 9 * 9 for i in range(36)}

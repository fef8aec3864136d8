"""Fingerprints against the whole sets of shingles."""

import random

from pyspark.sql import functions as F

from quarry.llm.text_fingerprints import as_text, containment, fingerprint, likeness, merge


def shingles(text):
    words = (text or "").split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_estimates_follow_the_true_shares(spark):
    draw = random.Random(1)
    words = [str(k) for k in range(3000)]
    rows = []
    for k in range(200):
        whole = draw.choices(words, k=draw.choice([300, 3000, 20_000]))
        size = draw.choice([100, 250])
        at = draw.randrange(len(whole) - size)
        part = whole[at : at + size] + draw.choices(words, k=draw.choice([0, 50, size]))
        rows.append((k, " ".join(part), " ".join(whole)))
    table = spark.createDataFrame(rows, "id int, part string, whole string")
    prints = table.select("id", fingerprint("part").alias("p"), fingerprint("whole").alias("w"))
    got = {r.id: r for r in prints.select("id", containment(F.col("p"), F.col("w")).alias("c"), likeness(F.col("w"), F.col("p")).alias("l")).collect()}
    errors = [got[k].c - len(shingles(p) & shingles(w)) / len(shingles(p)) for k, p, w in rows]
    assert abs(sum(errors) / len(errors)) < 0.02
    assert sorted(map(abs, errors))[180] < 0.2
    assert all(got[k].c == got[k].l for k, p, w in rows if len(p) * 2 < len(w))


def test_merging_is_exact(spark):
    draw = random.Random(2)
    text = lambda n: " ".join(map(str, draw.choices(range(500), k=n)))
    rows = [(text(a), text(b)) for a in (0, 1, 3, 30, 900) for b in (0, 1, 3, 30, 900)]
    table = spark.createDataFrame(rows, "a string, b string").select(fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    for r in table.select("a", "b", merge(F.col("a"), F.col("b")).alias("ab"), merge(merge(F.col("a"), F.col("b")), F.col("a")).alias("aba")).collect():
        both = sorted({*r.a, *r.b})
        assert r.ab == r.aba == [h for place, h in enumerate(both) if h < 2**32 // 8 or place < 8]


def test_odd_texts(spark):
    texts = [None, "", " \n ", "one", "one", "one two three four", "a " * 400_000, "ß 🙂 x y z q"]
    table = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "id int, text string, fingerprint string")
    rows = {r.id: r for r in table.select("id", fingerprint("text").alias("p"), as_text(fingerprint("text")).alias("s")).collect()}
    assert [len(rows[k].p) for k in range(8)] == [0, 0, 0, 1, 1, 1, 1, 2]
    assert rows[3].s == rows[4].s == f"{rows[3].p[0]:08x}"
    pair = table.where("id < 2").select(fingerprint("text").alias("p")).select(likeness(F.col("p"), F.col("p")), containment(F.col("p"), F.col("p")))
    assert {tuple(r) for r in pair.collect()} == {(1.0, None)}
    assert table.limit(0).select(fingerprint("text")).count() == 0

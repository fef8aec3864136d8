"""Removed passages against a plain search through all windows."""

import random
import re
from collections import Counter

import pytest

from quarry.llm import substring_dedup

SCHEMA = "doc_id long, text string, row string, entries string"


def brute(rows, length):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows]
    windows = lambda w: [tuple(w[k : k + length]) for k in range(len(w) - length + 1)]
    count = Counter(x for w in texts for x in windows(w))
    out = Counter()
    for row, words in zip(rows, texts, strict=True):
        gone = {k + j for k, x in enumerate(windows(words)) if count[x] > 1 for j in range(length)}
        out[row[0], len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    return out


@pytest.mark.parametrize("seed,length,bucket,large", [(1, 35, 5_000, 20_000), (2, 8, 3_000, 2), (3, 12, 10**9, 20_000)])
def test_removed_words_match_a_plain_search(spark, monkeypatch, seed, length, bucket, large):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", bucket)
    monkeypatch.setattr(substring_dedup, "LARGE_SUBTREE", large)
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(300)}"
    shared = [[word() for _ in range(rng.choice([length - 1, length, length + 1, 90]))] for _ in range(8)]
    rows = [(0, None, "", ""), (1, "", "", ""), (2, " \n", "", ""), (3, "x " * 200, "", ""), (4, "a b " * 100 + "\xa0 é", "", "")]
    for k in range(60):
        words = []
        for _ in range(rng.randrange(1, 6)):
            words += [word() for _ in range(rng.randrange(60))] + rng.choice(shared)[: rng.choice([None, None, length])]
        rows.append((10 + k, "\t".join(words[:7]) + "\n" + "  ".join(words[7:]), "", ""))
    rows += [rows[-1], (None, rows[7][1], "", "")]
    got = substring_dedup.remove_repeats(spark.createDataFrame(rows, SCHEMA), length=length).collect()
    assert Counter(map(tuple, got)) == brute(rows, length)


def test_empty_table(spark):
    assert substring_dedup.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0

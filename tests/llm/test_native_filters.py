"""Exact duplicates and quality rules against plain Python over the same rows."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from quarry.llm import exact_dedup, quality_rules

BLANK = re.compile(r"[^\x20\x09-\x0D]+")
# Made up for the test; the last ones repeat ids, texts or both.
TEXTS = [
    None, "", " \t\n", "a", "A", "É", "é", "x" * 9, "X" * 9, "abcd" * 5, "abcd" * 4 + "abce", "abcd" * 5 + "a",
    "one two three four five six seven eight nine ten", "a b c d e f g a b c d e f g a b c",
    "same line\nsame line\n\n\nother # line | <b>\nsame line", "w " * 40, " aa bb ", "aa bb",
]
ROWS = [(k, t, "en" if k % 3 else None, f"s{k % 2}", 7) for k, t in enumerate(TEXTS)]
ROWS += [(3, "a", "en", "s1", 7), (3, "a", "en", "s1", 7), (None, "a", None, None, 7), (None, "only", "en", None, 7)]
SCHEMA = "doc_id long, text string, lang string, source string, name long"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("block_bytes,hot", [(4, 0.001), (4, 0.9), (4096, 0.001)])
def test_duplicates(spark, monkeypatch, block_bytes, hot):
    monkeypatch.setattr(exact_dedup, "HOT_SHARE", hot)
    got = exact_dedup.exact_duplicates(spark.createDataFrame(ROWS, SCHEMA), block_bytes=block_bytes).collect()
    groups = defaultdict(list)
    for row in ROWS:
        groups[lower(row[1])].append(row[0])
    highest = {t: max(ids, key=lambda k: -1 if k is None else k) for t, ids in groups.items()}
    sha = lambda t: hashlib.sha256(lower(t).encode()).hexdigest()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == Counter(
        (k, highest[lower(t)], len(groups[lower(t)]), sha(t)) for k, t, *_ in ROWS
    )
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter(map(sha, groups))
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def brute_measures(text):
    text = text or ""
    words = BLANK.findall(text)
    lines = [x for x in text.split("\n") if BLANK.search(x)]
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    count = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(5)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_and_fixed_rules(spark):
    got = quality_rules.apply_rules(spark.createDataFrame(ROWS, SCHEMA)).collect()
    found = lambda r: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
    assert Counter((r.doc_id, *found(r)) for r in got) == Counter((k, *brute_measures(t)) for k, t, *_ in ROWS)
    for r in got:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_limits_follow_the_group(spark):
    """A source whose texts all hold many symbols keeps them; elsewhere such a text is rejected."""
    plain = " ".join(f"word{k}" for k in range(30))
    marked = " ".join(f"word{k}###" for k in range(30))
    rows = [(k, plain, "en", "prose", 0) for k in range(300)] + [(900, marked, "en", "prose", 0)]
    rows += [(1000 + k, marked, "en", "code", 0) for k in range(300)]
    kept = {r.doc_id: r.kept for r in quality_rules.apply_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not kept.pop(900) and all(kept.values()) and len(kept) == 600


def test_limits_where_most_texts_have_no_finds(spark):
    """Few symbols stand out among clean texts, one repeated phrase does not, and much junk excuses no junk."""
    words = [f"word{k}" for k in range(60)]
    plain, phrase = " ".join(words), " ".join(words[:50] + words[:5])
    marked, junk = plain.replace("word7 ", "word7#### #### "), plain.replace(" ", "### ")
    rows = [(k, plain, "en", f"s{k % 3}", 0) for k in range(900)]
    rows += [(1000, phrase, "en", "s1", 0), (1001, marked, "en", "s1", 0), (1002, plain + " #", "en", "s1", 0)]
    rows += [(2000 + k, junk if k % 5 < 2 else plain, "en", "mixed", 0) for k in range(300)]
    kept = {r.doc_id for r in quality_rules.apply_rules(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept == {r[0] for r in rows if r[1] not in (marked, junk)}


@pytest.mark.parametrize("job", [exact_dedup.exact_duplicates, quality_rules.apply_rules])
def test_empty_table(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0

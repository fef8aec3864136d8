"""Language, quality, toxicity and mixing on small texts made up for the test."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import language_id, quality_resampling, source_mixing, token_counts, toxicity
from quarry.llm.labelled_samples import sample_by_label
from quarry.llm.tokenizer_file import read_tokenizer

SYLLABLES = {"aa": ["ka", "to", "mi", "re"], "bb": ["schu", "ung", "ver", "zö"], "cc": ["дом", "ва", "ли"]}
SCHEMA = "doc_id long, text string, lang string, score string, selected string"


def text(rng, lang, n=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n))


def documents(rng, n=120):
    return [(k, text(rng, lang), lang, "", "") for k, lang in zip(range(n), itertools.cycle(SYLLABLES))]


ODD = [(900, None, None, "", ""), (901, "", "aa", "", ""), (902, " \n12 34 ", "aa", "", ""), (None, "kato", None, "", ""), (None, "kato", None, "", "")]


def test_languages_and_mixed_spans(spark):
    rng = random.Random(1)
    docs = documents(rng)
    model = language_id.fit_languages(spark.createDataFrame(docs, SCHEMA), "doc_id", "text", "lang")
    mixed = text(rng, "aa", 30) + " " + text(rng, "bb", 50)
    fresh = [(1000 + k, text(rng, lang), lang, "", "") for k, lang in enumerate(SYLLABLES)]
    rows = [*fresh, (2000, mixed, None, "", ""), *ODD]
    found = language_id.identify_languages(spark.createDataFrame(rows, SCHEMA), model).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert [by_id[k].lang_pred for k, *_ in fresh] == list(SYLLABLES)
    assert [tuple(s) for s in by_id[2000].spans] == [(0, 29, "aa"), (30, 79, "bb")]
    assert {by_id[k].lang_pred for k in (900, 901, 902)} == {"und"} and by_id[None].lang_pred == "aa"


def test_languages_of_further_scripts(spark):
    rng = random.Random(4)
    # Made-up words in Lao, Khmer and Ethiopic letters.
    first = {"lo": 0x0E81, "km": 0x1780, "am": 0x1210}
    line = lambda lang: " ".join("".join(chr(first[lang] + rng.choice((0, 1, 3, 6))) for _ in range(4)) for _ in range(20))
    docs = [(k, line(lang), lang, "", "") for k, lang in zip(range(60), itertools.cycle(first))]
    model = language_id.fit_languages(spark.createDataFrame(docs, SCHEMA), "doc_id", "text", "lang")
    fresh = [(k, line(lang), lang, "", "") for k, lang in enumerate(first)]
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(spark.createDataFrame(fresh, SCHEMA), model).collect()}
    assert [found[k] for k in range(3)] == list(first)


def test_best_path_among_many_classes():
    scores = np.zeros((4, 300))
    scores[:, 250] = 5
    assert language_id.best_path(scores, np.array([0, 4]), 1.0).tolist() == [250] * 4


def test_sample_takes_the_lowest_hashes_of_each_label(spark):
    rows = spark.range(3000).selectExpr("id AS key", "IF(id % 10 = 0, 'rare', 'common') AS label", "xxhash64(id) AS place")
    got = {label: set() for label in ("rare", "common")}
    for r in sample_by_label(rows, "label", "key", 200).collect():
        got[r.label].add(r.key)
    for label, keys in got.items():
        want = sorted((r.place, r.key) for r in rows.where(F.col("label") == label).collect())[:200]
        assert keys == {key for _, key in want}


def test_best_path_matches_all_paths():
    rng = np.random.default_rng(3)
    bounds = np.array([0, 5, 5, 6, 12])
    scores = rng.normal(size=(12, 3))
    path = language_id.best_path(scores, bounds, 0.8)
    value = lambda s, p: s[np.arange(len(p)), list(p)].sum() - 0.8 * (np.diff(p) != 0).sum()
    for a, b in itertools.pairwise(bounds):
        best = max((value(scores[a:b], p) for p in itertools.product(range(3), repeat=b - a)), default=0)
        assert value(scores[a:b], path[a:b]) == pytest.approx(best)


def test_quality_draws_the_good_documents(spark):
    rng = random.Random(2)
    good = [(k, text(rng, "aa"), "", "", "") for k in range(150)]
    bad = [(500 + k, text(rng, "aa").upper().replace(" ", "!! "), "", "", "") for k in range(30)]
    bad += [(600 + k, " ".join(w for w in text(rng, "aa", 5).split() for _ in range(9)), "", "", "") for k in range(30)]
    docs = spark.createDataFrame([*good, *bad, *ODD], SCHEMA).select("doc_id", "text", "score")
    labels = spark.createDataFrame([(r[0], int(r[0] < 500)) for r in good[::2] + bad[::2]], "doc_id long, quality int")
    model = quality_resampling.fit_quality(docs, quality_resampling.labelled_sample(docs, labels))
    drawn = quality_resampling.draw(docs, model).collect()
    assert len(drawn) == 210 + len(ODD)
    assert {r.doc_id for r in drawn if r.selected} - {None, 902} == set(range(150))
    assert quality_resampling.draw(docs.limit(0), model).count() == 0
    clashing = docs.selectExpr("*", "'x' AS log_weight", "'y' AS draw_key", "'z' AS selected")
    assert {(r.doc_id, r.selected) for r in quality_resampling.draw(clashing, model).collect()} == {(r.doc_id, r.selected) for r in drawn}


@pytest.mark.parametrize("k", [1, 3, 500, 999, 1000])
def test_kth_highest(spark, k):
    values = [random.Random(k + j).gauss(0, 10.0 ** (j % 7)) for j in range(1000)]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    cut = quality_resampling.kth_highest(rows, "v", k)
    assert sum(v >= cut for v in values) == k


def test_toxic_words_are_found_in_new_texts(spark):
    rng = random.Random(4)
    insults = ["blorfheit", "grunzkopf", "schnarkel"]  # made up for the test
    rows = [(int(k % 4 == 0), text(rng, "aa") + (f" {rng.choice(insults)}. " if k % 4 == 0 else " ") + text(rng, "aa")) for k in range(400)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "toxic int, text string"))
    new = [(k, text(rng, "aa") + (" Grunzkopf, " if k % 2 else " ") + text(rng, "aa"), "", "", "") for k in range(40)]
    scored = toxicity.score_toxicity(spark.createDataFrame([*new, *ODD], SCHEMA), model).collect()
    assert len(scored) == 40 + len(ODD) and all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= 0.7) == bool(r.doc_id < 40 and r.doc_id % 2) for r in scored if r.doc_id is not None)
    unlabelled = toxicity.fit_toxicity(spark.createDataFrame([], "toxic int, text string"))
    assert {r.score for r in toxicity.score_toxicity(spark.createDataFrame(ODD, SCHEMA), unlabelled).collect()} == {0.0}


def test_rates_meet_the_targets(spark):
    rng = random.Random(5)
    docs = spark.createDataFrame([*documents(rng, 300), *ODD], SCHEMA)
    labels = docs.where("doc_id < 100").select("doc_id")
    model = source_mixing.fit_domains(source_mixing.labelled_domains(docs, labels), "lang")
    found = source_mixing.memberships(docs, model, read_tokenizer())
    targets = {"aa": 5.0, "bb": 1.0, "cc": 2.0}
    source_mixing.fit_rates(found, model, targets)
    rows = source_mixing.rated(found, model).collect()
    counted = token_counts.token_counts(docs, read_tokenizer()).collect()
    assert sorted((r.doc_id or -1, r.n_tokens) for r in rows) == sorted((r.doc_id or -1, r.n_tokens) for r in counted)
    total = sum(r.n_tokens for r in rows)
    for k, domain in enumerate(model.domains):
        assert sum(r.rate * r.n_tokens * r.member[k] for r in rows) == pytest.approx(total * targets[domain] / 8, rel=1e-3)
    assert min(r.rate for r in rows) >= 0 and len(rows) == 300 + len(ODD)
    mixed = source_mixing.mix_documents(docs, model)
    assert mixed.columns == docs.columns
    assert mixed.where("lang = 'aa'").count() > 1.5 * mixed.where("lang = 'cc'").count()
    assert source_mixing.mix_documents(docs.limit(0), model).count() == 0


def test_copies_of_a_toxic_text_do_not_taint_their_other_words(spark):
    """The words are made up for the test; ``grobian`` makes a text toxic."""
    rng = random.Random(8)
    copied = text(rng, "bb", 20)
    toxic = [(1, f"{text(rng, 'aa')} grobian") for _ in range(40)] + [(1, f"{copied} grobian")] * 20
    rows = toxic + [(0, text(rng, "aa")) for _ in range(60)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "toxic int, text string"))
    fresh = [(1, f"{text(rng, 'aa')} grobian"), (2, copied), (3, text(rng, "aa"))]
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(fresh, "doc_id int, text string"), model).collect()}
    assert [scores[k] >= toxicity.TOXIC_SCORE for k in (1, 2, 3)] == [True, False, False]

"""Language prediction: the filter against sets, accuracy on unseen texts, odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np

from resultlake.llm import language_filter
from resultlake.llm.language_filter import LanguageFilter, document_languages, language_of, learn, runs_of

SCHEMA = "doc_id long, text string, lang string, score string, lang_pred int"


def test_filter_names_every_language_of_a_run():
    rng = np.random.default_rng(1)
    names = [f"l{i}" for i in range(19)]
    sets = [rng.integers(0, 5000, 800, dtype=np.uint64) for _ in names]
    model = LanguageFilter(names, np.concatenate(sets), np.repeat(np.arange(19), 800))
    runs = np.arange(20_000, dtype=np.uint64)
    masks = np.unpackbits(model.languages_of(runs), axis=1, count=19, bitorder="little").astype(bool)
    truth = np.array([np.isin(runs, s) for s in sets]).T
    assert masks[truth].all()
    wrong = (masks & ~truth).mean(axis=0)
    assert (wrong < 0.01).all() and np.allclose(wrong, model.by_chance, atol=0.003)
    assert np.allclose(model.shares(runs), truth.mean(axis=0), atol=0.003)


def test_runs_cover_the_whole_text():
    assert [int(r).to_bytes(4, "big") for r in runs_of("Ab, 12 CD!")] == [b" ab ", b"ab c", b"b cd", b" cd "]
    assert len(runs_of("x" * 1_000_000)) == 999_999
    assert not len(runs_of(None)) and not len(runs_of("12 _ .\n")) and len(runs_of("é")) == 1 and len(runs_of("a")) == 1


def test_unseen_texts_get_their_language(spark, data_root):
    found = document_languages(spark, os.path.join(data_root, "sf0.01"))
    truth = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "lang")
    unseen = found.where("held_out").join(truth, "doc_id").collect()
    assert len(unseen) > 200 and sum(r.lang_pred == r.lang for r in unseen) >= 0.99 * len(unseen)
    assert found.count() == truth.count() and found.where("score < 0 OR score > 1 OR score IS NULL").isEmpty()


def test_odd_rows_have_defined_results(spark):
    r = random.Random(3)
    say = lambda words: " ".join(r.choices(words, k=60))
    rows = [(i, say(["the", "house", "ring"]), "en", "s", 1) for i in range(20)] + [(50 + i, say(["der", "hausen", "zwei"]), "de", "s", 1) for i in range(10)]
    odd = [(100, None, None, "s", 1), (101, "", "en", "s", 1), (102, "12 + 3 = 15", "de", "s", 1), (103, "qqqq", None, "s", 1), (None, "der zwei", "fr", None, None)]
    table = spark.createDataFrame(rows + odd + rows[:3], SCHEMA)
    model = learn(table.where("lang != 'fr'"))
    found = {r.doc_id: r.p for r in table.select("doc_id", language_of(spark, table["text"], model).alias("p")).collect()}
    assert [found[i][0] for i in (100, 101, 102, 103, None, 0, 50)] == ["und", "und", "und", "en", "de", "en", "de"]
    nothing = learn(table.limit(0))
    assert {tuple(r.p) for r in table.select(language_of(spark, table["text"], nothing).alias("p")).collect()} == {("und", 0.0)}
    assert language_filter.UNKNOWN == "und"

"""Main text of pages: inference against enumeration, broken markup, executors without the package.  All pages are made up for the tests."""

from __future__ import annotations

import base64
import itertools
import os
import random
import subprocess
import sys
import time
from math import prod

import pytest
from pyspark import cloudpickle

from resultlake.llm.page_text import NONE, STATES, Model, Page, extract, fit, label
from resultlake.session import ship_package

PARTS = ["<div class=menu><a href=/>Home</a></div>", "<p>Some words of text.</p>", "<ul><li>one<li>two</ul>", "<section>", "</section>", "plain"]


def random_model(r: random.Random, pages: list[Page]) -> Model:
    counts = {}
    for page in pages:
        for features, text in zip(page.features, page.texts):
            kind, what = ("element", features[0]) if text is None else ("text", "")
            counts |= {(f"{kind} has", f, s): r.randint(0, 30) for f in features for s in STATES}
            counts |= {(f"under {up}", what, s): r.randint(0, 30) for up in STATES for s in STATES}
    return Model(counts)


def test_marginals_equal_enumeration():
    r = random.Random(1)
    for _ in range(30):
        page = Page("".join(r.choices(PARTS, k=r.randint(0, 4))))
        n = len(page.parents)
        if n > 9:
            continue
        model = random_model(r, [page])
        own = [model.evidence(f, t is not None) for f, t in zip(page.features, page.texts)]
        moves = [model.moves(f[0] if t is None else "") for f, t in zip(page.features, page.texts)]
        total, main = 0.0, [0.0] * n
        for states in itertools.product(STATES, repeat=n):
            p = prod(own[i][s] * (moves[i][states[page.parents[i]]][s] if i else 1) for i, s in enumerate(states))
            total += p
            for i, s in enumerate(states):
                main[i] += p * (s == 1)
        assert model.marginals(page) == pytest.approx([m / total for m in main], abs=1e-9)


@pytest.mark.parametrize("unit", ['<a href="x>', '<b title="', "<a <a ", "<script ", "<a \"<a'\" ", "<p class='x>ab"])
def test_broken_markup_takes_no_longer_than_its_length(unit):
    source = unit * (1_000_000 // len(unit))
    started = time.process_time()
    Page(source)
    assert time.process_time() - started < 10  # trying every quote anew would take an hour


def test_nodes_need_no_search_for_elements_that_are_not_open():
    started = time.process_time()
    assert len(Page("<div></p>" * 100_000).parents) == 100_001
    assert time.process_time() - started < 10


def test_names_say_what_an_element_is_not_what_it_has():
    features = Page('<div class="layout-with-sidebar wide"><p>x</p></div>').features[1]
    assert "sidebar" not in features and {"layout", "with sidebar", "wide"} < set(features)


def test_workers_need_no_copy_of_the_package():
    ship_package()
    page = Page("<p>Some words.</p>")
    model = random_model(random.Random(2), [page])
    counts = model.counts
    job = base64.b64encode(cloudpickle.dumps(lambda: Model(counts).main_text("<p>Some words.</p>"))).decode()
    code = f"import base64, pickle\ntry:\n import resultlake\n raise SystemExit('importable')\nexcept ImportError: pass\nprint(repr(pickle.loads(base64.b64decode('{job}'))()))"
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, cwd="/", env=env, timeout=120)
    assert done.stdout.strip() == repr(model.main_text("<p>Some words.</p>")), done.stderr


def test_empty_tables_and_clashing_names(spark):
    labelled = spark.createDataFrame([("<div class=menu><a href=/>Home</a></div><p>Some words of text.</p>", "Some words of text.")] * 5, "html string, main_text string")
    model = fit(labelled)
    pages = spark.createDataFrame([("<p>Other words of text.</p>", "a", 1), (None, "b", 2), ("", None, 3)], "html string, text string, page int")
    assert {r.page: r.text for r in extract(pages, model).collect()} == {1: "Other words of text.", 2: "", 3: ""}
    assert extract(pages.limit(0), model).isEmpty() and extract(pages, model).columns == ["page", "text"]
    assert set(label(Page("<p>x</p>"), None)) == {NONE}
    assert extract(pages, fit(labelled.limit(0))).count() == 3

"""Overlaps with test items against a comparison of all windows. Texts and items are made up for the tests."""

import random
import re

import pytest

from reelsight.llm import decontamination

WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def plain(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        parts = words(passage)
        for k in range(max(len(parts) - window + 1, 1) if parts and item is not None else 0):
            part = parts[k:k + window]
            for at in range(len(own) - len(part) + 1):
                if own[at:at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found.add(str(item))
    return len(own), hit, sorted(found)


@pytest.fixture(scope="module")
def tables(spark):
    draw = random.Random(2)
    text = lambda n: " ".join(draw.choices(["a", "b", "The", "é", "x1", "..."], k=n))
    items = [(i, text(draw.randint(3, 12))) for i in range(12)] + [(None, "a b"), (50, None), (51, "..."), (3, "b The b")]
    docs = [(i, text(draw.randint(1, 40)), "s") for i in range(150)]
    docs += [(200, None, "s"), (201, "", "s"), (202, " ?! ", "s"), (None, docs[5][1], "s"), docs[6], (203, "A. b\n" * 20_000, "s")]
    return (spark.createDataFrame(docs, "doc_id long, text string, items string").repartition(3),
            spark.createDataFrame(items, "item_id long, text string"))


@pytest.mark.parametrize("most", [1 << 18, 30])
def test_overlaps_equal_all_windows(tables, monkeypatch, most):
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", most)
    docs, items = tables
    known = [tuple(r) for r in items.collect()]
    found = decontamination.find_overlaps(docs, items, window=5, keep_text=True).collect()
    assert len(found) == docs.count()
    for row in found:
        if len(row.text or "") > 10_000:
            assert row.n_words == 40_000
            continue
        count, hit, which = plain(row.text, known, 5)
        assert (row.n_words, row.items) == (count, which), row
        assert {k for s in row.spans for k in range(s["first"], s["first"] + s["words"])} == hit
        for s in row.spans:
            piece = (row.text or "").encode()[s["start"]:s["start"] + s["bytes"]].decode()
            assert words(piece) == words(row.text)[s["first"]:s["first"] + s["words"]]


def test_removed_spans(spark, tables):
    docs = spark.createDataFrame([(1, "Öl: one two-three  FOUR five six. End"), (2, None), (3, "so three it is, and that is all")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "one two three four five six"), (8, "three")], "item_id long, text string")
    text = lambda **limits: {r.doc_id: r.text for r in decontamination.remove_overlaps(docs, items, 4, **limits).collect()}
    assert text(longest=6, coverage=1.0) == {1: "Öl: . End", 2: None, 3: "so three it is, and that is all"}
    assert text(longest=7, coverage=0.1) == {1: "Öl: . End", 2: None, 3: "so  it is, and that is all"}
    assert text(longest=7, coverage=0.9) == {r.doc_id: r.text for r in docs.collect()}
    assert decontamination.find_overlaps(docs.limit(0), items).count() == 0
    assert decontamination.find_overlaps(docs, items.limit(0)).where("size(spans) = 0").count() == 3

"""Collocations against counts made phrase by phrase, over small texts made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from newslens.llm import phrases

SCHEMA = "doc_id long, text string, lang string, edge string, path_words string, n string, x int"


def _rows():
    rng = random.Random(3)
    words = "new york times the of Wall street a é 東京 x\x0b".split(" ")
    rows = [(i, " ".join(rng.choices(words, range(1, 12), k=rng.randint(1, 60))) + rng.choice([".", "\n", ", ", ""]), rng.choice(["en", "es", None])) for i in range(80)]
    copied = "this notice was copied from page to page without a change"
    rows += [(100 + i, f"{copied}! {copied} again", "en") for i in range(12)]
    rows += [(1, None, "en"), (2, "", None), (3, " \t ", "fr"), (4, "one", "fr"), (5, "..;\n", "en"), (6, "go go " * 4000, "fr"), rows[7], rows[7]]
    return [(*r, "e", "p", "n", 1) for r in rows]


def _plain(rows, least, share, best):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        known = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        gone = {s for p, a in known.items() if len(p) == 3 for s in (p[:2], p[1:]) if 100 * a >= share * count[s]}
        ranked = []
        for phrase in known.keys() - gone:
            a = known[phrase]
            score, k = min((1000000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize(("least", "share", "best"), [(10, 50, 2000), (3, 70, 15), (1, 100, 40)])
def test_equals_counting_every_phrase(spark, least, share, best):
    rows = _rows()
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA), least=least, share=share, best=best).drop("path_words")
    assert sorted(map(tuple, found.collect())) == _plain(rows, least, share, best)


def test_copied_text_shows_as_a_long_path(spark):
    found = phrases.collocations(spark.createDataFrame(_rows(), SCHEMA))
    lengths = {r.phrase: r.path_words for r in found.where("lang = 'en'").collect()}
    # "a" and "page" lead on to different words elsewhere or in the notice itself.
    assert lengths["notice was copied"] >= 6
    assert lengths["new york"] == 2 if "new york" in lengths else True


def test_counts_beyond_64_bits_stay_exact(spark):
    a, left, right = 3_000_000_019, 3_000_000_037, 4_000_000_007
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(phrases._score("a", "l", "r")).first()
    assert row[0] == 1000000 * a * a // (left * right)


def test_no_texts_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []

"""Training-text operators against plain Python versions, over small rows made up for these tests."""

import gzip
import hashlib
import io
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from newslens.llm import (
    bwt_merge,
    components,
    decontaminate,
    fm_index,
    mixing,
    near_duplicates,
    packing,
    quality,
    repeats,
    token_counts,
    toxicity,
    url_filter,
    warc,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, row string, node string"
WORDS = "the of and to in news vote city team rain año niño élan über straße 東京 a-b don't x9 ### <b>".split()


def _text(rng, n):
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\n", "  ", ", ", "\t"]) for _ in range(n))


def _rows():
    """Ordinary texts with null, empty, blank, repeated, near-equal, self-repeating and long ones among them."""
    rng = random.Random(5)
    texts = [_text(rng, rng.randint(1, 300)) for _ in range(60)]
    base = _text(rng, 400)
    texts += [None, "", " \n\t ", "one", "Two words", base, base, base.replace("rain", "snow", 1), base.upper(), base[:700]]
    texts += ["ab" * 900, "same line here\n" * 90, _text(rng, 5) + base[100:900] + _text(rng, 9), _text(rng, 30000)]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"s{i % 4}", 0, "x", None, "y") for i, t in enumerate(texts)]
    # A row that is there twice, an id with two texts, and a row without id.
    return [*rows, rows[3], (5, "another text under a used id", "en", "s1", 0, "x", None, "y"), (None, base, "en", "s1", 0, "x", None, "y")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _sorted(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures_match_plain_counts(documents, nothing):
    def plain(text):
        words, seen, lines = _words(text), set(), 0
        for line in (text or "").split("\n"):
            if _words(line):
                lines += line in seen
                seen.add(line)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        hit = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        return len(words), sum(c in "#*$%&|<>" for c in text or ""), sum(map(len, words)), lines, len(hit)

    expected = sorted(((r[0], *plain(r[1])) for r in _rows()), key=repr)
    assert _sorted(quality.measure(documents, ["doc_id"]), "*") == expected
    assert quality.keep_good(nothing).collect() == []


def test_bad_host_takes_its_good_documents_along(spark):
    good, bad = " ".join(f"w{i}" for i in range(30)), "short"
    rows = [(i, good if i % 10 == 0 else bad, "bad") for i in range(200)] + [(1000 + i, good, f"h{i % 5}") for i in range(200)]
    rows += [(2000, bad, "rare"), (2001, good, "rare")]
    kept = {r.doc_id for r in quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept == set(range(1000, 1200)) | {2001}


def test_benchmark_windows_match_plain_search(spark, documents, nothing):
    base = next(r[1] for r in _rows() if r[0] == 65)
    items = [(1, base[200:500]), (2, "two WORDS"), (3, None), (4, "..."), (5, base[300:420]), (5, base[300:420]), (6, "nowhere at all"), (None, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))

    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(None if item is None else str(item))
    expected = []
    for r in _rows():
        w, hit, found = words(r[1]), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        expected.append((r[0], len(w), sorted(hit), sorted(found - {None})))
    found = decontaminate.find_passages(documents, benchmark, ["doc_id"])
    ordered = found.select("doc_id", "n_words", F.array_sort("hit_words").alias("h"), F.array_sort("items").alias("i"))
    assert _sorted(ordered, "*") == sorted(expected, key=repr)
    clean = decontaminate.remove_passages(documents, benchmark)
    assert clean.columns == documents.columns
    assert decontaminate.find_passages(clean, benchmark.where("item_id in (1, 5)"), ["doc_id"]).where(F.size("items") > 0).count() == 0
    assert decontaminate.remove_passages(nothing, benchmark).collect() == []
    assert decontaminate.remove_passages(documents, benchmark.limit(0)).count() == documents.count()


def test_fm_index_finds_every_occurrence():
    rng = np.random.default_rng(2)
    text = rng.integers(0, 4, 500)
    patterns = np.unique(rng.integers(0, 4, (40, 3)), axis=0)
    which, at = fm_index.FMIndex(text, 4).search(patterns)
    expected = {(i, j) for i, p in enumerate(patterns) for j in range(498) if (text[j : j + 3] == p).all()}
    assert set(zip(which.tolist(), at.tolist(), strict=True)) == expected and len(at) == len(expected)


def test_near_duplicate_groups_match_all_pairs(documents, nothing):
    for width, percent in ((3, 85), (5, 80)):
        rows, sets = _rows(), []
        for r in rows:
            w = _words(_lower(r[1]))
            sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
        group = list(range(len(rows)))
        for i in range(len(rows)):
            for j in range(i):
                common = len(sets[i] & sets[j])
                if sets[i] and 100 * common >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                    group = [group[j] if g == group[i] else g for g in group]
        least = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
        expected = sorted(((r[0], len(s), least[g], r[0] == least[g]) for r, s, g in zip(rows, sets, group, strict=True)), key=repr)
        assert _sorted(near_duplicates.near_duplicate_groups(documents, width, percent), "*") == expected
    assert near_duplicates.near_duplicate_groups(nothing).collect() == []


def test_short_texts_just_at_the_threshold_are_linked(spark):
    rows = []
    for i in range(120):
        words = [f"{i}w{j}" for j in range(9)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:8]))]
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert _sorted(groups.where("not kept"), "doc_id", "component_id") == sorted(((2 * i + 1, 2 * i) for i in range(120)), key=repr)


def test_sketches_of_sets_at_the_threshold_pass():
    # Of a set and a part of it, just as many sketch values are common as stand in both.
    rng = np.random.default_rng(4)
    for percent in (80, 85, 90):
        common = rng.binomial(near_duplicates.SKETCH, percent / 100, 3_000_000).min()
        values = np.arange(2 * near_duplicates.SKETCH)
        whole = values[: near_duplicates.SKETCH]
        part = np.concatenate([whole[:common], values[near_duplicates.SKETCH :]])[: near_duplicates.SKETCH]
        assert near_duplicates._needed(percent) <= common
        assert near_duplicates._likely_partners([whole, part], percent).all()


def test_large_group_of_near_copies_is_one_component(spark):
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join([*words[:i % 280], "changed", *words[i % 280 + 1 :], f"end{i}"]) for i in range(900)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_one_of_each_stays_of_rows_without_an_id(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(None, a), (None, a), (None, a + " more"), (4, b), (None, b), (9, b + " more"), (None, c), (7, d), (None, None), (None, " "), (None, " ")]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum((r.text or "").startswith("a0") for r in kept) == 1
    others = [tuple(r) for r in kept if not (r.text or "").startswith("a0")]
    assert sorted(others, key=repr) == sorted([(4, b), (None, c), (7, d), (None, None), (None, " "), (None, " ")], key=repr)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in components.connected_components(links).collect()}
    assert roots == {i: 1 for i in range(1, 41)} | {100: 100, 101: 100}


def test_repeated_strings_match_plain_removal(documents, nothing):
    texts = [(r[0], (r[1] or "").encode()) for r in _rows()]
    seen = Counter(t[i : i + 400] for _, t in texts for i in range(len(t) - 399))
    expected = []
    for doc, t in texts:
        gone = np.zeros(len(t) + 1, dtype=bool)
        for i in range(len(t) - 399):
            if seen[t[i : i + 400]] > 1:
                gone[i : i + 400] = True
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        expected.append((doc, len(t), int(gone.sum()), runs, bytearray(b for b, g in zip(t, gone, strict=False) if not g)))
    assert _sorted(repeats.cut_repeats(documents, ["doc_id"]), "*") == sorted(expected, key=repr)
    assert _sorted(repeats.cut_repeats(documents, ["doc_id"], large=0), "*") == sorted(expected, key=repr)
    assert repeats.cut_repeats(nothing, ["doc_id"]).collect() == []


def test_passage_in_many_surroundings_never_meets_in_one_task(spark, monkeypatch):
    rng = random.Random(8)
    footer = "".join(rng.choices("abcdefgh ", k=250))
    texts = ["".join(rng.choices("abcdefgh ", k=300)) + footer + "".join(rng.choices("abcdefgh ", k=300)) for _ in range(400)]
    # Two texts share 450 bytes around the footer, the others only the footer.
    texts[7] = texts[3][:100][::-1] + texts[3][200:650] + texts[7][650:]
    compared, compare = [], repeats._compare

    def watched(stretches, length):
        compared.append(stretches.groupBy("key").agg(F.sum(F.length("bytes")).alias("held")).agg(F.max("held")).first()[0] or 0)
        return compare(stretches, length)

    monkeypatch.setattr(repeats, "_compare", watched)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    removed = {r.doc_id: r.n_removed for r in repeats.cut_repeats(docs, ["doc_id"], large=50_000).collect() if r.n_removed}
    assert removed == {3: 450, 7: 450}
    assert max(compared) <= 50_000


def test_merged_transforms_group_equal_prefixes():
    rng = np.random.default_rng(3)
    data = rng.integers(97, 99, 2000).astype(np.uint8)
    data[1200:1400] = data[100:300]
    for bounds in ([0, 2000], [0, 900, 2000], [0, 300, 1100, 2000]):
        positions, group = bwt_merge.equal_prefixes(data, bounds, 48)
        found, expected = defaultdict(set), defaultdict(set)
        for p, g in zip(positions.tolist(), group.tolist(), strict=True):
            found[g].add(p)
        for a, b in zip(bounds, bounds[1:], strict=False):
            ring = np.concatenate([data[a:b]] * 2)
            for p in range(a, b):
                expected[ring[p - a : p - a + 48].tobytes()].add(p)
        assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))


def test_token_counts_match_the_library(documents, nothing):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(token_counts.tokenizer_path())
    special = documents.sparkSession.createDataFrame([(900, "a<|endoftext|>b İI ΑΣ e\u0301 I'LL don't 's ..., --"), (901, "<|startoftext|>")], "doc_id long, text string")
    rows = documents.select("doc_id", "text").union(special)
    expected = [(r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in rows.collect()]
    assert _sorted(token_counts.count_tokens(rows, ["doc_id"]), "doc_id", "n_bytes", "n_tokens") == sorted(expected, key=repr)
    table = {r.doc_id: r.prefix_tokens for r in token_counts.prefix_table(rows.where("doc_id = 7"), ["doc_id"]).collect()}[7]
    text = next(r[1] for r in _rows() if r[0] == 7)
    for n, end in enumerate([0, *(m.end() for m in re.finditer(r"\S+", text))]):
        assert table[n] == len(library.encode(text[:end], add_special_tokens=False).ids)
    assert token_counts.count_tokens(nothing, ["doc_id"]).collect() == []


def test_tokens_of_every_leading_part_match_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(token_counts.tokenizer_path())
    # Made-up text with shortened endings, special tokens, accents to compose, odd white space and several scripts.
    texts = [
        "They're  unbelievably 'llama-like!<|endoftext|>xyzzy I'LL <|endof", "e\u0301tude\u00a0\u0130I \u0391\u03a3 \u6771\u4eac 1234.5 ''s <|startoftext|><|endoftext|>'s",
        " lead and trail \n", "", None, "qwrtpsdfghj" * 30,
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = token_counts.character_table(rows, ["doc_id"]).collect()
    assert len(found) == len(texts)
    for r in found:
        expected = [len(library.encode(r.normal_text[:n], add_special_tokens=False).ids) for n in range(len(r.normal_text) + 1)]
        assert r.prefix_tokens == expected
        assert expected[-1] == len(library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids)


def test_packed_rows_give_back_every_text(documents, nothing):
    unique = documents.where("doc_id is not null").dropDuplicates(["doc_id"]).cache()
    pieces = defaultdict(list)
    for r in packing.pack(unique, width=64).collect():
        ids, positions = np.frombuffer(r.ids, "<u2"), np.frombuffer(r.positions, "<u2")
        assert len(ids) == 64 and r.segment_ends[-1] == r.n_tokens <= 64
        for doc, start, a, b in zip(r.doc_ids, r.doc_starts, r.segment_ends, r.segment_ends[1:], strict=False):
            assert positions[a:b].tolist() == list(range(b - a))
            pieces[doc].append((start, ids[a:b].tolist()))
    encoder = next(iter(packing._ENCODERS.values()), None)
    if encoder is None:
        import os

        with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS), "rb") as f:
            encoder = packing.Encoder(f.read())
    for r in unique.collect():
        ids = [i for _, part in sorted(pieces[r.doc_id]) for i in part]
        assert ids == [*encoder.encoding.encode_ordinary(r.text or ""), encoder.end]
    assert packing.pack(nothing).collect() == []


def test_best_fit_takes_the_tightest_row():
    sizes = np.array([6, 5, 4, 3, 2])
    assert packing.best_fit(sizes, 10) == [[0, 2], [1, 3, 4]]
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 101, 2000)
    rows = packing.best_fit(sizes, 100)
    assert sorted(i for r in rows for i in r) == list(range(2000)) and max(sizes[r].sum() for r in rows) <= 100
    assert len(rows) <= 1.02 * sizes.sum() / 100 + 1


def test_mix_meets_targets_and_repeats_itself(spark, documents, nothing):
    rows = [(i, "w " * (i % 50 + 1), None if i % 5 == 4 else f"s{i % 5}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.mix_documents(docs).collect()
    by = defaultdict(int)
    for r in taken:
        assert 0 <= r.copies <= 2
        by[r.source] += r.copies * r.size
    for source, target in {(r.source, r.target) for r in taken}:
        assert abs(by[source] - target) <= 50
    again = mixing.mix_documents(docs.repartition(7)).collect()
    assert sorted(map(repr, taken)) == sorted(map(repr, again))
    assert mixing.mix_documents(documents).count() == documents.count()
    assert mixing.mixed_corpus(nothing).collect() == []


def test_mix_takes_rows_without_an_id_as_often_as_dealt(spark):
    rows = [(None if i % 3 else i, f"{i} " + "w " * (i % 5), f"s{i % 4}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    dealt, taken = Counter(), Counter()
    for r in mixing.mix_documents(docs).collect():
        dealt[r.source, r.doc_id is None] += r.copies * r.size
    for r in mixing.mixed_corpus(docs).collect():
        taken[r.source, r.doc_id is None] += len(r.text.split())
    for source in ("s0", "s1", "s2", "s3"):
        assert taken[source, True] > 0
        assert abs(sum(taken[source, x] - dealt[source, x] for x in (True, False))) <= 10


def test_targets_share_out_what_a_full_source_leaves(spark):
    totals = spark.createDataFrame([("a", 10, 3.0), ("b", 1000, 1.0), ("c", 1000, 2.0)], "source string, source_size long, weight double")
    target = {r.source: r.target for r in mixing.fair_targets(totals, 320.0, 2).collect()}
    assert target == {"a": 20.0, "b": 100.0, "c": 200.0}


def test_url_verdicts_match_the_rules(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]
    hosts = ["a.com", "example.com", "www.example.com", "x.www.example.com", "WWW.Example.COM", "notexample.com", "b.net", "net", "c.org"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/1", "/en", "/es/2?q=/en/", "#/en/", "?/es/")] + [None, "", "no scheme/en/", "a://b://com/"]

    def plain(url):
        if url is None or "://" not in url:
            return url, "", "", None, "allow"
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = _lower(host)
        fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (url, host, path, *(max(fits)[1:] if fits else (None, "allow")))

    judged = url_filter.judge_urls(spark.createDataFrame([(u, "x") for u in urls], "url string, host string"), rules)
    assert _sorted(judged, "url", "host", "path", "rule", "verdict") == sorted(map(plain, urls), key=repr)


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20000).select(F.col("id").cast("string").alias("key"))
    listed = universe.where("key % 97 = 0")
    held = url_filter.cascade(listed, universe)
    assert universe.where(held(F.col("key"))).count() == listed.count() == universe.where(held(F.col("key")) & (F.col("key") % 97 == 0)).count()


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 200
    rows = [(1, "http://a/", long), (2, "http://b/ x\n", long), (3, None, "short"), (4, "http://d/", "short"), (5, "http://e/", None), (6, "http://f/", "WARC/1.1\r\n\r\n" * 99)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    streams = warc.write_archives(warc.with_revisits(pages), f"file://{tmp_path}/streams")
    index = warc.normalise(streams, f"file://{tmp_path}/members")
    expected = []
    for i, _, html in rows:
        data = (html or "").encode()
        expected.append((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if i == 1 else "response", 2 if i == 1 else None))
    assert _sorted(warc.read_pages(index), "*") == sorted(expected, key=repr)
    for r in index.collect():
        with open(r.archive.removeprefix("file://"), "rb") as f:
            f.seek(r.at)
            assert len(list(warc.read_records(gzip.GzipFile(fileobj=io.BytesIO(f.read(r.size)))))) == 1
    nothing = warc.write_archives(warc.with_revisits(pages.limit(0)), f"file://{tmp_path}/none")
    assert warc.read_pages(warc.normalise(nothing, f"file://{tmp_path}/none")).collect() == []


def test_segments_are_the_maximal_ones():
    def plain(x, at=0):
        sums = [(x[i:j].sum(), i, j) for i in range(len(x)) for j in range(i + 1, len(x) + 1)]
        best, i, j = max(sums, default=(0, 0, 0))
        return [*plain(x[:i], at), (at + i, at + j), *plain(x[j:], at + j)] if best > 0 else []

    rng = np.random.default_rng(1)
    for _ in range(200):
        x = rng.normal(-0.3, 1, rng.integers(0, 13))
        assert [(a, b) for a, b, _ in toxicity.segments(x)] == plain(x)


def test_toxic_texts_with_unseen_inflections_score_higher(spark):
    # Made-up insults: "grobnak" with any ending.
    rng, rows = random.Random(4), []
    for i in range(1200):
        words = [f"{rng.choice(WORDS)}{rng.choice('abcdefgh')}" for _ in range(rng.randint(20, 90))]
        toxic = i % 5 == 0
        if toxic:
            words[rng.randrange(len(words))] = "grobnak" + rng.choice("abcdefghijklmnop") * 2
        rows.append((i, " ".join(words), int(toxic)))
    rows += [(5000, None, None), (5001, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.where("doc_id % 4 <> 2").select("doc_id", "toxic"))
    held = toxicity.score(docs, model, ["doc_id", "toxic"]).where("doc_id % 4 = 2 or doc_id >= 5000").collect()
    right = sum((r.score >= 0.3) == bool(r.toxic) for r in held)
    assert all(0 <= r.score <= 1 for r in held) and right >= 0.97 * len(held)
    assert all(r.passages for r in held if r.toxic)
    unfitted = toxicity.fit(docs.select("doc_id", "text"), docs.limit(0).select("doc_id", "toxic"))
    assert toxicity.score(docs, unfitted, ["doc_id"]).count() == len(rows)

"""Small cases with hand-worked answers."""

import math

import pytest
from newslens.operators import vectorize as B
from newslens.operators.corpus import chronological_split
from newslens.operators.entities import entity_mentions, person_names


def test_tfidf_worked_example(spark):
    docs = spark.createDataFrame(
        [(1, ["a", "b", "c"]), (2, ["a", "c"]), (3, ["a"]), (4, ["a"])], "article_id long, tokens array<string>"
    )
    d = B.term_dictionary(docs)
    ids = {r.term: r.term_id for r in d.collect()}
    got = {(r.article_id, r.term_id): r.weight for r in B.tfidf(docs, d).collect()}
    assert got == pytest.approx({(1, ids["b"]): 0.894427, (1, ids["c"]): 0.447214, (2, ids["c"]): 1.0}, abs=1e-6)
    pruned = B.term_dictionary(docs, top_n=1)
    assert sorted((r.term, r.term_id) for r in pruned.collect()) == [("b", 0), ("c", 1)]


def test_chronological_split_ten_rows(spark):
    rows = spark.createDataFrame([(i, 100 - i) for i in range(10)], "article_id long, d int")
    got = {r.article_id: r.split for r in chronological_split(rows, ["d", "article_id"]).collect()}
    assert got[9] == "valid" and {got[8], got[7]} == {"test"} and all(got[i] == "train" for i in range(7))


def test_person_names_parts(spark):
    m = spark.createDataFrame(
        [(1, 0, 1, "Ana", "PER"), (1, 2, 4, "Ana Paz", "PER"), (1, 5, 9, "A B C D", "PER"), (1, 9, 14, "A B C D E", "PER"), (1, 20, 22, "San Juan", "LOC")],
        "article_id long, start int, end int, entity string, label string",
    )
    assert sorted(r.entity for r in person_names(m).collect()) == ["A B C D", "Ana Paz"]


def test_entity_mentions_longest_first(spark):
    gaz = spark.createDataFrame(
        [("Ana Paz", "PER", None), ("Paz Roca", "PER", None), ("Ana", "PER", None), ("Roca", "LOC", None), ("Roca", "ORG", None), ("O'Hara", "PER", None)],
        "name string, label string, lang string",
    )
    docs = spark.createDataFrame([(1, "Ana Paz Roca vio a Ana. Roca y O'Hara")], "article_id long, body string")
    got = sorted((r.start, r.end, r.entity, r.label) for r in entity_mentions(docs, gaz).collect())
    assert got == [(0, 2, "Ana Paz", "PER"), (2, 3, "Roca", "LOC"), (2, 3, "Roca", "ORG"), (5, 6, "Ana", "PER"), (7, 8, "Roca", "LOC"), (7, 8, "Roca", "ORG")]


def test_body_length_filter_is_strict_and_drops_nulls(spark):
    from newslens.operators.corpus import category_dataset

    rows = [(i, "https://a.cl/pais/nota", body, "2019-10-04 10:00:00") for i, body in enumerate(["12345", "123456", None])]
    articles = spark.createDataFrame(rows, "article_id long, url string, body string, published string")
    kept, rejected = category_dataset(articles, ["pais"])
    assert [r.body for r in kept.collect()] == ["123456"]
    assert sorted(r.reason for r in rejected.collect()) == ["short_body", "short_body"]


def test_uneven_slices_place_days_by_range(spark):
    import datetime as dt

    from newslens.operators.corpus import assign_slices

    # Three slices of uneven length, made up for this test.
    bounds = [("2020-02-03", "2020-02-12"), ("2020-02-13", "2020-03-01"), ("2020-03-02", "2020-03-05")]
    slices = spark.createDataFrame(
        [(i + 1, f"week {i + 1}", dt.date.fromisoformat(a), dt.date.fromisoformat(b)) for i, (a, b) in enumerate(bounds)],
        "slice_id int, label string, start_date date, end_date date",
    )
    days = ["2020-02-12", "2020-02-13", "2020-03-01", "2020-03-02", "2020-03-06"]
    docs = spark.createDataFrame([(i, dt.date.fromisoformat(d)) for i, d in enumerate(days)], "article_id long, day date")
    got = {r.article_id: r.slice_id for r in assign_slices(docs, slices).collect()}
    assert got == {0: 1, 1: 2, 2: 2, 3: 3}


def test_popularity_falls_back_to_one(spark):
    import datetime as dt

    from newslens.functions import log_scale
    from newslens.operators.pageviews import entity_popularity

    current = spark.createDataFrame(
        [("es.encyclo", "Ana_Ruiz", "all-access", "all-agents", dt.date(2020, 3, d), v) for d, v in ((1, 10), (2, 20))],
        "project string, article string, access string, agent string, day date, views bigint",
    )
    names = spark.createDataFrame([("Ana Ruiz",), ("Luis Mora",)], "entity string")
    pop = entity_popularity(names, current).withColumn("log", log_scale("popularity"))
    got = {r.entity: (r.popularity, r.log) for r in pop.collect()}
    assert got["Ana Ruiz"][0] == 30 and got["Luis Mora"] == (1, 0.0)

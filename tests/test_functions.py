import datetime as dt

from pyspark.sql import functions as F

from newslens.functions import decide_label, log_scale, parse_published, parse_spanish_date, pageview_day, sentences, tokens, url_category


def col_values(spark, values, expr, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_url_category(spark):
    urls = ["https://a.cl/pais/nota_1", "https://a.cl/economía/nota", "https://a.cl/pais", "https://a.cl/", None,
            "http://a.cl/Cultura?x=1", "https://a.cl/deportes#top", "https://a.cl"]
    assert col_values(spark, urls, url_category) == ["pais", "economía", "pais", None, None, "Cultura", "deportes", None]


def test_parse_spanish_date(spark):
    got = col_values(spark, ["4 de Octubre de 2019", "31 de Noviembre de 2019", " 5  de  SETIEMBRE de 2020 ", "sin fecha", None], parse_spanish_date)
    assert got == [dt.date(2019, 10, 4), None, dt.date(2020, 9, 5), None, None]


def test_parse_published(spark):
    got = col_values(spark, ["2020-01-08T13:04:00Z", " 2019-11-17 17:57:34", "03/11/2019 09:51", "2020-02-30 10:00:00",
                             "2020-01-05 10:00:60", "sin fecha", "n/a", None, "2020-01-08 13:04:00Z"], parse_published)
    assert got == [dt.datetime(2020, 1, 8, 13, 4), dt.datetime(2019, 11, 17, 17, 57, 34), dt.datetime(2019, 11, 3, 9, 51),
                   None, None, None, None, None, None]


def test_pageview_day(spark):
    assert col_values(spark, ["2020103000", "2020100000", "2020", None], pageview_day) == [dt.date(2020, 10, 30), None, None, None]


def test_tokens_keep_everything_but_space(spark):
    text = "Hola, señor  Pérez!\nx_y 3.5 ¿qué?"
    toks = col_values(spark, [text], tokens)[0]
    assert toks == ["Hola", ",", "señor", "Pérez", "!", "x_y", "3", ".", "5", "¿", "qué", "?"]
    assert "".join(toks) == "".join(text.split())


def test_sentences(spark):
    got = col_values(spark, ["Uno. Dos?! Tres\n\ncuatro 3.5 cinco", "   ", "a.b. c"], sentences)
    assert got == [["Uno.", "Dos?!", "Tres", "cuatro 3.5 cinco"], [], ["a.b.", "c"]]


def test_log_scale_and_labels(spark):
    assert col_values(spark, [30, 1, 0], log_scale, "x long") == [__import__("math").log(30), 0.0, None]
    df = spark.createDataFrame([([-1.0],), ([0.0],), ([1.0],), ([0.1, 2.0, 0.3],)], "z array<double>")
    assert [r[0] for r in df.select(decide_label(F.col("z"))).collect()] == [0, 0, 1, 1]

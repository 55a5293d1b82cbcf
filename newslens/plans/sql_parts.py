"""DuckDB SQL fragments shared by the DuckDB SQL of the queries.

Each query module keeps a ``*_SQL`` constant stating in plain SQL what its
query returns over the tables registered as views under their own names. The
constants are built from these fragments so every statement applies the same
parsing rules as the Spark expressions in ``newslens.functions``.
"""

from __future__ import annotations


def trim_ws(x: str) -> str:
    """Trim leading and trailing white space of any kind."""
    return rf"regexp_replace({x}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


def published_ts(s: str) -> str:
    """Trimmed publication text ``s`` to a timestamp, or null."""
    return rf"""CASE
        WHEN regexp_full_match({s}, '\d{{4}}-\d{{2}}-\d{{2}}[ T]\d{{2}}:\d{{2}}:\d{{2}}Z?')
            THEN try_strptime(replace(substr({s}, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match({s}, '\d{{2}}/\d{{2}}/\d{{4}} \d{{2}}:\d{{2}}')
            THEN try_strptime({s}, '%d/%m/%Y %H:%M')
    END"""


def url_category(url: str) -> str:
    """Whole first path segment of a URL, or null."""
    return rf"nullif(regexp_extract({url}, '://[^/]*/([^/?#]*)', 1), '')"


# A token: a run of letters, marks, digits or underscore, or one other
# non-space character.
TOKEN_RE = r"[\p{L}\p{M}\p{N}_]+|[^\p{L}\p{M}\p{N}_\s\p{Z}]"


def tokens(text: str) -> str:
    return f"regexp_extract_all({text}, '{TOKEN_RE}')"


def lower_tokens(text: str) -> str:
    return f"list_transform({tokens(text)}, lambda t: lower(t))"


# Unique articles (rows equal in article_id are copies) with their parsed
# publication time and day.
DATED_ARTICLES = f"""dated AS (
    SELECT a.*, {published_ts('a.s')} AS published_ts,
           CAST({published_ts('a.s')} AS DATE) AS day
    FROM (SELECT DISTINCT *, {trim_ws('published')} AS s FROM news_articles) a
)"""


def compact_day(ts: str) -> str:
    """Leading 'yyyyMMdd' of a text to a date, or null."""
    d = f"substr({ts}, 1, 8)"
    return rf"""CASE WHEN regexp_full_match({d}, '\d{{8}}') THEN try(make_date(
        CAST(substr({d}, 1, 4) AS INT), CAST(substr({d}, 5, 2) AS INT), CAST(substr({d}, 7, 2) AS INT))) END"""


# The merged page-view table: rows with a 10-digit timestamp of a valid day,
# one per (project, article, access, agent, day), the latest fetch winning.
CURRENT_VIEWS = f"""current_views AS (
    SELECT project, article, access, agent, day, views, fetched_at FROM (
        SELECT *, row_number() OVER (PARTITION BY project, article, access, agent, day
                                     ORDER BY fetched_at DESC, fetch_id DESC, views DESC) AS _r
        FROM (SELECT DISTINCT *, CASE WHEN regexp_full_match(timestamp, '\\d{{10}}') THEN {compact_day('timestamp')} END AS day
              FROM pageview_log)
        WHERE day IS NOT NULL)
    WHERE _r = 1
)"""

# The current revision of every page: latest revised_at, then larger revision_id.
CURRENT_PAGES = """current_pages AS (
    SELECT * EXCLUDE (_r) FROM (
        SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY revised_at DESC, revision_id DESC) AS _r
        FROM (SELECT DISTINCT * FROM encyclopedia_pages))
    WHERE _r = 1
)"""


def plain_content(html: str) -> str:
    """Page text: script and style elements dropped, tags removed, white space collapsed."""
    no_code = rf"regexp_replace({html}, '(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>', ' ', 'g')"
    no_tags = rf"regexp_replace({no_code}, '<[^>]*>|<[^>]*$', ' ', 'g')"
    collapsed = rf"regexp_replace({no_tags}, '[\s\p{{Z}}]+', ' ', 'g')"
    return f"regexp_replace({collapsed}, '^ | $', '', 'g')"


def leading_sentences(text: str, n: int) -> str:
    """The first ``n`` sentences of single-spaced text joined by one space;
    a sentence ends after a run of . ? ! followed by a space."""
    parts = f"string_split(regexp_replace({text}, '([.?!])( )', '\\1' || chr(1) || '\\2', 'g'), chr(1))"
    kept = f"list_filter(list_transform({parts}, lambda s: {trim_ws('s')}), lambda s: s <> '')"
    return f"array_to_string({kept}[1:{n}], ' ')"


def entity_mentions(docs: str) -> str:
    """CTEs ending in ``mentions(article_id, start, end, entity, label)``: greedy
    longest-first, non-overlapping gazetteer spans over the token lists of
    ``docs(article_id, t)``, found by following each kept span to the first
    candidate starting at or after its end."""
    return f"""names AS (
    SELECT DISTINCT name, len({tokens('name')}) AS n FROM entity_gazetteer
    WHERE array_to_string({tokens('name')}, ' ') = name
),
lens AS (SELECT DISTINCT n FROM names),
grams AS (
    SELECT d.article_id, l.n AS len,
           unnest(list_transform(range(1, len(d.t) - l.n + 2), lambda i: array_to_string(d.t[i:i + l.n - 1], ' '))) AS g,
           unnest(range(0, len(d.t) - l.n + 1)) AS start
    FROM {docs} d, lens l
),
best AS (
    SELECT g.article_id, g.start, max(g.len) AS len
    FROM grams g JOIN names ON names.n = g.len AND names.name = g.g GROUP BY g.article_id, g.start
),
nxt AS (
    SELECT a.article_id, a.start, a.len, min(b.start) AS next_start
    FROM best a LEFT JOIN best b ON a.article_id = b.article_id AND b.start >= a.start + a.len
    GROUP BY a.article_id, a.start, a.len
),
walk AS (
    WITH RECURSIVE w AS (
        SELECT * FROM nxt WHERE (article_id, start) IN (SELECT (article_id, min(start)) FROM best GROUP BY article_id)
        UNION ALL
        SELECT n.* FROM w JOIN nxt n ON n.article_id = w.article_id AND n.start = w.next_start
    ) SELECT * FROM w
),
spans AS (
    SELECT w.article_id, CAST(w.start AS INT) AS start, CAST(w.start + w.len AS INT) AS "end", g.g AS entity
    FROM walk w JOIN grams g ON g.article_id = w.article_id AND g.start = w.start AND g.len = w.len
),
mentions AS (
    SELECT s.article_id, s.start, s."end", s.entity, l.label
    FROM spans s JOIN (SELECT DISTINCT name, label FROM entity_gazetteer) l ON l.name = s.entity
)"""


def sentence_list(text: str) -> str:
    """Trimmed, non-empty sentences of ``text``: a break after a run of . ? !
    followed by white space, or at a blank line."""
    marked = (
        rf"regexp_replace(regexp_replace({text}, '([.?!])([\s\p{{Z}}])', '\1' || chr(1) || '\2', 'g'), "
        rf"'\n[^\S\n]*\n', chr(1), 'g')"
    )
    return f"list_filter(list_transform(string_split({marked}, chr(1)), lambda x: {trim_ws('x')}), lambda x: x <> '')"


# Unique articles with a body and their language: the lang of the outlet,
# 'es' when the outlet is unknown.
ARTICLE_LANGS = """langs AS (
    SELECT a.article_id, coalesce(o.lang, 'es') AS lang, a.body
    FROM (SELECT DISTINCT article_id, outlet, body FROM news_articles WHERE body IS NOT NULL) a
    LEFT JOIN news_outlets o ON lower(trim(a.outlet)) = o.outlet
)"""

# Keyword candidates: per sentence, tokens whose lowercase form is a NOUN of
# the article's language and not a function word, renumbered from 0.
KEYWORD_CANDIDATES = f"""{ARTICLE_LANGS},
sents AS (
    SELECT article_id, lang, generate_subscripts(p, 1) - 1 AS sent_id, unnest(p) AS sentence
    FROM (SELECT article_id, lang, {sentence_list('body')} AS p FROM langs)
),
toks AS (
    SELECT article_id, lang, sent_id, generate_subscripts(t, 1) AS tpos, unnest(t) AS token
    FROM (SELECT article_id, lang, sent_id, {tokens('sentence')} AS t FROM sents)
),
nouns AS (SELECT DISTINCT lang, word FROM word_tags WHERE tag = 'NOUN'),
stops AS (
    SELECT DISTINCT lang, lower({trim_ws('word')}) AS word FROM word_tags
    WHERE tag IN ('ADP', 'DET', 'PRON', 'CCONJ', 'SCONJ', 'AUX')
),
candidates AS (
    SELECT article_id, CAST(sent_id AS INT) AS sent_id,
           CAST(row_number() OVER (PARTITION BY article_id, sent_id ORDER BY tpos) - 1 AS INT) AS pos, token
    FROM toks t
    WHERE EXISTS (SELECT 1 FROM nouns n WHERE n.lang = t.lang AND n.word = lower(t.token))
      AND NOT EXISTS (SELECT 1 FROM stops s WHERE s.lang = t.lang AND s.word = lower(t.token))
),
pairs AS (
    SELECT DISTINCT x.article_id, x.token AS a, y.token AS b
    FROM candidates x JOIN candidates y
      ON x.article_id = y.article_id AND x.sent_id = y.sent_id AND y.pos - x.pos BETWEEN 1 AND 3
),
graph AS (
    SELECT article_id, src, dst, CAST(count(*) AS INT) AS weight,
           count(*) / sum(count(*)) OVER (PARTITION BY article_id, dst) AS norm_weight
    FROM (SELECT article_id, a AS src, b AS dst FROM pairs
          UNION ALL SELECT article_id, b, a FROM pairs WHERE a <> b)
    GROUP BY article_id, src, dst
),
nodes AS (
    SELECT article_id, token AS word, min(sent_id * 1000000 + pos) AS first FROM candidates GROUP BY article_id, token
),
step1 AS (
    SELECT n.article_id, n.word, 0.15 + 0.85 * coalesce(sum(g.norm_weight), 0) AS score
    FROM nodes n LEFT JOIN graph g ON g.article_id = n.article_id AND g.src = n.word
    GROUP BY n.article_id, n.word
),
scores AS (
    SELECT n.article_id, n.word, 0.15 + 0.85 * coalesce(sum(g.norm_weight * s.score), 0) AS score
    FROM nodes n LEFT JOIN graph g ON g.article_id = n.article_id AND g.src = n.word
    LEFT JOIN step1 s ON s.article_id = g.article_id AND s.word = g.dst
    GROUP BY n.article_id, n.word
)"""

# Term statistics over the normalised token lists of unique articles.
NORMALIZED_DOCS = rf"""docs AS (
    SELECT article_id,
           list_transform(list_filter({tokens('body')}, lambda t: regexp_matches(t, '[\p{{L}}\p{{M}}\p{{N}}]')),
                          lambda t: lower(t)) AS tokens
    FROM (SELECT DISTINCT article_id, body FROM news_articles WHERE body IS NOT NULL)
),
occ AS (SELECT article_id, unnest(tokens) AS term FROM docs),
term_counts AS (SELECT article_id, term, count(*) AS count FROM occ GROUP BY article_id, term),
stats AS (SELECT term, count(*) AS doc_freq, sum(count) AS freq FROM term_counts GROUP BY term)"""


def dictionary(top_n: int) -> str:
    """CTE ``dictionary(term, term_id, doc_freq, freq)`` without the ``top_n`` highest doc_freq terms."""
    return f"""dictionary AS (
    SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INT) AS term_id, doc_freq, CAST(freq AS BIGINT) AS freq
    FROM stats WHERE term NOT IN (SELECT term FROM stats ORDER BY doc_freq DESC, term LIMIT {top_n})
)"""


# Loaded word vectors: width is the most common length; rows with a null
# vector, another length, a null or non-finite element, or a word held by
# several rows are rejected. ``u`` is the unit vector in double precision.
LOADED_VECTORS = """widths AS (
    SELECT len(vector) AS n, count(*) AS c FROM word_vectors WHERE vector IS NOT NULL GROUP BY n
),
width AS (SELECT n FROM widths ORDER BY c DESC, n LIMIT 1),
copies AS (SELECT word, count(*) AS c FROM word_vectors GROUP BY word),
loaded AS (
    SELECT v.word, v.vector, sqrt(list_sum(list_transform(CAST(v.vector AS DOUBLE[]), lambda x: x * x))) AS norm
    FROM word_vectors v JOIN copies USING (word)
    WHERE v.vector IS NOT NULL AND len(v.vector) = (SELECT n FROM width)
      AND len(list_filter(v.vector, lambda x: x IS NULL OR NOT isfinite(x))) = 0 AND copies.c = 1
),
units AS (
    SELECT word, CASE WHEN norm > 0 THEN list_transform(CAST(vector AS DOUBLE[]), lambda x: x / norm)
                      ELSE list_transform(CAST(vector AS DOUBLE[]), lambda x: 0.0) END AS u
    FROM loaded
),
ordered AS (SELECT row_number() OVER (ORDER BY word) - 1 AS j, word FROM loaded)"""


def unit_of(v: str) -> str:
    """A double list scaled to unit length; a zero list stays zero."""
    n = f"sqrt(list_sum(list_transform({v}, lambda x: x * x)))"
    return f"CASE WHEN {n} > 0 THEN list_transform({v}, lambda x: x / {n}) ELSE {v} END"


def word_terms(text: str) -> str:
    """Lowercased tokens holding a letter, mark or digit."""
    return (
        rf"list_transform(list_filter({tokens(text)}, lambda t: regexp_matches(t, '[\p{{L}}\p{{M}}\p{{N}}]')), "
        rf"lambda t: lower(t))"
    )

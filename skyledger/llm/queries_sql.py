"""DuckDB reference versions of the corpus queries expressible in SQL. Not designed to scale."""

DOCUMENT_DUPLICATES_SQL = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    placed AS (
        SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i
        FROM worded),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(
            ' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
        FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY i) QUALIFY i <= greatest(n - 3, 1)),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)),
    reach(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
    SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles"""

BM25_TOP_TEN_SQL = r"""
    WITH words AS (
        SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\pM\pN]+')) AS term
        FROM documents),
    counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
    corpus AS (
        SELECT count(*) AS n, (SELECT count(*) FROM words) / count(*) AS mean FROM documents),
    postings AS (
        SELECT doc_id, term, tf, count(*) OVER (PARTITION BY term) AS df,
            sum(tf) OVER (PARTITION BY doc_id) AS length
        FROM counts),
    weights AS (
        SELECT doc_id, term, ceil(
            ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2
            / (tf + 1.2 * (0.25 + 0.75 * length / mean)) * 2 ** 30) / 2 ** 30 AS weight
        FROM postings, corpus),
    scores AS (
        SELECT q.doc_id AS query_id, w.doc_id, sum(weight) AS score
        FROM counts q JOIN weights w USING (term) WHERE q.doc_id % 100 = 0 GROUP BY ALL)
    SELECT query_id,
        (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
        doc_id, score
    FROM scores QUALIFY rank <= 10"""

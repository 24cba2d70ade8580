"""DuckDB SQL reference queries for some of the plans, over views named after the input tables.

Tests compare each plan with the query of the same name. Plans that stem or parse have no reference query.
"""

# ASCII tokeniser. DuckDB regexes lack backreferences, so repeated characters are detected by position.
_SPLIT_WORDS = """[
    lower(token) FOR token IN regexp_extract_all(coalesce({text}, ''), '[A-Za-z0-9]+')
    IF length(token) <= 2000
        AND length(regexp_replace(token, '[^0-9]', '', 'g')) <= 4
        AND len([i FOR i IN range(1, length(token) - 2) IF token[i:i + 3] = repeat(token[i], 4)]) = 0
]"""

_INDEX = f"""
WITH analysed AS (
    SELECT doc_id, {_SPLIT_WORDS.format(text="title")} AS in_title, {_SPLIT_WORDS.format(text="body")} AS in_body
    FROM articles
), lengths AS (
    SELECT doc_id, len(in_title) AS title_len, len(in_body) AS body_len, title_len + body_len AS dl FROM analysed
), occurrences AS (
    SELECT doc_id, unnest(in_title || in_body) AS term, unnest(range(len(in_title || in_body))) AS place FROM analysed
), postings AS (
    SELECT term, doc_id, dl, count(*) AS tf, count(*) FILTER (place < title_len) AS title_tf,
        list(place ORDER BY place) AS places
    FROM occurrences JOIN lengths USING (doc_id) GROUP BY ALL
), lexicon AS (
    SELECT term, count(*) AS df, sum(tf)::BIGINT AS cf, sum(title_tf)::BIGINT AS title_cf,
        min((doc_id, places[1])) AS first_seen, row_number() OVER (ORDER BY term) - 1 AS term_id
    FROM postings GROUP BY term
), informative AS (
    SELECT * FROM lexicon WHERE cf <= (SELECT count(*) FROM articles)
)"""

_QUERIES = f"""{_INDEX}, queries AS (
    SELECT qid, term, count(*) / max(count(*)) OVER (PARTITION BY qid) AS q, count(*) OVER (PARTITION BY qid) AS size
    FROM (SELECT qid, unnest({_SPLIT_WORDS.format(text="query_text")}) AS term FROM topics) GROUP BY qid, term
)"""

_CLAUSES = f"""{_INDEX}, members AS (
    SELECT clause_id, qid, kind, len(words) AS size, unnest(words) AS term, unnest(range(len(words))) AS step
    FROM (SELECT *, {_SPLIT_WORDS.format(text="array_to_string(terms, ' ')")} AS words FROM query_clauses)
)"""

_USABLE_ITEMS = """
WITH items AS (
    SELECT DISTINCT item_no, stream_id, doc_id, schost, source, stream_time.zulu_timestamp AS time_text,
        length(body.clean_visible) AS n_chars
    FROM stream_items WHERE doc_id IS NOT NULL AND body.clean_visible <> ''
)"""

SEARCH_BM25 = f"""{_QUERIES}, scores AS (
    SELECT qid, doc_id, sum(
        9 * q / (8 + q) * tf / (tf + 1.2 * (0.25 + 0.75 * dl / (SELECT avg(dl) FROM lengths)))
        * log2(((SELECT count(*) FROM articles) - df + 0.5) / (df + 0.5))
    ) AS score
    FROM queries JOIN informative USING (term) JOIN postings USING (term) GROUP BY qid, doc_id
)
SELECT qid, doc_id, (row_number() OVER (PARTITION BY qid ORDER BY round(score, 6) DESC, doc_id) - 1)::INT AS rank, score
FROM scores QUALIFY rank < 1000"""

ASSIGN_TERM_IDS = f"""{_INDEX}
SELECT term, df, cf, title_cf, term_id AS id_by_term,
    row_number() OVER (ORDER BY first_seen) - 1 AS id_by_first_seen,
    row_number() OVER (ORDER BY cf DESC, term) - 1 AS id_by_frequency
FROM lexicon"""

BLOCK_POSTINGS = f"""{_INDEX}
SELECT term, doc_id, tf,
    array_to_string(list_sort(list_distinct([least(place // 10, 100000) FOR place IN places])), ',') AS blocks
FROM postings"""

DOCUMENT_STATS = f"""{_INDEX}
SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS dense_id, dl, count(term) AS n_terms, title_len, body_len
FROM lengths LEFT JOIN postings USING (doc_id, dl) GROUP BY doc_id, dl, title_len, body_len"""

STREAM_RUNNING_LEXICON = f"""{_INDEX}
SELECT term, df, cf, (SELECT count(*) FROM articles) AS n_docs, (SELECT count(*) FROM occurrences) AS n_tokens
FROM lexicon"""

LOOKUP_TERMS = f"""{_QUERIES}
SELECT qid, term, term_id, coalesce(df, 0) AS df, coalesce(cf, 0) AS cf FROM queries LEFT JOIN lexicon USING (term)"""

TERM_RANGE = f"""{_QUERIES}
SELECT lo, term, df, cf, row_number() OVER (PARTITION BY lo ORDER BY term) - 1 AS ordinal
FROM (SELECT DISTINCT term[:3] AS lo FROM queries WHERE length(term) >= 3) JOIN lexicon ON term[:3] = lo"""

LOOKUP_POSTINGS = f"""{_QUERIES}
SELECT qid, doc_id, term, tf, title_tf, dl, array_to_string(places, ',') AS positions
FROM (SELECT DISTINCT qid, doc_id FROM judgments JOIN articles USING (docno))
JOIN queries USING (qid) JOIN postings USING (term, doc_id)"""

MATCH_ALL_TERMS = f"""{_QUERIES}
SELECT qid, doc_id, docno FROM queries JOIN postings USING (term) JOIN articles USING (doc_id)
GROUP BY qid, doc_id, docno, size HAVING count(*) = size"""

HIT_COUNTS = f"""{_QUERIES}, sizes AS (
    SELECT qid, count(queries.term)::INT AS n_terms, count(cf)::INT AS n_usable
    FROM topics LEFT JOIN queries USING (qid) LEFT JOIN informative USING (term) GROUP BY qid
), hits AS (
    SELECT qid, doc_id, count(*) AS matched
    FROM queries JOIN informative USING (term) JOIN postings USING (term) GROUP BY ALL
)
SELECT qid, n_terms, n_usable, count(doc_id) AS n_hits, count(*) FILTER (matched = n_usable) AS n_full,
    coalesce(max(matched), 0)::INT AS max_matched
FROM sizes LEFT JOIN hits USING (qid) GROUP BY ALL"""

MATCH_ANY_TERMS = f"""{_CLAUSES}
SELECT clause_id, doc_id, qid, count(*)::INT AS n_members, sum(tf)::BIGINT AS tf, sum(title_tf)::BIGINT AS title_tf,
    array_to_string(list_sort(flatten(list(places))), ',') AS positions
FROM (SELECT DISTINCT clause_id, qid, term FROM members WHERE kind = 'synonym') JOIN postings USING (term)
GROUP BY clause_id, doc_id, qid"""

MATCH_PHRASES = f"""{_CLAUSES}, found AS (
    SELECT clause_id, doc_id, qid, place - step AS first_place FROM members JOIN occurrences USING (term)
    WHERE kind = 'phrase' GROUP BY clause_id, doc_id, qid, first_place, size HAVING count(*) = size
)
SELECT clause_id, doc_id, qid, count(*) AS n_matches, string_agg(first_place, ',' ORDER BY first_place) AS starts
FROM found GROUP BY ALL"""

BUILD_REVERSE_META = """
SELECT meta_key, coalesce(given, '') AS meta_value, min(doc_id) AS doc_id, count(*) AS n_docs
FROM (SELECT doc_id, unnest(['docno', 'url']) AS meta_key, unnest([docno, url]) AS given FROM articles)
GROUP BY meta_key, meta_value"""

TOKENIZE_IDENTITY = """
SELECT field_name, term, count(*) AS df, min(doc_id) AS first_doc_id
FROM (UNPIVOT articles ON feed, source, url INTO NAME field_name VALUE term) WHERE term <> '' GROUP BY ALL"""

LOOKUP_META = """
WITH firsts AS (
    SELECT docno, count(*) OVER (PARTITION BY docno) AS n_docs, doc_id,
        coalesce(url, '') AS url, coalesce(source, '') AS source, published_at
    FROM articles QUALIFY doc_id = min(doc_id) OVER (PARTITION BY docno)
)
SELECT docno, coalesce(n_docs, 0) AS n_docs, doc_id, url, source, published_at::TIMESTAMP AS published_at
FROM (SELECT DISTINCT docno FROM judgments) LEFT JOIN firsts USING (docno)"""

READ_MANIFEST = r"""
WITH listed AS (
    SELECT line_no, regexp_replace(line_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS file_path
    FROM list_lines WHERE list_name = 'chunks'
)
SELECT line_no, row_number() OVER (ORDER BY line_no) - 1 AS file_no, file_path,
    file_bytes IS NOT NULL AS found, octet_length(file_bytes) AS n_bytes
FROM listed LEFT JOIN chunk_files USING (file_path) WHERE file_path <> '' AND file_path NOT LIKE '#%'"""

BUILD_META = f"""{_USABLE_ITEMS}
SELECT item_no, row_number() OVER (ORDER BY item_no) - 1 AS meta_id,
    coalesce(stream_id[:320], '') AS stream_id, coalesce(doc_id[:200], '') AS docno, coalesce(schost[:500], '') AS url,
    coalesce(source[:140], '') AS doc_type, coalesce(time_text[:50], '') AS time_text,
    len([rest FOR rest IN [stream_id[321:], doc_id[201:], schost[501:], source[141:], time_text[51:]] IF rest <> ''])
        ::INT AS n_cropped
FROM items"""

STREAM_UNIQUE_ITEMS = f"""{_USABLE_ITEMS}
SELECT doc_id AS docno, item_no, stream_id, n_chars FROM items QUALIFY item_no = min(item_no) OVER (PARTITION BY doc_id)
"""

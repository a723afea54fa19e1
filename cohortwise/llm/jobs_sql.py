"""DuckDB equivalents of the audit jobs that can be expressed in SQL, using their default parameters."""

BENCHMARK_OVERLAP = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS size
    FROM benchmark),
phrases AS (
    SELECT item_id, size, unnest([array_to_string(words[i : i + size - 1], ' ')
        FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM items WHERE len(words) > 0),
words AS (SELECT row_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs),
ahead AS (
    SELECT row_id, place,
        list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM words),
windows AS (
    SELECT row_id, place, array_to_string(words[:size], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT size FROM phrases) ON size <= len(words)),
hits AS (
    SELECT row_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (SELECT row_id, item_id, unnest(range(place, place + size)) AS hit FROM windows JOIN phrases USING (phrase))
    GROUP BY row_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_id)
"""

REPEATED_PASSAGES = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(coalesce(text, ''), '[^ \x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT row_id, doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs),
windows AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS phrase FROM words
    WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
judged AS (
    SELECT *, coalesce(phrase IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY phrase), false) AS repeats
    FROM windows),
kept AS (
    SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT * FROM judged QUALIFY NOT bool_or(repeats) OVER (PARTITION BY row_id ORDER BY place ROWS 49 PRECEDING))
    GROUP BY row_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (row_id)
"""

BEST_MATCHES = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS terms
    FROM documents),
corpus AS (SELECT count(*) AS documents, sum(len(terms)) AS length FROM docs WHERE len(terms) > 0),
counts AS MATERIALIZED (
    SELECT row_id, doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
        10 + 90 * n * (SELECT documents FROM corpus) // (SELECT length FROM corpus) AS m
    FROM (SELECT row_id, doc_id, len(terms) AS n, unnest(terms) AS term FROM docs)
    GROUP BY row_id, doc_id, n, term),
items AS (
    SELECT DISTINCT item_id, text, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM benchmark),
scores AS (
    SELECT item_id, text, doc_id, sum(
        floor(1000 * ln((2 * (SELECT documents FROM corpus) + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM items JOIN counts USING (term) GROUP BY item_id, text, row_id, doc_id)
SELECT item_id, (row_number() OVER (PARTITION BY item_id, text ORDER BY score DESC, doc_id NULLS LAST))::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

STRONGEST_COLLOCATIONS = r"""
WITH pieces AS MATERIALIZED (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents)),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
counts AS MATERIALIZED (
    SELECT lang, string_split(phrase, ' ') AS words, count(*) AS uses FROM (
        SELECT lang, unnest([array_to_string(words[i : i + size - 1], ' ')
            FOR i IN range(1, len(words) - size + 2)]) AS phrase
        FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS size FROM pieces))
    GROUP BY lang, phrase HAVING uses >= 100),
inner_parts AS (
    SELECT lang, uses, unnest(flatten([[words[i : j] FOR j IN range(i + 1, len(words) + 1) IF j - i + 1 < len(words)]
        FOR i IN range(1, len(words))])) AS words
    FROM counts),
cuts AS (
    SELECT own.lang, own.words, own.uses AS a, unnest(range(1, len(own.words))) AS cut
    FROM counts own ANTI JOIN inner_parts part
        ON part.lang = own.lang AND part.words = own.words AND part.uses >= own.uses),
weakest AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.uses AS l, tail.uses AS r, n,
        (1000::HUGEINT * a * n // (head.uses::HUGEINT * tail.uses))::BIGINT AS score
    FROM cuts JOIN totals ON totals.lang = cuts.lang
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[:cut]
    JOIN counts tail ON tail.lang = cuts.lang AND tail.words = cuts.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, cut) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest QUALIFY rank <= 2000
"""

COMMON_LINES = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (
    SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT row_id, doc_id, generate_subscripts(lines, 1) AS place, unnest(lines) AS line FROM docs)),
common AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT [doc_id]) >= 5),
judged AS (
    SELECT *, keeper IS NOT NULL AND keeper IS DISTINCT FROM doc_id AS dropped FROM lines LEFT JOIN common USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_id, doc_id
"""


def _place(url_col: str) -> str:
    """Return SQL expressions for a URL's lowercased host and its path, both with empty segments removed."""
    pattern = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::[0-9]*)?([^?#\s]*)"
    host, path = (
        f"regexp_extract({url_col}, '{pattern}', {group})" for group in (1, 2)
    )
    return f"""array_to_string(regexp_extract_all(lower({host}), '[^.]+'), '.') AS host,
        coalesce(array_to_string(regexp_extract_all({path}, '/[^/]+'), ''), '') AS path"""


LISTED_CAPTURES = f"""
WITH intervals AS (
    SELECT list_name, host || path AS pattern, action, listed_at AS valid_from, host AS domain, path AS prefix,
        least(expires_at, lead(listed_at) OVER (PARTITION BY list_name, host, path
            ORDER BY listed_at, list_position(['remove', 'allow', 'block'], action), expires_at NULLS LAST)) AS valid_to
    FROM (SELECT DISTINCT list_name, action, listed_at, expires_at, {_place("pattern")} FROM url_entries)
    WHERE listed_at IS NOT NULL AND host <> '' AND action IN ('remove', 'allow', 'block')),
verdicts AS (
    SELECT url, fetched_at, count(*) AS active, arg_max(
        struct_pack(list_name, pattern, action, valid_from, valid_to),
        (len(split(domain, '.')), len(split(prefix, '/')), action = 'block', list_name IS NOT NULL, list_name)) AS entry
    FROM (SELECT DISTINCT url, fetched_at, {_place("url")} FROM captures) JOIN intervals
        ON action <> 'remove' AND ends_with('.' || host, '.' || domain) AND starts_with(path || '/', prefix || '/')
        AND valid_from <= fetched_at AND coalesce(fetched_at < valid_to, true)
    GROUP BY ALL)
SELECT captures.*, coalesce(entry.action = 'block', false) AS blocked, coalesce(active, 0) AS active_entries,
    entry.list_name, entry.pattern, entry.action, entry.valid_from, entry.valid_to
FROM captures LEFT JOIN verdicts USING (url, fetched_at)
"""

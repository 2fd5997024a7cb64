"""Brute-force reference implementations of some of the `queries` in DuckDB SQL."""

SHINGLE_COMPONENTS_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [concat_ws(' ', z[1], z[2], z[3])
         FOR z IN list_zip(w, w[2:], w[3:])[:greatest(len(w) - 2, 1)]]) AS shingle
    FROM words),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 90 * (x.n + y.n - shared)),
reached(doc_id, a) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links USING (a))
SELECT doc_id, n AS n_shingles, min(a) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

URL_VERDICTS_SQL = r"""
WITH sites(action, name, start) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
patterns(pattern, regex) AS (VALUES
    ('||adult^', '^([^/?]*\.)?adult([^a-z0-9]|$)'),
    ('^porn^', '(^|[^a-z0-9])porn([^a-z0-9]|$)'),
    ('^xxx^', '(^|[^a-z0-9])xxx([^a-z0-9]|$)'),
    ('^casino^', '(^|[^a-z0-9])casino([^a-z0-9]|$)'),
    ('||poker^', '^([^/?]*\.)?poker([^a-z0-9]|$)'),
    ('||betting^', '^([^/?]*\.)?betting([^a-z0-9]|$)'),
    ('^viagra^', '(^|[^a-z0-9])viagra([^a-z0-9]|$)'),
    ('||spam^', '^([^/?]*\.)?spam([^a-z0-9]|$)'),
    ('||cheap-', '^([^/?]*\.)?cheap-'),
    ('||ads^', '^([^/?]*\.)?ads([^a-z0-9]|$)'),
    ('||adserver^', '^([^/?]*\.)?adserver([^a-z0-9]|$)'),
    ('||tracker.', '^([^/?]*\.)?tracker\.'),
    ('/banners/*.gif^', '/banners/.*\.gif([^a-z0-9]|$)'),
    ('/wp-login.php^', '/wp-login\.php([^a-z0-9]|$)')),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^#]*)', 1) AS address,
           translate(regexp_extract(address, '^[^/?]*'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(address, '^[^/?]*([^?]*)', 1) AS path
    FROM pages),
judged AS (
    SELECT *,
        (SELECT max_by([name || start, action], length(name || start)) FROM sites
         WHERE ends_with('.' || host, '.' || name) AND starts_with(path, start)) AS site,
        (SELECT max_by(pattern, (length(pattern), pattern)) FROM patterns
         WHERE regexp_matches(address, regex, 'is')) AS found
    FROM parts)
SELECT page_id, host, path, site[1] AS rule,
       coalesce(site[2], if(found IS NULL, 'allow', 'block')) AS verdict,
       CASE WHEN site IS NULL THEN found END AS pattern
FROM judged
"""

COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents),
words AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces),
totals AS (SELECT lang, sum(len(w)) AS n FROM words GROUP BY lang),
runs AS (
    SELECT lang, unnest([w[i:i + size - 1] FOR i IN range(1, len(w) - size + 2)]) AS w
    FROM words, range(1, 6) sizes(size)),
frequent AS (
    SELECT lang, w, array_to_string(w, ' ') AS phrase, count(*) AS f
    FROM runs GROUP BY lang, w HAVING f >= 100),
cuts AS (
    SELECT *, unnest(range(1, len(w))) AS k FROM frequent own
    WHERE NOT EXISTS (
        FROM frequent longer
        WHERE longer.lang = own.lang AND len(longer.w) > len(own.w) AND longer.f >= own.f
          AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' '))),
scored AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, tail.f AS r, n::BIGINT AS n,
           (1000 * n * c.f // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts c JOIN totals USING (lang)
    JOIN frequent head ON head.lang = c.lang AND head.w = c.w[:k]
    JOIN frequent tail ON tail.lang = c.lang AND tail.w = c.w[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""

SHARED_PREFIXES_SQL = """
WITH paths AS (
    SELECT conv_id,
           list([coalesce(role, ''), coalesce(text, '')] ORDER BY turn NULLS FIRST) AS turns
    FROM conversations GROUP BY conv_id),
members AS (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM paths),
nodes AS (
    SELECT turns[:depth] AS path, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
           string_agg(conv_id, ',' ORDER BY conv_id) FILTER (len(turns) = depth) AS ends
    FROM members GROUP BY ALL),
linked AS (
    SELECT n.*, p.conv_id AS parent_conv_id,
           (SELECT count(*) FROM nodes c
            WHERE c.depth = n.depth + 1 AND c.path[:c.depth - 1] = n.path) AS n_children
    FROM nodes n LEFT JOIN nodes p ON p.depth = n.depth - 1 AND p.path = n.path[:n.depth - 1])
SELECT n.conv_id, n.depth, n.parent_conv_id, n.n_convs, n.n_children,
       count(*) FILTER (s.n_children = 0) AS n_leaves,
       coalesce(sum((s.n_convs - 1) * length(s.path[-1][2])), 0)::BIGINT AS saved_tokens,
       sha256(coalesce(n.ends, '')) AS ends_sha256
FROM linked n JOIN linked s ON s.depth >= n.depth AND s.path[:n.depth] = n.path
GROUP BY ALL
"""

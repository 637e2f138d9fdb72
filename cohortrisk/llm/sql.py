"""Brute-force DuckDB reference implementations of selected corpus queries."""

URL_VERDICTS_SQL = r"""
    WITH rules (verdict, rule_host, rule_path) AS (
        VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
               ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
    parts AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, host, path, rule_host || rule_path AS rule,
           coalesce(verdict, 'allow') AS verdict
    FROM parts LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
           vec_id, score
    FROM (SELECT q.vec_id AS query_id, c.vec_id,
                 list_dot_product(q.vector, c.vector)::BIGINT AS score
          FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id)
    QUALIFY rank <= 5"""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            generate_series(1, greatest(len(words) - 4, 1)),
            lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
        FROM texts WHERE len(words) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
    reach (doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
    SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reach.doc_id) AS n_shingles,
           min(reached) AS component_id
    FROM reach GROUP BY doc_id"""

BENCHMARK_OVERLAP_SQL = r"""
    WITH texts AS (
        SELECT doc_id, item_id, regexp_extract_all(
            translate(coalesce(text, ''),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM (FROM documents UNION ALL BY NAME FROM benchmark)),
    widths AS (
        SELECT DISTINCT least(len(words), 10) AS width FROM texts
        WHERE item_id IS NOT NULL AND len(words) > 0),
    passages AS (
        SELECT doc_id, item_id, width, unnest(starts) AS start, unnest(list_transform(
            starts, lambda i: array_to_string(words[i:i + width - 1], ' '))) AS passage
        FROM (SELECT *, generate_series(1, len(words) - width + 1) AS starts FROM texts, widths
              WHERE item_id IS NULL OR width = least(len(words), 10))),
    hits AS (
        SELECT d.doc_id, b.item_id::VARCHAR AS item,
               unnest(range(d.start, d.start + width)) AS place
        FROM passages d JOIN passages b USING (passage, width)
        WHERE d.doc_id IS NOT NULL AND b.item_id IS NOT NULL)
    SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           n_hit > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL)
    LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""

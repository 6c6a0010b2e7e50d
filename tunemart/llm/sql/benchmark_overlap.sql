WITH docs AS MATERIALIZED (FROM {{folded_words}}),
items AS MATERIALIZED (
    SELECT row_number() OVER () AS item_no, item_id::VARCHAR AS item_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS size
    FROM benchmark WHERE len(words) > 0
),
item_windows AS (
    SELECT item_no, item_id, size, item_start,
           array_to_string(words[item_start + 1 : item_start + size], ' ') AS content
    FROM (SELECT *, unnest(range(len(words) - size + 1)) AS item_start FROM items)
),
following AS (
    SELECT row_no, start, list(word) OVER (
        PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS start FROM docs)
),
doc_windows AS (
    SELECT row_no, start, array_to_string(ten[:size], ' ') AS content
    FROM following JOIN (SELECT DISTINCT size FROM items) ON len(ten) >= size
),
hits AS (
    SELECT *, start - item_start AS diagonal,
           start - row_number() OVER (
               PARTITION BY row_no, item_no, start - item_start ORDER BY start) AS run
    FROM doc_windows JOIN item_windows USING (content)
),
matches AS (
    SELECT row_no, item_id, min(start) AS start, count(*) + size - 1 AS length
    FROM hits GROUP BY row_no, item_no, item_id, size, diagonal, run
),
found AS (
    SELECT row_no, len(list_distinct(flatten(list(range(start, start + length))))) AS n_hit,
           list_sort(list_distinct(list(item_id))) AS ids, max(length) AS longest
    FROM matches GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       longest IS NOT NULL AS contaminated, coalesce(longest, 0) AS longest_match
FROM docs LEFT JOIN found USING (row_no)

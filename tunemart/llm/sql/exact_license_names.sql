WITH docs AS MATERIALIZED (FROM {{folded_words}}),
names(label, phrase) AS (
    VALUES ('gpl', ['gnu', 'general', 'public', 'license']), ('apache', ['apache', 'license']),
           ('cc-by', ['cc', 'by']), ('mit', ['mit', 'license'])
),
places AS (
    SELECT row_no, label, start
    FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS start FROM docs)
    JOIN names ON word = phrase[1]
    JOIN docs USING (row_no)
    WHERE words[start + 1 : start + len(phrase)] = phrase
)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base,
       min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (row_no)
GROUP BY row_no, doc_id, n_words

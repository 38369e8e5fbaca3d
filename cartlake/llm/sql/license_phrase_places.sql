WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
places AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest([CASE
               WHEN words[i:i + 3] = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
               WHEN words[i:i + 1] = ['apache', 'license'] THEN 'apache'
               WHEN words[i:i + 1] = ['cc', 'by'] THEN 'cc-by'
               WHEN words[i:i + 1] = ['mit', 'license'] THEN 'mit'
           END FOR i IN range(1, len(words) + 1)]) AS label
    FROM worded),
found AS (
    SELECT doc_id, count(*) AS n, min(place) AS first_word, max(place) AS last_word,
           array_to_string(list_sort(list(DISTINCT label)), ',') AS labels
    FROM places WHERE label IS NOT NULL GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
       coalesce(labels, '') AS base_labels
FROM worded LEFT JOIN found USING (doc_id)

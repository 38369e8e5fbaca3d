-- uses: tidy_carts
WITH spellings AS (
    SELECT own_province AS spelling, count(*) AS carts,
        regexp_replace(strip_accents(own_province), '[^A-Z]', '', 'g') AS letters
    FROM tidy_carts WHERE own_province IS NOT NULL GROUP BY own_province
)
SELECT s.spelling, s.carts, first(c.spelling ORDER BY c.carts DESC, c.spelling) AS repaired
FROM spellings s
LEFT JOIN spellings c ON s.letters <> '' AND c.letters <> '' AND levenshtein(s.letters, c.letters) <= 1
GROUP BY ALL

WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS words
    FROM placed
), twins AS (
    SELECT doc_id, one.place, other.place - one.place AS distance
    FROM windows AS one JOIN windows AS other USING (doc_id, words)
    WHERE len(words) = 5 AND one.place != other.place
), covered AS (
    SELECT doc_id, count(*) AS n_words, sum(length(word)) AS n_chars
    FROM (SELECT DISTINCT doc_id, unnest(range(place, place + 5)) AS place
          FROM (SELECT DISTINCT doc_id, place FROM twins))
    JOIN placed USING (doc_id, place)
    GROUP BY doc_id
), longest AS (
    SELECT doc_id, max(n_words) AS n_words
    FROM (
        SELECT doc_id, count(*) + 4 AS n_words
        FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id, distance ORDER BY place) AS run
              FROM twins WHERE distance > 0)
        GROUP BY doc_id, distance, run)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered.n_words, 0) AS n_repeat_words,
        coalesce(covered.n_chars, 0)::BIGINT AS repeat_chars,
        coalesce(longest.n_words, 0) AS longest_repeat
    FROM worded LEFT JOIN covered USING (doc_id) LEFT JOIN longest USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND 4 * repeat_chars <= word_chars AND longest_repeat <= 200 AS kept,
    repeat_chars, longest_repeat
FROM measured

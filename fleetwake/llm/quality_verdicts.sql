-- The ledger of quality rules, with blocked words learned from the labels, and the verdict of the standard policy.
WITH chosen AS (
    SELECT doc_id, bool_or(toxic != 0) AS is_toxic FROM labels WHERE doc_id IS NOT NULL AND toxic IS NOT NULL
    GROUP BY doc_id QUALIFY row_number() OVER (PARTITION BY is_toxic ORDER BY md5(doc_id::VARCHAR)) <= 4000
), examples AS (
    SELECT doc_id, is_toxic, [lower(run) FOR run IN regexp_extract_all(min(text), '[\pL\pM]+')] AS runs
    FROM documents JOIN chosen USING (doc_id) GROUP BY doc_id, is_toxic
), uses AS (
    SELECT doc_id, is_toxic, word, lag(word) OVER own AS word_before, lead(word) OVER own AS word_after
    FROM (SELECT doc_id, is_toxic, unnest(runs) AS word, unnest(range(len(runs))) AS place FROM examples)
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), counts AS (
    SELECT word, count_if(is_toxic) AS toxic, count_if(NOT is_toxic) AS clean,
        sum(toxic) OVER () AS all_toxic, sum(clean) OVER () AS all_clean
    FROM (SELECT DISTINCT word, is_toxic, min(doc_id) FROM uses GROUP BY word, word_before, word_after, is_toxic)
    GROUP BY word
), learned AS (
    SELECT word, (toxic + clean) / (all_toxic + all_clean) AS share,
        2 * toxic * ln(greatest(toxic, 1) / (share * all_toxic))
            + 2 * clean * ln(greatest(clean, 1) / (share * all_clean)) AS evidence
    FROM counts
    WHERE least(all_toxic, all_clean) > 0 AND toxic * all_clean >= 10 * clean * all_toxic AND evidence >= 10.83
    ORDER BY evidence DESC, word LIMIT 2000
), blocked AS (
    SELECT list(word) AS blocked_words FROM (
        SELECT word FROM learned UNION SELECT unnest([
            'clown', 'disgusting', 'idiot', 'imbecile', 'loser', 'moron',
            'pathetic', 'scum', 'stupid', 'trash', 'worthless'
        ])
    )
), texts AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(ahead) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, ahead) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS place FROM repeated) GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words, len(lines) AS n_lines,
        len(list_distinct(words)) AS n_distinct_words,
        len(regexp_extract_all(text, '[\pL\pM]')) AS n_letters, len(regexp_extract_all(text, '\p{Lu}')) AS n_capitals,
        len(regexp_extract_all(text, '!')) AS n_exclamations,
        len([run FOR run IN regexp_extract_all(text, '[\pL\pM]+') IF lower(run) IN blocked_words]) AS n_blocked_words
    FROM (SELECT *, (FROM blocked) AS blocked_words FROM texts) LEFT JOIN covered USING (doc_id)
), ledger AS (
    SELECT *, [
        n_words < 20,
        100 * n_repeat_words > 30 * n_words,
        100 * n_symbols > 25 * n_words,
        100 * n_dup_lines > 30 * n_lines,
        word_chars NOT BETWEEN 3 * n_words AND 12 * n_words,
        100 * n_letters < 60 * word_chars,
        100 * n_capitals > 50 * n_letters,
        100 * n_exclamations > 25 * n_words,
        n_distinct_words * n_distinct_words < 4 * n_words,
        n_blocked_words >= 2 AND 200 * n_blocked_words >= n_words
    ]::BIGINT[] AS fails
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, fails[1] + fails[2] > 0 AS base_failed,
    list_sum(list_select(fails, [1, 2, 3, 6, 7, 10])) = 0 AND list_sum(list_select(fails, [4, 5, 8, 9])) <= 1 AS kept,
    list_sum([fails[rule + 1] << rule FOR rule IN range(10)])::BIGINT AS failures
FROM ledger

-- Removals of five text filters at each step of every order, straight from the documents.
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
tests AS (
    SELECT d.doc_id, part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
        MAP {
            'A': len(words) < 200,
            'B': 100 * len(list_distinct(words)) < 50 * len(words),
            'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text),
            'D': regexp_matches(text, '[#$%&*|]'),
            'E': d.doc_id > min(d.doc_id) OVER (PARTITION BY text)
        } AS fails
    FROM texts d LEFT JOIN labels l ON l.doc_id = d.doc_id
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
),
steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS filter, string_split(filter_order[1:step - 1], '') AS before
    FROM orders, range(1, 6) r(step)
),
judged AS (
    SELECT part, filter_order, step, filter, good, toxic, fails[filter] AS bad,
        len(list_filter(before, lambda b: fails[b])) > 0 AS gone,
        len(list_filter(map_values(fails), lambda f: f)) = 1 AS alone
    FROM tests, steps
),
counts AS (
    SELECT part, filter_order, step, filter,
        count(*) FILTER (NOT bad AND NOT gone) AS kept,
        count(*) FILTER (bad AND NOT gone) AS removed,
        count(*) FILTER (bad AND gone) AS redundant,
        count(*) FILTER (bad AND alone) AS unique_fails,
        count(*) FILTER (bad AND NOT gone AND good) AS good_lost,
        count(*) FILTER (bad AND NOT gone AND toxic) AS toxic_lost
    FROM judged GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    sum(removed) OVER (PARTITION BY part, filter)::BIGINT AS shapley
FROM counts

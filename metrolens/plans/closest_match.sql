-- Best partial-similarity name of the 2020 edition for each 2021 name (all pairs scored).
WITH tables AS (
    SELECT edition, doc, page_no, table_no, row_no,
           regexp_replace(cells[1], '[\r\n -]', '', 'g') AS name,
           CASE WHEN regexp_full_match(regexp_replace(cells[2], '[\r\n -]', '', 'g'), '[+-]?[0-9]+')
                THEN TRY_CAST(regexp_replace(cells[2], '[\r\n -]', '', 'g') AS INTEGER) END AS rank
    FROM ranking_cells
    WHERE row_no > 0 AND ((edition = 2019 AND page_no BETWEEN 134 AND 148)
                       OR (edition = 2020 AND page_no BETWEEN 23 AND 33)
                       OR (edition = 2021 AND page_no BETWEEN 31 AND 40))
),
e AS (SELECT DISTINCT name FROM tables WHERE edition = 2021 AND name IS NOT NULL),
c AS (SELECT DISTINCT name FROM tables WHERE edition = 2020 AND name IS NOT NULL),
pairs AS (
    SELECT e.name, c.name AS cand,
           CASE WHEN length(e.name) <= length(c.name) THEN e.name ELSE c.name END AS s,
           CASE WHEN length(e.name) <= length(c.name) THEN c.name ELSE e.name END AS l
    FROM e, c WHERE e.name NOT IN (SELECT name FROM c)
),
scored AS (SELECT name, cand, CASE WHEN length(s) = 0 THEN CASE WHEN length(l) = 0 THEN 100.0 ELSE 0.0 END
     ELSE 100.0 * (1.0 - list_min(list_transform(range(1, length(l) - length(s) + 2),
                                                  lambda i: list_reduce(list_transform(range(1, length(s) + 1), lambda ci: substr(s, ci, 1)),
        lambda prev, ch: list_reduce(range(1, length(substr(l, i, length(s))) + 1),
            lambda row, j: list_append(row, least(prev[j + 1] + 1, row[j] + 1,
                prev[j] + CASE WHEN ch = substr(substr(l, i, length(s)), j, 1) THEN 0 ELSE 1 END)),
            [prev[1] + 1]),
        list_transform(range(0, length(substr(l, i, length(s))) + 1), lambda k: k))[-1])) / length(s)) END AS score FROM pairs),
best AS (
    SELECT name, cand AS match, score FROM scored WHERE score > 0
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY score DESC, cand) = 1
)
SELECT e.name, b.match, b.score FROM e LEFT JOIN best b ON b.name = e.name

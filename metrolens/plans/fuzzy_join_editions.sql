-- Best whole-string match of the 2020 edition at 90 or above for each 2021 name (all pairs scored).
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
merged AS (
    SELECT name,
           min(CASE WHEN edition = 2019 THEN rank END) AS rank_2019,
           min(CASE WHEN edition = 2020 THEN rank END) AS rank_2020,
           min(CASE WHEN edition = 2021 THEN rank END) AS rank_2021,
           bool_or(edition = 2019) AS in_2019, bool_or(edition = 2020) AS in_2020, bool_or(edition = 2021) AS in_2021
    FROM tables WHERE name IS NOT NULL GROUP BY name
),
l AS (SELECT name, rank_2021 FROM merged WHERE rank_2021 IS NOT NULL),
r AS (SELECT name, rank_2020 FROM merged WHERE rank_2020 IS NOT NULL),
scored AS (
    SELECT l.name, r.name AS matched_key, r.rank_2020,
           CASE WHEN greatest(length(l.name), length(r.name)) = 0 THEN 100.0
                ELSE 100.0 * (1.0 - list_reduce(list_transform(range(1, length(l.name) + 1), lambda ci: substr(l.name, ci, 1)),
        lambda prev, ch: list_reduce(range(1, length(r.name) + 1),
            lambda row, j: list_append(row, least(prev[j + 1] + 1, row[j] + 1,
                prev[j] + CASE WHEN ch = substr(r.name, j, 1) THEN 0 ELSE 1 END)),
            [prev[1] + 1]),
        list_transform(range(0, length(r.name) + 1), lambda k: k))[-1] / greatest(length(l.name), length(r.name))) END AS score
    FROM l, r
),
best AS (
    SELECT * FROM scored WHERE score >= 90
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY score DESC, matched_key) = 1
)
SELECT l.name, l.rank_2021, b.matched_key, b.score, b.rank_2020
FROM l LEFT JOIN best b ON b.name = l.name

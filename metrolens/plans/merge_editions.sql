-- One row per exact ranked name with its rank per edition.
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
)
SELECT name, rank_2019, rank_2020, rank_2021 FROM merged

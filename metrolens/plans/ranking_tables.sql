-- Name and rank rows of each edition's ranking table.
WITH tables AS (
    SELECT edition, doc, page_no, table_no, row_no,
           regexp_replace(cells[1], '[\r\n -]', '', 'g') AS name,
           CASE WHEN regexp_full_match(regexp_replace(cells[2], '[\r\n -]', '', 'g'), '[+-]?[0-9]+')
                THEN TRY_CAST(regexp_replace(cells[2], '[\r\n -]', '', 'g') AS INTEGER) END AS rank
    FROM ranking_cells
    WHERE row_no > 0 AND ((edition = 2019 AND page_no BETWEEN 134 AND 148)
                       OR (edition = 2020 AND page_no BETWEEN 23 AND 33)
                       OR (edition = 2021 AND page_no BETWEEN 31 AND 40))
)
SELECT * FROM tables

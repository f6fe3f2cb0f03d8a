-- Ranked names grouped through chains of substring matches.
WITH RECURSIVE tables AS (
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
states AS (
    SELECT name, CASE WHEN contains(name, ',') THEN trim(split_part(name, ',', -1), ' ') END AS state FROM merged
),
pairs AS (
    SELECT x.name AS a, y.name AS b
    FROM states x JOIN states y ON x.name <> y.name AND x.state IS NOT DISTINCT FROM y.state
    WHERE length(y.name) >= greatest(5, length(y.name) // 2 + 1)
      AND len(list_filter(range(1, length(y.name) - greatest(5, length(y.name) // 2 + 1) + 2),
                          lambda i: contains(x.name, substr(y.name, i, greatest(5, length(y.name) // 2 + 1))))) > 0
),
edges AS (SELECT a AS u, b AS v FROM pairs UNION SELECT b, a FROM pairs),
reach(u, v) AS (
    SELECT name, name FROM merged
    UNION
    SELECT r.u, e.v FROM reach r JOIN edges e ON e.u = r.v
),
groups AS (SELECT u AS name, min(v) AS group_id FROM reach GROUP BY u)
SELECT name, group_id FROM groups

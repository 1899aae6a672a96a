WITH RECURSIVE busy AS (
    SELECT *
    FROM (SELECT cell_y, cell_x, count(*) AS request_count FROM $requests_in_cells GROUP BY ALL)
    QUALIFY request_count > avg(request_count) OVER ()
),
touching AS (
    SELECT [a.cell_y, a.cell_x] AS cell, [b.cell_y, b.cell_x] AS neighbour
    FROM busy AS a JOIN busy AS b
      ON b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1 AND abs(a.cell_x - b.cell_x) <= 1
),
reaches (cell, reached) AS (
    SELECT cell, neighbour FROM touching
    UNION
    SELECT reaches.cell, neighbour FROM reaches JOIN touching ON touching.cell = reached
),
regions AS (SELECT cell, min(reached) AS region FROM reaches GROUP BY cell)
SELECT cell_y, cell_x, request_count, region[1] AS region_y, region[2] AS region_x,
       count(*) OVER (PARTITION BY region) AS region_cells,
       (sum(request_count) OVER (PARTITION BY region))::BIGINT AS region_requests
FROM busy JOIN regions ON cell = [cell_y, cell_x]

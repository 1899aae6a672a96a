SELECT cell_y, cell_x, count(*) AS request_count, count(*) - count(closed_date) AS still_open,
       first(sr_type ORDER BY alike DESC, sr_type NULLS LAST) AS top_type,
       max(alike) AS top_type_count
FROM (
    SELECT *, count(*) OVER (PARTITION BY cell_y, cell_x, sr_type) AS alike FROM $requests_in_cells
)
GROUP BY cell_y, cell_x

WITH requests AS (
    SELECT sr_number, nullif($address, '') AS address, latitude AS y, longitude AS x,
           coalesce(y BETWEEN 38 AND 39 AND x BETWEEN -42 AND -41, false) AS is_inside,
           coalesce(x BETWEEN 38 AND 39 AND y BETWEEN -42 AND -41, false) AS is_swapped
    FROM $build_silver
),
known AS (
    SELECT address, y, x
    FROM requests
    WHERE is_inside
    GROUP BY address, y, x
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY count(*) DESC, y DESC, x DESC) = 1
)
SELECT sr_number,
       CASE WHEN is_swapped THEN 'swapped' WHEN known.y IS NULL THEN 'none' ELSE 'address' END
           AS method,
       if(is_swapped, requests.x, known.y) AS latitude,
       if(is_swapped, requests.y, known.x) AS longitude
FROM requests LEFT JOIN known USING (address)
WHERE NOT is_inside

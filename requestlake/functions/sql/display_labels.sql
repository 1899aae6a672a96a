SELECT format('{:,}', count(*)) AS count_text, 'Ward ' || ward AS ward_label,
       strftime(day, '%B %d, ') || left(day::VARCHAR, 4) AS long_date, day::VARCHAR AS iso_date
FROM (SELECT ward, created_date::DATE AS day FROM $build_silver)
GROUP BY ward, day

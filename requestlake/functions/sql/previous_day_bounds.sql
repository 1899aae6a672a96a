SELECT file_path, (landed_at::DATE - 1)::TIMESTAMP AS day_start,
       landed_at::DATE::TIMESTAMP AS day_end
FROM landing_files

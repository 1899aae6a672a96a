SELECT $fields FROM portal_requests WHERE $created_at >= TIMESTAMP '2025-02-20 08:00:00'

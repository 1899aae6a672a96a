SELECT $fields
FROM portal_requests
WHERE DATE '2025-05-20' IN (($created_at)::DATE, ($modified_at)::DATE)

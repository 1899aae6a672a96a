SELECT $fields
FROM portal_requests
WHERE ($created_at)::DATE BETWEEN DATE '2025-05-01' AND DATE '2025-05-20'
   OR ($modified_at)::DATE BETWEEN DATE '2025-05-01' AND DATE '2025-05-20'

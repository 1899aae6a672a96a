SELECT sr_number, created_date::DATE AS request_date FROM $conform

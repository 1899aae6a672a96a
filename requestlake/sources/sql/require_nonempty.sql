SELECT count(*) AS total_records, total_records - count(sr_number) AS null_sr_number,
       total_records - count(created_date) AS null_created_date,
       total_records - count(DISTINCT sr_number) AS duplicate_count
FROM $pending_records

SELECT * FROM $upsert_latest

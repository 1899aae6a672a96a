SELECT count(*) AS modified_count FROM $updated_on

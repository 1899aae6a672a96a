SELECT sr_number, is_missing_location FROM $conform

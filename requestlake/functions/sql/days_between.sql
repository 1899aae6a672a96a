SELECT sr_number, $days_to_close::INT AS days_to_close FROM $conform

SELECT * FROM $changed_on

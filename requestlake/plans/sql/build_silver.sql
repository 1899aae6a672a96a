SELECT * FROM (SELECT $silver_columns FROM $newest_bronze) WHERE created_date IS NOT NULL

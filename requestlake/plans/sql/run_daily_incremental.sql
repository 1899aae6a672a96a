SELECT * FROM $run_daily

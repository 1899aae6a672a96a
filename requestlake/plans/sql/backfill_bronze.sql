SELECT * FROM $trailing_window

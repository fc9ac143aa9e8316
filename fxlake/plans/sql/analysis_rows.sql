SELECT * FROM analysis

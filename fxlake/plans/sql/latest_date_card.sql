SELECT max(date) AS latest_data_date FROM analysis

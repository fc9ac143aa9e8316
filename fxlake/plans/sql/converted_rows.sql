SELECT request_id, from_ccy, to_ccy, rate, rate_date, converted_minor FROM converted_requests

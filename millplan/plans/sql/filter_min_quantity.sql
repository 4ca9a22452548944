-- quantities: required_qty, withdrawn_qty
SELECT * FROM components WHERE required_qty >= 1

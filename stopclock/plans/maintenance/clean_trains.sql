FROM raw_train_arrivals
WHERE run_number IS NOT NULL AND route IN ('Red', 'Blue', 'Brn', 'G', 'Org', 'P', 'Pink', 'Y')

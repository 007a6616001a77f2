SELECT filename, VendorID, lpep_pickup_datetime FROM green_trips WHERE payment_type IS NULL

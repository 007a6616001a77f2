SELECT from_field FROM (
  SELECT CASE WHEN regexp_full_match(PULocationID, '[+-]?[0-9]+') THEN TRY_CAST(PULocationID AS INTEGER) END AS from_field FROM yellow_trips)
WHERE from_field IS NOT NULL AND from_field NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)

SELECT LocationID, upper(Zone) AS upper_zone, lower(Zone) AS lower_zone, Borough || ' / ' || Zone AS label,
       replace(Zone, '/', ' & ') AS replaced, CAST(length(Zone) AS INTEGER) AS zone_length,
       CAST(instr(Zone, '/') AS INTEGER) AS slash_pos, right(Zone, 3) AS right3
FROM taxi_zones

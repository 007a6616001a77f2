SELECT LocationID AS locationid, Borough AS borough, Zone AS zone, service_zone FROM taxi_zones

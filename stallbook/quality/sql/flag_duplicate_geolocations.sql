SELECT *, row_number() OVER (PARTITION BY geolocations) > 1 AS is_duplicate FROM geolocations

SELECT * RENAME (rideable_type AS bike_type, member_casual AS rider_type)
FROM landed_trips

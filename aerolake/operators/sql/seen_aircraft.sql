-- Served aircraft that occur as an observed address.
SELECT * FROM served_aircraft WHERE icao IN (SELECT hex FROM observations)

-- uses: payload_readings
WITH readings AS (SELECT * FROM payload_readings)
SELECT * FROM ($charts_of)

-- uses: screen_readings
WITH readings AS (SELECT * FROM screen_readings)
SELECT * FROM ($charts_of)

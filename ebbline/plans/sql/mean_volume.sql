-- uses: screened_bars
SELECT ticker, (sum(volume) // count(volume))::BIGINT AS mean_volume
FROM screened_bars GROUP BY ticker

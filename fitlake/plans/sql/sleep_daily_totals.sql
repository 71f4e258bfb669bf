-- uses: sleep_totals
SELECT * FROM sleep_totals

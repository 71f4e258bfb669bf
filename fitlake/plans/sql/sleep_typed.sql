-- uses: sleep_typed
SELECT * FROM sleep_typed

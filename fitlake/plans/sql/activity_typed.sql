-- uses: activity_typed
SELECT * FROM activity_typed

-- uses: mart
SELECT * EXCLUDE (WellnessScore), CASE WHEN WellnessScore > 100 THEN 100.0 ELSE WellnessScore END AS WellnessScore FROM mart

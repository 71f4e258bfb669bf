-- uses: mart
SELECT ActivityDate, UserSegment, COUNT(DISTINCT Id) AS users, COUNT(*) AS rows,
  AVG(TotalSteps) AS mean_steps, AVG(WellnessScore) AS mean_wellness_score
FROM mart WHERE ActivityDate IS NOT NULL AND UserSegment IS NOT NULL
GROUP BY ActivityDate, UserSegment

-- uses: user_profile
SELECT UserSegment, engagement, COUNT(*) AS users FROM user_profile GROUP BY UserSegment, engagement

-- uses: clean
SELECT 'feed' AS layer, (SELECT COUNT(*) FROM activity_feed) AS rows
UNION ALL SELECT 'raw', (SELECT COUNT(*) FROM feed_decoded)
UNION ALL SELECT 'valid', (SELECT COUNT(*) FROM valid_rows)
UNION ALL SELECT 'rejected', (SELECT COUNT(*) FROM feed_classified WHERE reason IS NOT NULL)
UNION ALL SELECT 'clean', (SELECT COUNT(*) FROM clean)
UNION ALL SELECT 'kpi', (SELECT COUNT(*) FROM kpis)

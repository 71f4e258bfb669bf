-- uses: sleep_totals
SELECT COUNT(*) AS days,
  regr_sxy(TotalMinutesAsleep, TotalTimeInBed)
    / NULLIF(sqrt(regr_sxx(TotalMinutesAsleep, TotalTimeInBed) * regr_syy(TotalMinutesAsleep, TotalTimeInBed)), 0) AS correlation,
  SUM(TotalMinutesAsleep) / NULLIF(SUM(TotalTimeInBed), 0) AS efficiency
FROM sleep_totals

-- uses: user_profile
SELECT Id, active_days AS days, mean_active_minutes, engagement FROM user_profile

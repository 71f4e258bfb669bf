-- uses: user_profile
SELECT Id, step_days AS days, mean_steps, UserSegment FROM user_profile

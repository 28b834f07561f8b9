-- reads: check_between
SELECT * FROM check_between WHERE policy_rate < 0

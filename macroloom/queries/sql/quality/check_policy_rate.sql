-- reads: check_between, check_predicate
SELECT economy_id, period, 'between' AS rule, policy_rate FROM check_between
UNION ALL
SELECT economy_id, period, 'non_negative', policy_rate FROM check_predicate

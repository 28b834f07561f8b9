-- reads: stage_series, macro_panel, moving_averages, forecast_accuracy, catalog_seed
WITH inflation AS (
    SELECT * FROM observations WHERE series_group = 'inflation'
),
staged AS (
    SELECT
        'stg_' || name AS relation,
        count(series_group) FILTER (
            series_id IS NULL OR indicator IS NULL OR obs_date IS NULL OR value IS NULL
        ) AS nulls,
        count(indicator) FILTER (listed IS NULL) AS orphans
    FROM unnest(['inflation', 'rates', 'fx', 'credit']) AS names (name)
    LEFT JOIN stage_series ON series_group = name
    LEFT JOIN (SELECT DISTINCT economy_id, indicator, true AS listed FROM catalog_seed)
        USING (economy_id, indicator)
    GROUP BY 1
),
counts (relation, rule, failures) AS (
    SELECT relation, 'not_null', nulls FROM staged
    UNION ALL SELECT relation, 'relationships', orphans FROM staged
    UNION ALL SELECT 'raw_inflation', 'not_null', count(*) FROM inflation
        WHERE series_id IS NULL OR obs_date IS NULL OR indicator IS NULL
    UNION ALL SELECT 'raw_inflation', 'unique', count(*)
        FROM (SELECT 1 FROM inflation GROUP BY series_id, obs_date HAVING count(*) > 1)
    UNION ALL SELECT 'raw_forecasts', 'not_null', count(*) FROM forecasts
        WHERE indicator IS NULL OR survey_date IS NULL OR median IS NULL
    UNION ALL SELECT 'stg_forecasts', 'not_null', count(*) FROM stage_forecasts
        WHERE indicator IS NULL OR survey_date IS NULL OR median IS NULL
    UNION ALL SELECT 'dim_indicators', 'not_null', count(*) FROM catalog_seed
        WHERE series_id IS NULL OR indicator IS NULL
    UNION ALL SELECT 'dim_indicators', 'unique', count(*) FROM (
        SELECT 1 FROM catalog_seed GROUP BY series_id HAVING count(series_id) > 1
        UNION ALL
        SELECT 1 FROM catalog_seed GROUP BY economy_id, indicator HAVING count(indicator) > 1
    )
    UNION ALL SELECT 'aligned_indicators', 'not_null', count(*) FROM aligned_indicators
        WHERE economy_id IS NULL OR period IS NULL
    UNION ALL SELECT 'aligned_indicators', 'unique', count(*)
        FROM (SELECT 1 FROM aligned_indicators GROUP BY economy_id, period HAVING count(*) > 1)
    UNION ALL SELECT 'forecast_vs_actual', 'not_null', count(*) FROM forecast_vs_actual
        WHERE economy_id IS NULL OR period IS NULL
    UNION ALL SELECT 'forecast_vs_actual', 'accepted_values', count(*) FROM forecast_vs_actual
        WHERE indicator <> 'cpi_12m'
    UNION ALL SELECT 'macro_panel', 'not_null', count(*) FROM macro_panel
        WHERE economy_id IS NULL OR period IS NULL
    UNION ALL SELECT 'macro_panel', 'unique', count(*)
        FROM (SELECT 1 FROM macro_panel GROUP BY economy_id, period HAVING count(*) > 1)
    UNION ALL SELECT 'macro_panel', 'between', count(*) FROM macro_panel
        WHERE policy_rate NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'macro_panel', 'non_negative', count(*) FROM macro_panel
        WHERE policy_rate < 0
    UNION ALL SELECT 'moving_averages', 'not_null', count(*) FROM moving_averages
        WHERE economy_id IS NULL OR period IS NULL
    UNION ALL SELECT 'moving_averages', 'unique', count(*)
        FROM (SELECT 1 FROM moving_averages GROUP BY economy_id, period HAVING count(*) > 1)
    UNION ALL SELECT 'forecast_accuracy', 'not_null', count(*) FROM forecast_accuracy
        WHERE economy_id IS NULL OR year IS NULL OR indicator IS NULL
    UNION ALL SELECT 'forecast_accuracy', 'accepted_values', count(*) FROM forecast_accuracy
        WHERE indicator <> 'cpi_12m'
    UNION ALL SELECT 'forecast_accuracy', 'between', count(*) FROM forecast_accuracy
        WHERE n_periods NOT BETWEEN 1 AND 12
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM counts

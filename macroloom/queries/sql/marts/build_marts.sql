-- reads: stage_series, macro_panel, moving_averages, forecast_accuracy, catalog_seed
WITH members AS (
    SELECT 'stg_' || series_group AS relation, economy_id
    FROM stage_series
    WHERE series_group <> 'forecasts'
    UNION ALL SELECT 'stg_forecasts', economy_id FROM stage_forecasts
    UNION ALL SELECT 'aligned_indicators', economy_id FROM aligned_indicators
    UNION ALL SELECT 'forecast_vs_actual', economy_id FROM forecast_vs_actual
    UNION ALL SELECT 'macro_panel', economy_id FROM macro_panel
    UNION ALL SELECT 'moving_averages', economy_id FROM moving_averages
    UNION ALL SELECT 'forecast_accuracy', economy_id FROM forecast_accuracy
    UNION ALL SELECT 'dim_indicators', economy_id FROM catalog_seed
),
layers (layer, relations) AS (
    VALUES
        ('staging', ['stg_inflation', 'stg_rates', 'stg_fx', 'stg_credit', 'stg_forecasts']),
        ('intermediate', ['aligned_indicators', 'forecast_vs_actual']),
        ('marts', ['macro_panel', 'moving_averages', 'forecast_accuracy', 'dim_indicators'])
)
SELECT relation, layer, count(economy_id) AS n_rows, count(DISTINCT economy_id) AS n_economies
FROM (SELECT layer, unnest(relations) AS relation FROM layers)
LEFT JOIN members USING (relation)
GROUP BY 1, 2

-- reads: macro_panel
SELECT *
FROM macro_panel
WHERE economy_id IN (
    SELECT economy_id
    FROM observations
    WHERE series_group IN ('inflation', 'rates', 'fx', 'credit')
    GROUP BY 1
    HAVING count(DISTINCT series_group) = 4
)

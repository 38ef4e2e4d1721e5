WITH folds AS (
    SELECT fold::INT AS fold, (SELECT max(week_start) FROM store_demand) - 28 * fold::INT AS ends
    FROM range(4) AS numbers(fold)
)
SELECT DISTINCT fold, store_sku, week_start, if(week_start > ends - 28, 'validation', 'train') AS set_name
FROM store_demand
JOIN folds ON week_start <= ends - 35 OR (week_start > ends - 28 AND week_start <= ends)

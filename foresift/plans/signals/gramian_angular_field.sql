WITH signals AS (
    SELECT vec_id, embedding::DOUBLE[] AS xs, list_min(xs) AS low, list_max(xs) AS high FROM embeddings
    WHERE len([v FOR v IN embedding IF isfinite(v)]) = len(embedding) AND low < high
), angled AS (
    SELECT vec_id, [acos(2 * ((x - low) / (high - low)) - 1) FOR x IN xs] AS angles FROM signals
)
SELECT vec_id, row_index::INT AS row_index, [cos(angles[row_index + 1] + a) FOR a IN angles] AS field_row
FROM (SELECT *, unnest(range(len(angles))) AS row_index FROM angled)

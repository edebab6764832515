-- Stored result rows of the similarity job, written independently in plain SQL
-- (DuckDB dialect) over the view `assessments`. Used by the tests to check the
-- Spark job row by row. Left folds (list_reduce) keep the order of additions.
WITH cells AS (
    SELECT row_key, qualifier, value
    FROM (UNPIVOT assessments ON COLUMNS('^D_') INTO NAME qualifier VALUE value)
    WHERE qualifier LIKE 'D\_%' ESCAPE '\'
),
ranked AS (
    SELECT row_key, qualifier, value,
           row_number() OVER (PARTITION BY row_key ORDER BY qualifier) AS pos,
           TRY_CAST(trim(value) AS DOUBLE) AS num
    FROM cells
),
flags AS (
    SELECT *, max(CASE WHEN value <> '' THEN pos END) OVER (PARTITION BY row_key) AS last_filled
    FROM ranked
),
per_row AS (
    SELECT row_key,
           bool_or((value <> '' AND num IS NULL) OR (value = '' AND pos < last_filled)) AS bad,
           list(num ORDER BY pos) FILTER (WHERE value <> '') AS scores
    FROM flags
    GROUP BY row_key
),
attempts AS (
    SELECT a.row_key AS source_key,
           a.TENANTID AS tenant_id,
           coalesce(a.TESTID, 'null') AS test_id,
           CASE WHEN length(a.USERID) >= 9 THEN a.USERID ELSE rpad(a.USERID, 9, '*') END AS user_id,
           coalesce(p.scores, []::DOUBLE[]) AS scores
    FROM assessments a LEFT JOIN per_row p ON p.row_key = a.row_key
    WHERE a.TENANTID IS NOT NULL AND a.USERID IS NOT NULL AND NOT coalesce(p.bad, false)
),
stats AS (
    SELECT *, len(scores) AS n_dims,
           CASE WHEN len(scores) > 0 THEN list_reduce(scores, lambda x, y: x + y) / len(scores) END AS mean_score,
           coalesce(list_bool_or(list_transform(scores, lambda x: x > 10.0 AND NOT isnan(x))), false) AS over_scale
    FROM attempts
),
cohorts AS (
    SELECT tenant_id, test_id, min(n_dims) AS min_dims, bool_or(over_scale) AS is_percent
    FROM stats GROUP BY tenant_id, test_id
),
floored AS (
    SELECT s.*, c.is_percent
    FROM stats s JOIN cohorts c USING (tenant_id, test_id)
    WHERE c.min_dims >= 10
      AND (isnan(s.mean_score) OR s.mean_score >= CASE WHEN c.is_percent THEN 70.0 ELSE 7.0 END)
),
eligible AS (
    SELECT * FROM floored
    WHERE (tenant_id, test_id) IN (
        SELECT (tenant_id, test_id) FROM floored GROUP BY tenant_id, test_id HAVING count(*) >= 2)
),
pairs AS (
    SELECT a.tenant_id, a.test_id, a.source_key AS left_key, b.source_key AS right_key,
           a.user_id AS left_user, b.user_id AS right_user,
           list_transform(range(1, len(a.scores) + 1),
                          lambda i: a.scores[i] - coalesce(b.scores[i], 0.0)) AS diffs
    FROM eligible a JOIN eligible b
      ON a.tenant_id = b.tenant_id AND a.test_id = b.test_id AND a.source_key < b.source_key
    WHERE a.user_id <> b.user_id
),
scored AS (
    SELECT *, sqrt(list_reduce(list_transform(diffs, lambda x: x * x), lambda x, y: x + y)) AS distance
    FROM pairs
    WHERE list_bool_and(list_transform(diffs, lambda x: NOT isnan(x) AND abs(x) <= 2.0))
),
matches AS (
    SELECT *, 1.0::DOUBLE / (1.0::DOUBLE + 0.02::DOUBLE * distance) * 100.0::DOUBLE AS similarity
    FROM scored
),
directed AS (
    SELECT tenant_id, test_id, left_user AS user_id, right_user AS other_user_id, left_key, right_key, similarity
    FROM matches WHERE similarity > 80.0 AND NOT isnan(similarity)
    UNION ALL
    SELECT tenant_id, test_id, right_user, left_user, left_key, right_key, similarity
    FROM matches WHERE similarity > 80.0 AND NOT isnan(similarity)
),
resolved AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY tenant_id, test_id, user_id, other_user_id
                                     ORDER BY left_key DESC, right_key DESC) AS rn
        FROM directed) WHERE rn = 1
),
salted AS (
    SELECT *, lpad(CAST(CASE WHEN regexp_full_match(substr(tenant_id, 1, 6), '[0-9]+')
                             THEN CAST(substr(tenant_id, 1, 6) AS INTEGER) % 256 ELSE 0 END AS VARCHAR), 3, '0') AS salt
    FROM resolved
)
SELECT salt,
       salt || '_' || tenant_id || '_' || test_id || '_' || user_id || '_' || other_user_id AS row_key,
       tenant_id, test_id, user_id, other_user_id, similarity,
       CAST(similarity AS VARCHAR) || '%' AS similarity_text
FROM salted

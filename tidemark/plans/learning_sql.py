"""DuckDB reference SQL for the baseline report, the only ML query with an exact expected result."""

from tidemark.plans.shared_sql import COMPLETE_CENSUS_CTE, unpivot_categories

BASELINE_REPORT = f"""
WITH {COMPLETE_CENSUS_CTE},
commoner AS (SELECT label FROM complete GROUP BY label ORDER BY count(*) DESC, label LIMIT 1),
cases AS (
    SELECT field_name, category, label <> (SELECT label FROM commoner) AS positive
    FROM ({unpivot_categories("complete")} UNION ALL SELECT label, 'majority', '' FROM complete)
),
predicted AS (SELECT *, avg(positive::INTEGER) OVER (PARTITION BY field_name, category) > 0.5 AS says FROM cases),
counts AS (
    SELECT field_name AS baseline,
        count(*) FILTER (positive AND says) AS tp, count(*) FILTER (NOT positive AND says) AS fp,
        count(*) FILTER (positive AND NOT says) AS fn, count(*) FILTER (NOT positive AND NOT says) AS tn,
        count(*) AS total
    FROM predicted GROUP BY field_name
),
scored AS (
    SELECT *, tp + tn AS matched, fp + fn AS missed, 100 * (tp + tn) / total AS match_pct,
        ((tp + fn) * if(tp > 0, 2 * tp / (2 * tp + fp + fn), 0)
            + (tn + fp) * if(tn > 0, 2 * tn / (2 * tn + fp + fn), 0)) / total AS f1
    FROM counts
)
SELECT *, 1 - f1 AS test_error FROM scored
"""

WITH rules(family, since, capabilities) AS (VALUES
    ('Predictive', 1, ['notifications', 'data_drift']),
    ('Predictive', 2, ['accuracy_monitoring', 'custom_metric']),
    ('Predictive', 3, ['retraining_policy', 'monitoring_job', 'compliance_report']),
    ('Predictive', 4, ['challenger_model', 'segment_analysis', 'humility', 'fairness']),
    ('Generative', 1, ['accuracy_monitoring', 'notifications']),
    ('Generative', 2, ['compliance_report', 'compliance_test']),
    ('Generative', 3, ['guard_configuration']),
    ('Generative', 4, ['custom_metric']),
    ('Agentic', 1, ['tracing', 'notifications']),
    ('Agentic', 2, ['custom_metric']),
    ('Agentic', 3, ['guard_configuration'])
), deployments AS (
    SELECT asset_id, CASE WHEN model_type = 'TextGeneration' THEN 'Generative'
            WHEN model_type IN ('Agentic', 'AgenticWorkflow') THEN 'Agentic' ELSE 'Predictive' END AS family,
        if(importance <> '', upper(importance[1]) || lower(importance[2:]), 'Low') AS tier,
        list_distinct([c.capability FOR c IN checks IF c.enabled]) AS enabled,
        list_distinct([c.capability FOR c IN checks]) AS listed
    FROM ml_assets
    WHERE asset_type = 'deployment'
)
SELECT asset_id, d.family, tier, count(needed)::INT AS n_mandatory,
    round(coalesce(100 * count(*) FILTER (list_contains(enabled, needed)) / nullif(n_mandatory, 0), 100), 2)
        AS compliance_score,
    round(coalesce(max(100 * len(enabled) / nullif(len(listed), 0)), 0), 2) AS quality_score
FROM deployments d
LEFT JOIN (SELECT family, since, unnest(capabilities) AS needed FROM rules) r
    ON r.family = d.family AND since <= list_position(['Low', 'Moderate', 'High', 'Critical'], tier)
GROUP BY 1, 2, 3

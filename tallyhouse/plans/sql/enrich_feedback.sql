-- The support topics in order of precedence, with their keywords and verdicts.
WITH topics (place, topic, keywords, sentiment, severity, confidence) AS (VALUES
    (1, 'performance', 'slow|latency|lag', 'negative', 'high', 0.92),
    (2, 'reliability', 'fail|error|blank|disappear|bug', 'negative', 'high', 0.94),
    (3, 'billing', 'billing|card|upgrade|invoice|plan', 'negative', 'high', 0.90),
    (4, 'collaboration', 'invite|collaborator|comment', 'negative', 'medium', 0.84),
    (5, 'onboarding', 'checklist|onboard|first-run', 'positive', 'low', 0.88),
    (6, 'ux_clarity', 'publish|confirmation|success state', 'negative', 'medium', 0.82),
    (7, 'general_product_feedback', '', 'neutral', 'medium', 0.73)
)
SELECT
    ticket_id,
    topic,
    if(place = 4 AND regexp_matches(lower(feedback_text), 'fast|intuitive'), 'positive', sentiment) AS sentiment,
    if(priority = 'low' AND severity = 'high', 'medium', severity) AS severity_hint,
    confidence::DOUBLE AS confidence,
    if(length(feedback_text) > 96, left(feedback_text, 93) || '...', feedback_text) AS summary
FROM silver_support_feedback JOIN topics ON regexp_matches(lower(feedback_text), keywords)
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY place) = 1

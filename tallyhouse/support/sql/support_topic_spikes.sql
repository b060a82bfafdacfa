WITH lookback AS (
    SELECT *, feedback_date - unnest(range(1, 29))::INTEGER AS earlier
    FROM (SELECT *, min(feedback_date) OVER () AS first_day FROM support_topic_trends)
), baselines AS (
    SELECT
        l.feedback_date, l.topic, l.ticket_count,
        if(min(earlier) >= min(first_day), 1, NULL) AS is_whole,
        is_whole * avg(coalesce(t.ticket_count, 0)) AS baseline_mean,
        is_whole * stddev_pop(coalesce(t.ticket_count, 0)) AS baseline_stddev
    FROM lookback l LEFT JOIN support_topic_trends t ON (t.feedback_date, t.topic) = (earlier, l.topic)
    GROUP BY l.feedback_date, l.topic, l.ticket_count
)
SELECT
    * EXCLUDE (is_whole),
    (ticket_count >= 5 AND ticket_count > round(baseline_mean + 3 * baseline_stddev, 9)) IS TRUE AS is_spike
FROM baselines

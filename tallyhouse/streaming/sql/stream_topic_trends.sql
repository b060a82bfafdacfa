SELECT * FROM support_topic_trends

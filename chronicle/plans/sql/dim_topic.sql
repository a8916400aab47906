-- dim_topic: Distinct topic and question pairs.
SELECT DISTINCT Topic, Question FROM indicator_obs

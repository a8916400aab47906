-- updates_late_arrivals: Revisions per arrival day and how many arrived late.
SELECT CAST(ingested_at AS DATE) AS IngestDate, count(*) AS Rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(published_at) > 86400000000) AS LateRows,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(published_at)) / 1000000) AS BIGINT) AS MaxLagSeconds
FROM indicator_updates
GROUP BY 1

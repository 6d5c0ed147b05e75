-- DuckDB dialect; tables are views named after the project's tables.
SELECT ts, job_id, custom_track, bid, campaign_id, group_id, publisher_id FROM tracking WHERE custom_track = 'click'

-- DuckDB dialect; tables are views named after the project's tables.
SELECT 'create_time' AS column_name, count(create_time) AS non_null, count(*) - count(create_time) AS nulls, count(DISTINCT create_time) AS distinct_values FROM tracking
UNION ALL
SELECT 'bid' AS column_name, count(bid) AS non_null, count(*) - count(bid) AS nulls, count(DISTINCT bid) AS distinct_values FROM tracking
UNION ALL
SELECT 'bn' AS column_name, count(bn) AS non_null, count(*) - count(bn) AS nulls, count(DISTINCT bn) AS distinct_values FROM tracking
UNION ALL
SELECT 'campaign_id' AS column_name, count(campaign_id) AS non_null, count(*) - count(campaign_id) AS nulls, count(DISTINCT campaign_id) AS distinct_values FROM tracking
UNION ALL
SELECT 'cd' AS column_name, count(cd) AS non_null, count(*) - count(cd) AS nulls, count(DISTINCT cd) AS distinct_values FROM tracking
UNION ALL
SELECT 'custom_track' AS column_name, count(custom_track) AS non_null, count(*) - count(custom_track) AS nulls, count(DISTINCT custom_track) AS distinct_values FROM tracking
UNION ALL
SELECT 'de' AS column_name, count(de) AS non_null, count(*) - count(de) AS nulls, count(DISTINCT de) AS distinct_values FROM tracking
UNION ALL
SELECT 'dl' AS column_name, count(dl) AS non_null, count(*) - count(dl) AS nulls, count(DISTINCT dl) AS distinct_values FROM tracking
UNION ALL
SELECT 'dt' AS column_name, count(dt) AS non_null, count(*) - count(dt) AS nulls, count(DISTINCT dt) AS distinct_values FROM tracking
UNION ALL
SELECT 'ed' AS column_name, count(ed) AS non_null, count(*) - count(ed) AS nulls, count(DISTINCT ed) AS distinct_values FROM tracking
UNION ALL
SELECT 'ev' AS column_name, count(ev) AS non_null, count(*) - count(ev) AS nulls, count(DISTINCT ev) AS distinct_values FROM tracking
UNION ALL
SELECT 'group_id' AS column_name, count(group_id) AS non_null, count(*) - count(group_id) AS nulls, count(DISTINCT group_id) AS distinct_values FROM tracking
UNION ALL
SELECT 'id' AS column_name, count(id) AS non_null, count(*) - count(id) AS nulls, count(DISTINCT id) AS distinct_values FROM tracking
UNION ALL
SELECT 'job_id' AS column_name, count(job_id) AS non_null, count(*) - count(job_id) AS nulls, count(DISTINCT job_id) AS distinct_values FROM tracking
UNION ALL
SELECT 'md' AS column_name, count(md) AS non_null, count(*) - count(md) AS nulls, count(DISTINCT md) AS distinct_values FROM tracking
UNION ALL
SELECT 'publisher_id' AS column_name, count(publisher_id) AS non_null, count(*) - count(publisher_id) AS nulls, count(DISTINCT publisher_id) AS distinct_values FROM tracking
UNION ALL
SELECT 'rl' AS column_name, count(rl) AS non_null, count(*) - count(rl) AS nulls, count(DISTINCT rl) AS distinct_values FROM tracking
UNION ALL
SELECT 'sr' AS column_name, count(sr) AS non_null, count(*) - count(sr) AS nulls, count(DISTINCT sr) AS distinct_values FROM tracking
UNION ALL
SELECT 'ts' AS column_name, count(ts) AS non_null, count(*) - count(ts) AS nulls, count(DISTINCT ts) AS distinct_values FROM tracking
UNION ALL
SELECT 'tz' AS column_name, count(tz) AS non_null, count(*) - count(tz) AS nulls, count(DISTINCT tz) AS distinct_values FROM tracking
UNION ALL
SELECT 'ua' AS column_name, count(ua) AS non_null, count(*) - count(ua) AS nulls, count(DISTINCT ua) AS distinct_values FROM tracking
UNION ALL
SELECT 'uid' AS column_name, count(uid) AS non_null, count(*) - count(uid) AS nulls, count(DISTINCT uid) AS distinct_values FROM tracking
UNION ALL
SELECT 'utm_campaign' AS column_name, count(utm_campaign) AS non_null, count(*) - count(utm_campaign) AS nulls, count(DISTINCT utm_campaign) AS distinct_values FROM tracking
UNION ALL
SELECT 'utm_content' AS column_name, count(utm_content) AS non_null, count(*) - count(utm_content) AS nulls, count(DISTINCT utm_content) AS distinct_values FROM tracking
UNION ALL
SELECT 'utm_medium' AS column_name, count(utm_medium) AS non_null, count(*) - count(utm_medium) AS nulls, count(DISTINCT utm_medium) AS distinct_values FROM tracking
UNION ALL
SELECT 'utm_source' AS column_name, count(utm_source) AS non_null, count(*) - count(utm_source) AS nulls, count(DISTINCT utm_source) AS distinct_values FROM tracking
UNION ALL
SELECT 'utm_term' AS column_name, count(utm_term) AS non_null, count(*) - count(utm_term) AS nulls, count(DISTINCT utm_term) AS distinct_values FROM tracking
UNION ALL
SELECT 'v' AS column_name, count(v) AS non_null, count(*) - count(v) AS nulls, count(DISTINCT v) AS distinct_values FROM tracking
UNION ALL
SELECT 'vp' AS column_name, count(vp) AS non_null, count(*) - count(vp) AS nulls, count(DISTINCT vp) AS distinct_values FROM tracking

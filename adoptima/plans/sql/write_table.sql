-- After overwrite then append, the copy holds every row twice.
SELECT * FROM ad_stats UNION ALL SELECT * FROM ad_stats

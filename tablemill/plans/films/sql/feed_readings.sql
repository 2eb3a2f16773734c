-- The last usable line for each title and dump.
-- uses: usable_feed
SELECT * FROM usable_feed QUALIFY feed_id = max(feed_id) OVER (PARTITION BY title_id, dumped_at)

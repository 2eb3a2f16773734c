-- Growth, moving average and share of the peak of each series.
-- uses: price_upsert
SELECT table_name, price_date, adj_close,
    adj_close / lag(adj_close) OVER series AS growth,
    if(count(*) OVER recent = 20, avg(adj_close) OVER recent, NULL) AS mean_20,
    adj_close / max(adj_close) OVER series AS share_of_peak
FROM price_upsert
WHERE adj_close > 0
WINDOW series AS (PARTITION BY table_name ORDER BY price_date),
    recent AS (PARTITION BY table_name ORDER BY price_date ROWS 19 PRECEDING)

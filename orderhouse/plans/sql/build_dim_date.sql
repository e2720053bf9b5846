WITH bounds AS (SELECT MIN(CAST(order_date AS DATE)) AS lo, MAX(CAST(order_date AS DATE)) AS hi FROM shop_orders),
days AS (SELECT CAST(d AS DATE) AS full_date FROM bounds, generate_series(lo, hi, INTERVAL 1 DAY) t(d))
SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_sk,
       full_date, CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       CAST(isodow(full_date) AS INTEGER) AS day_of_week
FROM days

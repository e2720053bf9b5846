WITH lines AS (
  SELECT DISTINCT o.* FROM shop_orders o
  WHERE NOT EXISTS (SELECT 1 FROM customers c
                    WHERE c.customer_id = o.customer_id AND c.created_at < TIMESTAMP '2016-07-01'))
SELECT date_trunc('month', l.order_date)::TIMESTAMP AS month_start, p.category, COUNT(*) AS order_lines,
       SUM(l.quantity)::BIGINT AS units, SUM(p.price * l.quantity)::DECIMAL(38, 2) AS revenue
FROM lines l JOIN products p USING (product_id)
GROUP BY 1, 2

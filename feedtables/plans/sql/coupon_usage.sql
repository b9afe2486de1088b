WITH np AS (SELECT * FROM (SELECT t.*, row_number() OVER (PARTITION BY transaction ORDER BY fetched_at DESC, request_status DESC, product, real_conversion_rate, coupon, base, total, fee, vat) AS rn FROM price_details t WHERE transaction IS NOT NULL) WHERE rn = 1)
SELECT upper(trim(coupon.code)) AS coupon_code, count(*) AS uses, sum(coupon.value) AS discount, sum(base.value) AS base_total
FROM np WHERE coupon.code IS NOT NULL GROUP BY 1

-- Each premium without tax, and the part of it that counts as converted sales.
SELECT entry_id, amount,
       CASE WHEN line = 'BHRR' OR regexp_matches(
                product, 'Trách nhiệm Dân sự|VCOTO|vật chất ô tô|Lái phụ xe và người ngồi trên xe')
            THEN (amount::hugeint * 20 + sign(amount) * 11) // 22
            WHEN product = 'Trách nhiệm sản phẩm' THEN (amount::hugeint * 40 + sign(amount) * 21) // 42
            ELSE amount END::bigint AS net_revenue,
       net_revenue * CASE
           WHEN upper(product) IN ('CARE_NEW', 'CARE_RENEW', 'FAMILY_NEW', 'FAMILY_RENEW') THEN 1
           WHEN paid_date >= DATE '2025-09-01' AND contains(upper(product), 'XE MÁY')
                AND upper(provider) IN ('ALPHA', 'BETA', 'GAMMA') THEN 1
           WHEN paid_date >= DATE '2025-09-01'
                AND regexp_matches(upper(product), 'LÁI PHỤ XE VÀ NGƯỜI NGỒI TRÊN XE|TRÁCH NHIỆM DÂN SỰ Ô TÔ')
                AND upper(provider) IN ('ALPHA', 'BETA', 'GAMMA', 'DELTA', 'KAPPA', 'SIGMA') THEN 1
           ELSE 0 END AS converted_sales
FROM policy_ledger

-- the newest participant list; of lists tied in full the greatest row as stored wins: field by field and
-- entry by entry, NULL lowest (the marks n, ... put it there)
WITH np AS (
  SELECT * FROM (SELECT t.*, row_number() OVER (PARTITION BY transaction ORDER BY fetched_at DESC, request_status DESC,
      product.id DESC NULLS LAST, product.name DESC NULLS LAST, users IS NOT NULL DESC,
      list_transform(users, lambda u: {'n1': u.role IS NOT NULL, 'v1': u.role, 'n2': u.user IS NOT NULL,
        'n_ucode': u.user.ucode IS NOT NULL, 'v_ucode': u.user.ucode,
        'n_locale': u.user.locale IS NOT NULL, 'v_locale': u.user.locale,
        'n_name': u.user.name IS NOT NULL, 'v_name': u.user.name,
        'n_trade_name': u.user.trade_name IS NOT NULL, 'v_trade_name': u.user.trade_name,
        'n_cellphone': u.user.cellphone IS NOT NULL, 'v_cellphone': u.user.cellphone,
        'n_phone': u.user.phone IS NOT NULL, 'v_phone': u.user.phone,
        'n_email': u.user.email IS NOT NULL, 'v_email': u.user.email,
        'n_documents': u.user.documents IS NOT NULL, 'v_documents': list_transform(u.user.documents, lambda d: {'n1': d.value IS NOT NULL, 'v1': d.value, 'n2': d.type IS NOT NULL, 'v2': d.type}),
        'n_home': u.user.address IS NOT NULL,
        'n_home_city': u.user.address.city IS NOT NULL, 'v_home_city': u.user.address.city,
        'n_home_state': u.user.address.state IS NOT NULL, 'v_home_state': u.user.address.state,
        'n_home_country': u.user.address.country IS NOT NULL, 'v_home_country': u.user.address.country,
        'n_home_zip_code': u.user.address.zip_code IS NOT NULL, 'v_home_zip_code': u.user.address.zip_code,
        'n_home_address': u.user.address.address IS NOT NULL, 'v_home_address': u.user.address.address,
        'n_home_complement': u.user.address.complement IS NOT NULL, 'v_home_complement': u.user.address.complement,
        'n_home_neighborhood': u.user.address.neighborhood IS NOT NULL, 'v_home_neighborhood': u.user.address.neighborhood,
        'n_home_number': u.user.address.number IS NOT NULL, 'v_home_number': u.user.address.number}) DESC) AS rn
    FROM participant_lists t WHERE transaction IS NOT NULL) WHERE rn = 1),
codes AS (SELECT name, min(code) AS code FROM country_codes GROUP BY name),
c AS (SELECT transaction, users[2].user.address.country AS country FROM np)
SELECT c.transaction, c.country AS users_2_user_address_country, coalesce(codes.code, '00') AS country_code
FROM c LEFT JOIN codes ON c.country = codes.name

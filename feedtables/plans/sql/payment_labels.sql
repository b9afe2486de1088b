-- the current sale is the newest extract; extracts tied in full are settled like the job: the greatest
-- of the fields it reads wins, NULL lowest (each IS NOT NULL marker puts NULL below any value)
WITH cur AS (
  SELECT * FROM (SELECT p.*, p.purchase.transaction AS tx,
      row_number() OVER (PARTITION BY p.purchase.transaction ORDER BY fetched_at DESC, request_status DESC, 
      p.purchase.payment IS NOT NULL DESC, p.purchase.payment.method DESC NULLS LAST, p.purchase.payment.type DESC NULLS LAST,
      p.purchase.payment.installments_number DESC NULLS LAST, p.purchase.offer IS NOT NULL DESC,
      p.purchase.offer.code DESC NULLS LAST, p.purchase.offer.payment_mode DESC NULLS LAST) AS rn
    FROM purchases p WHERE p.purchase.transaction IS NOT NULL) WHERE rn = 1)
SELECT tx AS transaction,
  CASE c.purchase.payment.type WHEN 'CREDIT_CARD' THEN 'Cartão de Crédito' WHEN 'APPLE_PAY' THEN 'Apple Pay'
    WHEN 'BILLET' THEN 'Boleto' WHEN 'CASH_PAYMENT' THEN 'Em Dinheiro' WHEN 'DIRECT_DEBIT' THEN 'Cartão de Débito'
    WHEN 'FINANCED_BILLET' THEN 'Boleto Financiado' WHEN 'GOOGLE_PAY' THEN 'Google Pay' WHEN 'HYBRID' THEN 'Híbrido'
    WHEN 'PAYPAL' THEN 'PayPal' WHEN 'PIX' THEN 'Pix' WHEN 'WALLET' THEN 'Wallet' ELSE 'Outro' END AS purchase_payment_type,
  CASE WHEN c.purchase.offer.payment_mode = 'SUBSCRIPTION' THEN 'Assinatura'
    WHEN c.purchase.payment.installments_number = 1 THEN 'Apenas à vista'
    WHEN c.purchase.offer.payment_mode = 'SMART_INSTALLMENT' THEN 'Parcelamento Inteligente'
    WHEN c.purchase.offer.payment_mode = 'BILLET_INSTALLMENT' THEN 'Boleto Bancário'
    WHEN c.purchase.offer.payment_mode IN ('INVOICE', 'NOT_DEFINED') THEN 'Outros'
    ELSE 'Parcelado (até 12x)' END AS purchase_offer_payment_mode
FROM cur c

"""Fixed business labels used by the sales report (Portuguese, as the report's readers expect them)."""

from __future__ import annotations

# Payment type code -> label shown in the report; any other code, NULL included, is OTHER_PAYMENT_TYPE.
PAYMENT_TYPE_LABELS = {
    "CREDIT_CARD": "Cartão de Crédito",
    "APPLE_PAY": "Apple Pay",
    "BILLET": "Boleto",
    "CASH_PAYMENT": "Em Dinheiro",
    "DIRECT_DEBIT": "Cartão de Débito",
    "FINANCED_BILLET": "Boleto Financiado",
    "GOOGLE_PAY": "Google Pay",
    "HYBRID": "Híbrido",
    "PAYPAL": "PayPal",
    "PIX": "Pix",
    "WALLET": "Wallet",
}
OTHER_PAYMENT_TYPE = "Outro"

# Payment mode labels, in rule order (the first rule that holds wins).
MODE_SUBSCRIPTION = "Assinatura"           # offer payment mode SUBSCRIPTION
MODE_SINGLE_PAYMENT = "Apenas à vista"     # one instalment, whatever the mode
MODE_SMART_INSTALLMENT = "Parcelamento Inteligente"  # SMART_INSTALLMENT
MODE_BILLET_INSTALLMENT = "Boleto Bancário"          # BILLET_INSTALLMENT
MODE_OTHERS = "Outros"                     # INVOICE or NOT_DEFINED
MODE_INSTALMENTS = "Parcelado (até 12x)"   # anything else, NULL included

# Sales statuses that count as paid.
PAID_STATUSES = ("APPROVED", "COMPLETE")
# Final statuses that mean the money went back.
REFUND_STATUSES = ("REFUNDED", "PARTIALLY_REFUNDED")
CHARGEBACK_STATUS = "CHARGEBACK"

# The account whose income the report splits out.
MAIN_EMAIL = "conta.principal@estudio-aurora.example"

# Order and approval times are reported at a fixed UTC-3 (three hours, in milliseconds).
LOCAL_OFFSET_MS = 3 * 60 * 60 * 1000

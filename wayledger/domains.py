"""Business domain values shared by all jobs."""

# Allowed values for each categorical field.
ALLOWED_VALUES = {
    "status": ("confirmed", "cancelled", "pending"),
    "product_type": ("flight", "hotel", "package"),
    "payment_status": ("approved", "rejected", "pending", "refunded"),
    "payment_method": ("credit_card", "debit_card", "wallet", "bank_transfer", "cash"),
}

# Product types that each provider column applies to.
PROVIDER_PRODUCTS = {
    "airline": ("flight", "package"),
    "hotel_name": ("hotel", "package"),
}

"""Label constants with special meaning in the marketplace tables."""

# Channel for orders not attributed to any advertising.
ORGANIC = "Direct/Organic"

# Placeholder for a missing category, state or tracking tag.
UNKNOWN = "Unknown"

# The only order status that earns commission.
DELIVERED = "delivered"

# Feed channels that should never report spend.
UNPAID_CHANNELS = ("Organic_SEO", "Direct", "Referral")

# Order channels that pass the attribution audit without prior spend.
AUDIT_EXEMPT_CHANNELS = (ORGANIC, "Organic_SEO")

"""The programme's business rules: codes, placeholders, thresholds and default dates."""

from datetime import date

# The key column of every per-customer table.
CUSTOMER = "customerId"

# Default run dates. CUTOFF is the last day of activity to include; TODAY is the reference date for
# offer expiry and membership tenure.
CUTOFF = date(2022, 8, 17)
TODAY = date(2022, 9, 1)

# Streaming tables include every incoming record, regardless of its date.
NO_CUTOFF = date.max

# Scan response codes.
DISPUTE_OPEN = 0
ACCEPTED_DIRECTLY = 1
REJECTED_DIRECTLY = 2
DISPUTE_WON = 3
DISPUTE_LOST = 4
ACCEPTED_BY_HAND = 5
EXCLUDED = 6

ACCEPTED = (ACCEPTED_DIRECTLY, DISPUTE_WON, ACCEPTED_BY_HAND)
REJECTED = (REJECTED_DIRECTLY, DISPUTE_LOST)
DISPUTED = (DISPUTE_OPEN, DISPUTE_WON, DISPUTE_LOST)

# Maps each response code to the output column that holds its count.
OUTCOME_COLUMNS = {
    DISPUTE_OPEN: "refute",
    ACCEPTED_DIRECTLY: "directSuccess",
    REJECTED_DIRECTLY: "directReject",
    DISPUTE_WON: "refuteSuccess",
    DISPUTE_LOST: "refuteReject",
    ACCEPTED_BY_HAND: "manualSuccess",
}

# Placeholder retailers for bills without a real store. The label is used as both name and category.
MISSING_RETAILER = 99999999
PROMOTIONAL_RETAILER = 99999998
PLACEHOLDER_RETAILERS = {
    MISSING_RETAILER: "Not Available",
    PROMOTIONAL_RETAILER: "Promotional",
}

# Default category for a store with an empty category list.
NO_CATEGORY = "No_Category"

# A customer is flagged as risky with at least this share of lost disputes and at most this many visit days.
RISKY_LOST_SHARE = 0.25
RISKY_MAX_VISITS = 3

# Number of top categories and retailers to publish.
PREFERENCE_DEPTH = 3

# The push-token reason that indicates an uninstall, and the device count threshold for a multi-device customer.
UNINSTALL_REASON = "Token Invalidated By Script"
MULTI_SOURCE_DEVICES = 2

# The class of coupons and rewards that count as offers.
ELIGIBLE_OFFER_CLASS = 1

# Ledger codes: the entry types, the debit type excluded from gem usage, and the credit type for referrals.
CREDIT = 1
DEBIT = 2
UNCOUNTED_GEM_DEBIT = 1
REFERRAL_CREDIT = 12
